-- uses: counted_transactions, valued_cost_history
WITH positions AS (
    SELECT tran_date, loc, loc_type, item, sum(units * weight)::DECIMAL(20, 4) AS net_units
    FROM counted_transactions WHERE tran_date IS NOT NULL GROUP BY ALL HAVING net_units <> 0
), costs AS (
    SELECT d.item, d.tran_date, unit_cost, true AS costed
    FROM (SELECT DISTINCT item, tran_date FROM positions) d
    JOIN valued_cost_history c ON c.item = d.item AND c.vat_from <= d.tran_date
    WHERE c.active_date = (
        SELECT max(h.active_date) FROM cost_history h
        WHERE (h.item, h.supplier, h.origin_country_id) = (c.item, c.supplier, c.origin_country_id)
            AND h.loc = 29999 AND h.active_date <= d.tran_date
    )
    QUALIFY row_number() OVER (
        PARTITION BY d.item, d.tran_date ORDER BY supplier, origin_country_id, unit_cost
    ) = 1
), valued AS (
    SELECT tran_date, loc, loc_type, item, net_units AS units, if(costed, unit_cost, 0) AS unit_cost
    FROM positions LEFT JOIN costs USING (item, tran_date)
)
SELECT *, round(units::DECIMAL(18, 4) * unit_cost, 4)::DECIMAL(20, 4) AS total_cost FROM valued
