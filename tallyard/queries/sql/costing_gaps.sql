-- uses: net_positions, landed_cost, supplier_cost_asof, vat_rate_asof, last_price_date
SELECT item,
    CASE
        WHEN item NOT IN (SELECT item FROM supplier_cost_asof) THEN 'no_cost'
        WHEN item NOT IN (
            SELECT item FROM supplier_cost_asof JOIN item_sources USING (item, supplier)
            WHERE primary_supp_ind = 'Y'
        ) THEN 'no_primary_supplier'
        WHEN item NOT IN (SELECT item FROM vat_rate_asof) THEN 'no_vat'
        WHEN item NOT IN (SELECT item FROM last_price_date WHERE price_date IS NOT NULL)
            THEN 'no_price_date'
        WHEN item NOT IN (SELECT item FROM landed_cost) THEN 'no_rate'
        ELSE 'null_cost'
    END AS reason,
    count(*) AS n_positions, sum(abs(net_units))::DECIMAL(20, 4) AS abs_units
FROM net_positions
WHERE net_units <> 0 AND item NOT IN (SELECT item FROM landed_cost WHERE unit_cost IS NOT NULL)
GROUP BY item
