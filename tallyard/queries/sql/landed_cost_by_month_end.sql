-- uses: valued_cost_history
WITH monthly AS (
    SELECT item, month_end, supplier, unit_cost
    FROM (SELECT last_day(make_date(2024, unnest(range(1, 7)), 1)) AS month_end)
    JOIN valued_cost_history c ON c.vat_from <= month_end
    WHERE c.active_date = (
        SELECT max(h.active_date) FROM cost_history h
        WHERE (h.item, h.supplier, h.origin_country_id) = (c.item, c.supplier, c.origin_country_id)
            AND h.loc = 29999 AND h.active_date <= month_end
    )
    QUALIFY row_number() OVER (
        PARTITION BY item, month_end ORDER BY supplier, origin_country_id, unit_cost
    ) = 1
)
SELECT m.*, (m.unit_cost - earlier.unit_cost)::DECIMAL(20, 4) AS cost_change
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.item = m.item AND month(earlier.month_end) + 1 = month(m.month_end)
