-- uses: net_positions, landed_cost
SELECT *, round(units::DECIMAL(18, 4) * unit_cost, 4)::DECIMAL(20, 4) AS total_cost
FROM (
    SELECT loc, loc_type, p.item, dept, item_class, subclass,
        95 AS tran_code, 1::BIGINT AS gl_ref_no, DATE '2024-07-15' AS tran_date, net_units AS units,
        if(c.item IS NULL, 0, unit_cost) AS unit_cost
    FROM net_positions p
    JOIN item_catalog i ON i.item = p.item
    LEFT JOIN landed_cost c ON c.item = p.item
    WHERE net_units <> 0
)
