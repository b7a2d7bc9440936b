-- uses: net_positions, pack_edges
SELECT loc, loc_type, item, sum(direct)::DECIMAL(20, 4) AS direct_units,
    sum(passed)::DECIMAL(24, 8) AS pack_units,
    (direct_units + pack_units)::DECIMAL(24, 8) AS total_units
FROM (
    SELECT loc, loc_type, item, net_units AS direct, 0 AS passed
    FROM net_positions ANTI JOIN pack_edges ON pack_no = item WHERE net_units <> 0
    UNION ALL
    SELECT loc, loc_type, component, 0, net_units * pack_qty
    FROM net_positions JOIN pack_edges ON pack_no = item WHERE net_units <> 0
)
GROUP BY loc, loc_type, item
