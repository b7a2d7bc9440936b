-- uses: net_positions, primary_sources
WITH moved AS (FROM net_positions JOIN primary_sources USING (item) WHERE net_units <> 0)
SELECT item, loc, coalesce(sum(COLUMNS(* EXCLUDE (item, loc))), 0)::DECIMAL(20, 4)
FROM (
    SELECT item, loc, on_hand, reserved, expected, in_transit FROM item_stock
    UNION ALL BY NAME SELECT item, 9006 AS loc, net_units AS on_hand FROM moved
    UNION ALL BY NAME SELECT item, 9009 AS loc, -net_units AS on_hand FROM moved
    UNION ALL BY NAME SELECT item, loc FROM moved
)
GROUP BY item, loc
