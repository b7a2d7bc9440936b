-- uses: stored_lines
WITH short AS (
    SELECT *, tsf_qty - coalesce(ship_qty, 0) AS remainder
    FROM stored_lines WHERE status = 'S' AND item IS NOT NULL AND remainder > 0
)
SELECT item, loc, coalesce(sum(COLUMNS(* EXCLUDE (item, loc))), 0)::DECIMAL(20, 4)
FROM (
    SELECT item, loc, on_hand, reserved, expected, in_transit FROM item_stock
    UNION ALL BY NAME SELECT item, from_loc AS loc, -remainder AS reserved FROM short
    UNION ALL BY NAME SELECT item, to_loc AS loc, -remainder AS expected FROM short
)
GROUP BY item, loc
