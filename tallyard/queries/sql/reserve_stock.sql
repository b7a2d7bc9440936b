-- uses: stored_lines
WITH entered AS (FROM stored_lines WHERE status = 'I' AND item IS NOT NULL AND tsf_qty > 0)
SELECT item, loc, coalesce(sum(COLUMNS(* EXCLUDE (item, loc))), 0)::DECIMAL(20, 4)
FROM (
    SELECT item, loc, on_hand, reserved, expected, in_transit FROM item_stock
    UNION ALL BY NAME SELECT item, from_loc AS loc, tsf_qty AS reserved FROM entered
    UNION ALL BY NAME SELECT item, to_loc AS loc, tsf_qty AS expected FROM entered
)
GROUP BY item, loc
