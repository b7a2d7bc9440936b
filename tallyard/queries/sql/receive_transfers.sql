-- uses: receipt_lines
SELECT item, loc, coalesce(sum(COLUMNS(* EXCLUDE (item, loc))), 0)::DECIMAL(20, 4)
FROM (
    SELECT item, loc, on_hand, reserved, expected, in_transit FROM item_stock
    UNION ALL BY NAME
    SELECT item, to_loc AS loc, qty_received AS on_hand, -qty_received AS in_transit
    FROM receipt_lines WHERE qty_received IS NOT NULL AND to_loc IS NOT NULL
)
GROUP BY item, loc
