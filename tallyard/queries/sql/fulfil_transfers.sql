-- uses: unnumbered_shipments
WITH shipped AS (SELECT *, qty_expected AS qty FROM unnumbered_shipments)
SELECT item, loc, coalesce(sum(COLUMNS(* EXCLUDE (item, loc))), 0)::DECIMAL(20, 4)
FROM (
    SELECT item, loc, on_hand, reserved, expected, in_transit FROM item_stock
    UNION ALL BY NAME SELECT item, from_loc AS loc, -qty AS on_hand, -qty AS reserved FROM shipped
    UNION ALL BY NAME SELECT item, to_loc AS loc, -qty AS expected, qty AS in_transit FROM shipped
    UNION ALL BY NAME SELECT item, to_loc AS loc, -qty AS in_transit, qty AS on_hand
    FROM shipped SEMI JOIN item_catalog USING (item)
)
GROUP BY item, loc
