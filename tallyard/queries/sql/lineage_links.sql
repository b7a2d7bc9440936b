-- The lineage of a settlement run, without row ids and transfer numbers.
-- uses: staged_rows, routed_legs, unnumbered_lines, net_positions
SELECT tran_id, item, loc, loc_type, net_sign, leg, line_item, posting_item
FROM staged_rows
JOIN routed_legs USING (loc, loc_type, net_sign)
JOIN (SELECT loc, loc_type, net_sign, max(item) AS posting_item FROM net_positions GROUP BY ALL)
    USING (loc, loc_type, net_sign)
LEFT JOIN (
    SELECT loc, loc_type, net_sign, max(item) AS line_item FROM unnumbered_lines GROUP BY ALL
) USING (loc, loc_type, net_sign)
