-- The lines of the approved transfers' new shipments.
-- uses: stored_lines
SELECT from_loc, to_loc, tsf_no AS distro_no, 'T' AS distro_type, item,
    sum(tsf_qty)::DECIMAL(20, 4) AS qty_expected
FROM stored_lines
WHERE status = 'A' AND item IS NOT NULL AND tsf_qty > 0
GROUP BY ALL
