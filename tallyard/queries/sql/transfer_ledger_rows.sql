-- Both ledger rows of every approved line, without their ids.
-- uses: stored_lines
SELECT item, c.dept, item_class, subclass,
    unnest([from_loc, to_loc]) AS loc, unnest([from_loc_type, to_loc_type]) AS loc_type,
    DATE '2024-07-15' AS tran_date, unnest([32, 30]) AS tran_code, tsf_qty AS units,
    round(tsf_qty * tsf_cost::DECIMAL(20, 4), 4)::DECIMAL(20, 4) AS total_cost, tsf_no AS ref_no_1
FROM stored_lines
LEFT JOIN item_catalog c USING (item)
WHERE status = 'A' AND item IS NOT NULL AND tsf_qty > 0
