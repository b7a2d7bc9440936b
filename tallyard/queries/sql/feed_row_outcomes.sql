-- uses: counted_transactions, net_positions
SELECT f.tran_id,
    CASE
        WHEN c.item IS NULL THEN 'unknown_item'
        WHEN (f.dept = c.dept AND f.item_class = c.item_class AND f.subclass = c.subclass)
            IS NOT TRUE THEN 'other_hierarchy'
        WHEN list_contains(comm_flags, 'Y') IS NOT TRUE THEN 'not_commission_item'
        WHEN NOT EXISTS (
            FROM code_rules
            WHERE commission_ind = 'Y' AND code = tran_code
                AND (code <> 22 OR reason IS NOT DISTINCT FROM gl_ref_no)
        ) THEN 'no_rule'
        WHEN coalesce(units, 0) = 0 THEN 'no_units'
        WHEN p.net_units = 0 THEN 'nets_to_zero'
        ELSE 'settled'
    END AS outcome,
    (SELECT count(*) FROM counted_transactions t WHERE t.tran_id = f.tran_id) AS times_counted
FROM tran_feed f
LEFT JOIN item_catalog c ON c.item = f.item
LEFT JOIN net_positions p ON p.loc = f.loc AND p.loc_type = f.loc_type AND p.item = f.item
