-- uses: net_positions, settlement_run_counts, primary_suppliers
SELECT 'empty_transfer' AS check_name, loc, loc_type, net_sign,
    NULL::VARCHAR AS item, NULL::VARCHAR AS tran_id
FROM settlement_run_counts WHERE n_lines = 0
UNION ALL
SELECT 'posting_without_supplier', loc, loc_type, net_sign, item, NULL
FROM net_positions ANTI JOIN primary_suppliers USING (item)
WHERE net_sign <> 0
UNION ALL
SELECT 'leftover_without_supplier', loc, loc_type, NULL, item, tran_id
FROM stock_ledger ANTI JOIN primary_suppliers USING (item)
WHERE tran_code = 95 AND gl_ref_no = 1 AND EXISTS (FROM settlement_run_counts)
