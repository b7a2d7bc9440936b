-- uses: select_ledger_to_move, primary_suppliers
SELECT m.* RENAME (ledger_timestamp AS tran_data_timestamp),
    CASE WHEN tran_date > DATE '2024-06-30' THEN tran_date ELSE DATE '2024-07-01' END AS post_date,
    supplier_id, if(tran_code = 95, NULL, to_loc) AS to_loc
FROM select_ledger_to_move m
LEFT JOIN primary_suppliers s ON s.item = m.item
LEFT JOIN transfer_docs ON tsf_no = ref_no_1
WHERE tran_code IN (30, 32, 95)
