-- uses: shipment_for_transfer, receipt_lines, primary_suppliers
SELECT 'no_shipment' AS check_name, tsf_no, NULL::VARCHAR AS tran_id
FROM shipment_for_transfer WHERE shipment IS NULL
UNION ALL
SELECT 'empty_receipt', tsf_no, NULL
FROM shipment_for_transfer ANTI JOIN receipt_lines USING (shipment) WHERE shipment IS NOT NULL
UNION ALL
SELECT 'no_supplier', NULL, tran_id
FROM stock_ledger ANTI JOIN primary_suppliers USING (item) WHERE tran_code IN (30, 32, 95)
UNION ALL
SELECT 'no_transfer', NULL, tran_id
FROM stock_ledger ANTI JOIN transfer_docs ON ref_no_1 = tsf_no WHERE tran_code IN (30, 32)
