-- uses: stored_lines
SELECT tsf_no, item,
    coalesce(sum(qty) FILTER (record = 'line'), 0)::DECIMAL(20, 4) AS shipped_qty,
    coalesce(sum(qty) FILTER (record = 'shipment'), 0)::DECIMAL(20, 4) AS manifest_qty,
    coalesce(sum(qty) FILTER (record = 'out'), 0)::DECIMAL(20, 4) AS ledger_out,
    coalesce(sum(qty) FILTER (record = 'in'), 0)::DECIMAL(20, 4) AS ledger_in,
    shipped_qty = manifest_qty AND manifest_qty = ledger_out AND ledger_out = ledger_in AS balanced
FROM (
    SELECT tsf_no, item, 'line' AS record, ship_qty AS qty FROM stored_lines
    UNION ALL SELECT distro_no, item, 'shipment', qty_expected
    FROM shipment_lines WHERE distro_type = 'T'
    UNION ALL SELECT ref_no_1, item, 'out', units FROM stock_ledger WHERE tran_code = 32
    UNION ALL SELECT ref_no_1, item, 'in', units FROM stock_ledger WHERE tran_code = 30
)
WHERE item IS NOT NULL AND tsf_no IN (SELECT tsf_no FROM transfer_docs WHERE status IN ('S', 'C'))
GROUP BY tsf_no, item
