-- uses: routed_legs, unnumbered_lines, settled_history, staged_rows
SELECT table_name, n_rows, coalesce(total_units, 0)::DECIMAL(20, 4) AS total_units
FROM (
    SELECT 'transfer_lines' AS table_name, count(*) AS n_rows, sum(tsf_qty) AS total_units
    FROM unnumbered_lines
    UNION ALL SELECT 'transfer_headers', count(*), 0 FROM routed_legs
    UNION ALL SELECT 'history', count(*), sum(units) FROM settled_history
    UNION ALL SELECT 'feed', count(*), sum(units)
    FROM (SELECT units FROM tran_feed UNION ALL SELECT units FROM settled_history)
    UNION ALL SELECT 'ledger', count(*), sum(units) FROM stock_ledger
    WHERE (tran_code = 95 AND gl_ref_no = 1 AND EXISTS (FROM routed_legs)) IS NOT TRUE
    UNION ALL SELECT 'lineage', 2 * count(*), 0 FROM staged_rows WHERE net_sign <> 0
)
