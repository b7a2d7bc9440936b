-- uses: document_violations, select_ledger_to_move, receive_shipments, receive_transfers
WITH passing AS (
    FROM select_ledger_to_move ANTI JOIN document_violations USING (tran_id)
), jobs AS (
    SELECT 'receive' AS job, (SELECT count(tsf_no) FROM document_violations) AS n_bad,
        (SELECT count(*) FROM shipment_lines WHERE status_code = 'R') AS done_before,
        (SELECT count(*) FROM receive_shipments WHERE status_code = 'R') AS done_after,
        (SELECT count(*) FROM shipment_lines WHERE status_code IS DISTINCT FROM 'R') AS left_before,
        (SELECT count(*) FROM receive_shipments WHERE status_code IS DISTINCT FROM 'R') AS left_after,
        (SELECT sum(on_hand) FROM item_stock) AS units_before,
        (SELECT sum(on_hand) FROM receive_transfers) AS units_after
    UNION ALL
    SELECT 'drain',
        (SELECT count(*) FROM document_violations SEMI JOIN select_ledger_to_move USING (tran_id)),
        0,
        (SELECT count(*) FROM passing WHERE tran_code IN (30, 32, 95)),
        (SELECT count(*) FROM stock_ledger),
        (SELECT count(*) FROM stock_ledger ANTI JOIN passing USING (tran_id)),
        (SELECT sum(units) FROM tran_feed),
        (SELECT sum(units) FROM (SELECT units FROM tran_feed UNION ALL SELECT units FROM passing))
)
SELECT job, attempt, if(attempt = 1 AND n_bad > 0, 'aborted', 'published') AS status,
    if(attempt = 1, n_bad, 0) AS n_violations, if(attempt = 2, n_bad, 0) AS n_held,
    if(status = 'aborted', done_before, done_after) AS n_done,
    if(status = 'aborted', left_before, left_after) AS n_left,
    coalesce(if(status = 'aborted', units_before, units_after), 0)::DECIMAL(20, 4) AS total_units
FROM (SELECT *, unnest([1, 2]) AS attempt FROM jobs)
