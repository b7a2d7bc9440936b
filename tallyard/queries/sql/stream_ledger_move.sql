-- uses: move_ledger_rows, select_ledger_to_move
SELECT l.tran_id,
    CASE
        WHEN h.tran_id IS NOT NULL THEN 'history'
        WHEN l.tran_id IN (SELECT tran_id FROM select_ledger_to_move) THEN 'feed_only'
        ELSE 'ledger'
    END AS destination,
    post_date, supplier_id, to_loc
FROM stock_ledger l
LEFT JOIN move_ledger_rows h ON h.tran_id = l.tran_id
