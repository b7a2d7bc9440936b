-- uses: select_ledger_to_move
SELECT * FROM tran_feed UNION ALL SELECT * FROM select_ledger_to_move
