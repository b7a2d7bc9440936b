-- uses: select_ledger_to_move
SELECT * FROM stock_ledger ANTI JOIN select_ledger_to_move USING (tran_id)
