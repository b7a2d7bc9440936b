SELECT *
FROM stock_ledger
WHERE ref_no_1 IN (SELECT tsf_no FROM transfer_docs WHERE context_type = 'COMM')
    OR (tran_code = 95 AND gl_ref_no = 1)
