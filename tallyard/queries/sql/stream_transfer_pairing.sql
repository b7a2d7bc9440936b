SELECT sent.tran_id AS out_id, got.tran_id AS in_id, sent.ref_no_1 AS tsf_no, sent.item,
    (got.units - sent.units)::DECIMAL(20, 4) AS units_gap
FROM stock_ledger sent
LEFT JOIN stock_ledger got
    ON got.tran_code = 30 AND got.ref_no_1 = sent.ref_no_1 AND got.item = sent.item
    AND got.ledger_timestamp
        BETWEEN sent.ledger_timestamp AND sent.ledger_timestamp + INTERVAL 24 HOUR
WHERE sent.tran_code = 32
    AND sent.ref_no_1 IS NOT NULL AND sent.item IS NOT NULL AND sent.ledger_timestamp IS NOT NULL
