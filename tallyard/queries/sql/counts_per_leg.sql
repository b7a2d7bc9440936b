-- What a settlement publishes for each of its transfers, without their numbers.
-- uses: routed_legs, settlement_run_counts, unnumbered_lines
SELECT loc, loc_type, net_sign, leg, n_staged, 1::BIGINT AS n_headers, count(item) AS n_lines,
    coalesce(sum(tsf_qty), 0)::DECIMAL(20, 4) AS transferred_qty,
    count(DISTINCT item) AS n_receipt_lines, transferred_qty AS received_qty,
    2 * count(item) AS n_ledger_rows, n_staged AS n_lineage, true AS complete
FROM routed_legs
JOIN settlement_run_counts USING (loc, loc_type, net_sign)
LEFT JOIN unnumbered_lines USING (loc, loc_type, net_sign, leg)
GROUP BY loc, loc_type, net_sign, leg, n_staged
