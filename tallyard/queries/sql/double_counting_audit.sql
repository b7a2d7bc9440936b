-- uses: counted_transactions, net_positions
SELECT loc, loc_type, item, n_rows, clean_rows, net_units, clean_units,
    (net_units - clean_units)::DECIMAL(20, 4) AS excess_units,
    sign(net_units) <> sign(clean_units) AS sign_changes
FROM net_positions
JOIN (
    SELECT loc, loc_type, item, count(*) AS clean_rows,
        sum(units * weight)::DECIMAL(20, 4) AS clean_units
    FROM (SELECT DISTINCT * EXCLUDE (tran_id) FROM counted_transactions)
    GROUP BY ALL
) USING (loc, loc_type, item)
WHERE clean_rows < n_rows
