-- uses: receive_transfers, release_stock_on_close, fulfil_transfers, settlement_stock
-- uses: transfer_ledger_rows, settled_history, post_commission_ledger
WITH ledger AS (
    SELECT *, coalesce(tran_code = 95 AND gl_ref_no = 1, false) AS is_posting,
        is_posting OR coalesce(
            ref_no_1 IN (SELECT tsf_no FROM transfer_docs WHERE context_type = 'COMM'), false
        ) AS moves
    FROM (FROM stock_ledger UNION ALL BY NAME FROM transfer_ledger_rows)
), moved AS (
    SELECT item, loc, tran_code, units, total_cost FROM settled_history
    UNION ALL
    SELECT item, loc, tran_code, units, total_cost FROM ledger
    WHERE moves AND NOT (is_posting AND EXISTS (FROM post_commission_ledger))
), records AS (
    -- Each of the four stock tables holds the opening stock once.
    SELECT item, loc, -3 * COLUMNS(* EXCLUDE (item, loc, loc_type)) FROM item_stock
    UNION ALL BY NAME FROM receive_transfers
    UNION ALL BY NAME FROM release_stock_on_close
    UNION ALL BY NAME FROM fulfil_transfers
    UNION ALL BY NAME FROM settlement_stock
    UNION ALL BY NAME SELECT item, loc, 1 AS in_ledger FROM ledger WHERE NOT moves
    UNION ALL BY NAME SELECT item, loc, 1 AS in_feed FROM tran_feed
    UNION ALL BY NAME SELECT item, loc, 1 AS in_feed FROM moved
    UNION ALL BY NAME
    SELECT item, loc, 1 AS in_history, units, total_cost FROM moved WHERE tran_code IN (30, 32, 95)
)
SELECT item, loc,
    coalesce(sum(COLUMNS(['on_hand', 'reserved', 'expected', 'in_transit'])), 0)::DECIMAL(20, 4),
    count(in_ledger) AS n_ledger, count(in_feed) AS n_feed, count(in_history) AS n_history,
    coalesce(sum(units), 0)::DECIMAL(20, 4) AS history_units,
    coalesce(sum(total_cost), 0)::DECIMAL(20, 4) AS history_cost
FROM records
GROUP BY item, loc
