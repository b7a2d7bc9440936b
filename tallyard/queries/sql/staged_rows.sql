-- The staged transactions without their row numbers, whose order is free.
-- uses: counted_transactions, net_positions
SELECT tran_id, loc, loc_type, item,
    abs(net_amount) AS abs_cost, abs(net_units) AS abs_units, net_sign
FROM counted_transactions
JOIN net_positions USING (loc, loc_type, item)
