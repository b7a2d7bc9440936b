-- uses: counted_transactions
SELECT loc, loc_type, item,
    count(*) AS n_rows,
    sum(units * weight)::DECIMAL(20, 4) AS net_units,
    sum(total_cost * weight)::DECIMAL(20, 4) AS net_amount,
    sign(sum(units * weight))::INTEGER AS net_sign
FROM counted_transactions
GROUP BY loc, loc_type, item
