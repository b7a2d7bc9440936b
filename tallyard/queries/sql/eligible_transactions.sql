-- uses: counted_transactions
SELECT tran_id, loc, loc_type, item, tran_code, count(*) AS times_counted,
    sum(units * weight)::DECIMAL(20, 4) AS signed_units,
    sum(total_cost * weight)::DECIMAL(20, 4) AS signed_cost
FROM counted_transactions
GROUP BY ALL
