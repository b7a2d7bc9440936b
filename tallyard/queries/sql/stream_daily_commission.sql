-- uses: counted_transactions
SELECT tran_data_timestamp::DATE AS booking_day, loc, loc_type, count(*) AS n_rows,
    sum(units * weight)::DECIMAL(20, 4) AS net_units,
    coalesce(sum(total_cost * weight), 0)::DECIMAL(20, 4) AS net_amount,
    count(*) FILTER (tran_date < tran_data_timestamp::DATE) AS n_backdated
FROM counted_transactions
WHERE tran_data_timestamp IS NOT NULL
GROUP BY ALL
