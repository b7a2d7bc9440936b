-- uses: counted_transactions
SELECT *,
    coalesce(sign(running_units) <> sign(lag(running_units) OVER (
        PARTITION BY loc, loc_type, item ORDER BY tran_date
    )), false) AS sign_changed
FROM (
    SELECT loc, loc_type, item, tran_date, sum(units * weight)::DECIMAL(20, 4) AS day_units,
        sum(sum(units * weight)) OVER (
            PARTITION BY loc, loc_type, item ORDER BY tran_date
        )::DECIMAL(20, 4) AS running_units
    FROM counted_transactions WHERE tran_date IS NOT NULL
    GROUP BY loc, loc_type, item, tran_date
)
