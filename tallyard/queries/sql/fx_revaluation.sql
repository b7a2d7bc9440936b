-- uses: net_positions, landed_cost
WITH exposure AS (
    SELECT currency_code, count(*) AS n_positions, sum(amount)::DECIMAL(20, 4) AS foreign_amount,
        sum(round(amount * exchange_rate, 4))::DECIMAL(20, 4) AS booked_value,
        (
            SELECT r.exchange_rate FROM fx_rates r
            WHERE from_currency = currency_code AND to_currency = 'EUR' AND exchange_type = 'C'
                AND effective_date <= DATE '2024-07-15'
            ORDER BY effective_date DESC, r.exchange_rate DESC NULLS LAST LIMIT 1
        ) AS current_rate
    FROM (
        SELECT *, round(net_units * net_cost, 4)::DECIMAL(20, 4) AS amount
        FROM net_positions JOIN landed_cost USING (item)
        WHERE net_units <> 0 AND unit_cost IS NOT NULL
    )
    GROUP BY currency_code
)
SELECT *, round(foreign_amount * current_rate, 4)::DECIMAL(20, 4) AS current_value,
    (current_value - booked_value)::DECIMAL(20, 4) AS fx_difference
FROM exposure
