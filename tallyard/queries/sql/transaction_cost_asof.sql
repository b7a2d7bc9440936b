WITH costs AS (
    FROM cost_history WHERE loc = 29999 AND primary_supp_country_ind = 'Y'
    QUALIFY row_number() OVER (
        PARTITION BY item, active_date ORDER BY supplier, origin_country_id, net_cost, currency_code
    ) = 1
), rates AS (
    SELECT from_currency, effective_date, max(exchange_rate) AS exchange_rate
    FROM fx_rates WHERE exchange_type = 'C' AND to_currency = 'EUR' AND effective_date IS NOT NULL
    GROUP BY ALL
)
SELECT tran_id, supplier, active_date AS cost_date, net_cost, currency_code, exchange_rate,
    round(net_cost::DECIMAL(20, 4) * exchange_rate, 4)::DECIMAL(20, 4) AS home_cost
FROM tran_feed f
ASOF LEFT JOIN costs c ON c.item = f.item AND c.active_date <= f.tran_date
ASOF LEFT JOIN rates r ON r.from_currency = c.currency_code AND r.effective_date <= f.tran_date
