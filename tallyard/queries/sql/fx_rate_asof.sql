-- uses: last_price_date
SELECT item, from_currency AS currency_code, effective_date AS rate_date, exchange_rate
FROM last_price_date
JOIN fx_rates ON effective_date <= price_date
WHERE exchange_type = 'C' AND to_currency = 'EUR'
QUALIFY row_number() OVER (
    PARTITION BY item, from_currency ORDER BY effective_date DESC, exchange_rate DESC NULLS LAST
) = 1
