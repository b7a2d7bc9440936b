-- uses: valued_cost_history, supplier_cost_asof, vat_rate_asof
SELECT item, supplier, origin_country_id, currency_code,
    net_cost, exchange_rate, expenses, unit_cost
FROM valued_cost_history
SEMI JOIN supplier_cost_asof USING (item, supplier, origin_country_id, active_date)
SEMI JOIN vat_rate_asof USING (item)
QUALIFY row_number() OVER (
    PARTITION BY item ORDER BY supplier, origin_country_id, unit_cost, net_cost, currency_code
) = 1
