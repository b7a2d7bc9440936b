-- Every primary cost that has a primary supplier and a rate, valued, with its first VAT date.
-- uses: fx_rate_asof, expense_buckets
WITH totals AS (
    SELECT item, supplier, sum(charge) AS total
    FROM expense_buckets UNPIVOT (charge FOR bucket IN (COLUMNS('^est_')))
    GROUP BY item, supplier
), taxed AS (
    SELECT item, min(vat.active_date) AS vat_from
    FROM (SELECT item, unnest(vat_rates) AS vat FROM item_catalog)
    WHERE vat.vat_region = 1000 GROUP BY item
)
SELECT item, supplier, origin_country_id, currency_code, net_cost, exchange_rate,
    coalesce(total, 0)::DECIMAL(24, 8) AS expenses,
    round(net_cost::DECIMAL(20, 4) * exchange_rate + expenses, 4)::DECIMAL(20, 4) AS unit_cost,
    active_date, vat_from
FROM cost_history
SEMI JOIN (FROM item_sources WHERE primary_supp_ind = 'Y') USING (item, supplier)
JOIN fx_rate_asof USING (item, currency_code)
JOIN taxed USING (item)
LEFT JOIN totals USING (item, supplier)
WHERE loc = 29999 AND primary_supp_country_ind = 'Y'
