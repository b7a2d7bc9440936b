SELECT item, supplier, origin_country_id, active_date, net_cost, currency_code
FROM cost_history
WHERE loc = 29999 AND active_date <= DATE '2024-07-15'
QUALIFY active_date = max(active_date) OVER (PARTITION BY item, supplier, origin_country_id)
    AND primary_supp_country_ind = 'Y'
