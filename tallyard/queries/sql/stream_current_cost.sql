SELECT item, supplier, origin_country_id, active_date, net_cost, currency_code,
    primary_supp_country_ind IS NOT DISTINCT FROM 'Y' AS is_primary
FROM cost_history
WHERE loc = 29999 AND active_date <= DATE '2024-07-15'
QUALIFY row_number() OVER (
    PARTITION BY item, supplier, origin_country_id
    ORDER BY active_date DESC, is_primary DESC, net_cost, currency_code
) = 1
