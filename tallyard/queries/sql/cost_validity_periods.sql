WITH kept AS (
    SELECT *, (item, supplier, origin_country_id, loc) AS series FROM cost_history
    QUALIFY row_number() OVER (
        PARTITION BY series, active_date ORDER BY net_cost, currency_code
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY active_date)
        - row_number() OVER (PARTITION BY series, net_cost, currency_code ORDER BY active_date)
        AS island
    FROM kept
)
SELECT item, supplier, origin_country_id, loc, min(active_date) AS valid_from,
    lead(min(active_date)) OVER (
        PARTITION BY item, supplier, origin_country_id, loc ORDER BY min(active_date)
    ) - 1 AS valid_to,
    net_cost, currency_code, count(*) AS n_dates
FROM islands
GROUP BY item, supplier, origin_country_id, loc, net_cost, currency_code, island
