SELECT item, vat.active_date, vat.vat_rate
FROM (SELECT item, unnest(vat_rates) AS vat FROM item_catalog)
WHERE vat.vat_region = 1000 AND vat.active_date <= DATE '2024-07-15'
QUALIFY row_number() OVER (
    PARTITION BY item ORDER BY vat.active_date DESC, vat.vat_rate DESC NULLS LAST
) = 1
