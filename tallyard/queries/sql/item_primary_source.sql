SELECT c.item, dept, item_class, subclass,
    min(supplier) AS supplier_id,
    count(DISTINCT supplier) AS n_suppliers,
    count(*) FILTER (primary_country_ind = 'Y') AS n_sources,
    first(supp_pack_size ORDER BY supplier, origin_country_id) FILTER (primary_country_ind = 'Y')
        AS supp_pack_size
FROM item_catalog c
LEFT JOIN item_sources s ON s.item = c.item AND primary_supp_ind = 'Y'
GROUP BY ALL
