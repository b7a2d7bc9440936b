SELECT item, min(supplier) AS supplier_id
FROM item_sources
WHERE primary_supp_ind = 'Y'
GROUP BY item
