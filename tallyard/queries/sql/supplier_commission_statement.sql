-- uses: post_commission_ledger, primary_suppliers
SELECT supplier_id, count(*) AS n_postings, count(DISTINCT item) AS n_items,
    count(DISTINCT (loc, loc_type)) AS n_locations,
    coalesce(-sum(units) FILTER (units < 0), 0)::DECIMAL(20, 4) AS units_out,
    coalesce(-sum(total_cost) FILTER (units < 0), 0)::DECIMAL(20, 4) AS cost_out,
    coalesce(sum(units) FILTER (units > 0), 0)::DECIMAL(20, 4) AS units_in,
    coalesce(sum(total_cost) FILTER (units > 0), 0)::DECIMAL(20, 4) AS cost_in,
    (cost_out - cost_in)::DECIMAL(20, 4) AS amount_due,
    count(*) FILTER (unit_cost IS NULL OR unit_cost = 0) AS n_unvalued
FROM post_commission_ledger
LEFT JOIN primary_suppliers USING (item)
GROUP BY supplier_id
