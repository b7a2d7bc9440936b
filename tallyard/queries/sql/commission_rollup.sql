-- uses: post_commission_ledger
SELECT (3 - grouping(dept) - grouping(item_class) - grouping(subclass))::INTEGER AS depth,
    dept, item_class, subclass, count(*) AS n_postings, count(DISTINCT item) AS n_items,
    sum(units)::DECIMAL(20, 4) AS units,
    coalesce(sum(total_cost), 0)::DECIMAL(20, 4) AS total_cost,
    count(*) - count(total_cost) AS n_null_cost
FROM post_commission_ledger
GROUP BY ROLLUP (dept, item_class, subclass)
HAVING count(*) > 0
