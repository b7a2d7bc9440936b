-- uses: post_commission_ledger
SELECT loc, loc_type,
    row_number() OVER (PARTITION BY loc, loc_type ORDER BY abs(total_cost) DESC, item)::INTEGER
        AS place,
    item, units, total_cost,
    abs(total_cost)::DOUBLE / (sum(abs(total_cost)) OVER (PARTITION BY loc, loc_type))::DOUBLE
        AS value_share
FROM post_commission_ledger
WHERE total_cost <> 0
QUALIFY place <= 10
