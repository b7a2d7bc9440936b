-- Costs are divided in whole ten-thousandths, because DuckDB divides decimals as doubles.
WITH priced AS (
    SELECT tran_id, item,
        ((sign(a * u) * ((20000 * abs(a) + abs(u)) // (2 * abs(u))))::DECIMAL(20, 0) * 0.0001)
            ::DECIMAL(20, 4) AS unit_cost
    FROM (
        SELECT *, (total_cost * 10000)::HUGEINT AS a, (units * 10000)::HUGEINT AS u
        FROM tran_feed WHERE item IS NOT NULL AND total_cost IS NOT NULL AND units <> 0
    )
), medians AS (
    SELECT item, list_sort(list(unit_cost))[(count(*) + 1) // 2] AS median_cost
    FROM priced GROUP BY item HAVING count(*) >= 10
), deviations AS (
    SELECT *, abs(unit_cost - median_cost)::DECIMAL(20, 4) AS deviation
    FROM priced JOIN medians USING (item)
)
SELECT tran_id, item, unit_cost, median_cost, mad
FROM deviations
JOIN (
    SELECT item, list_sort(list(deviation))[(count(*) + 1) // 2] AS mad
    FROM deviations GROUP BY item
) USING (item)
WHERE deviation > 6 * mad AND 2 * deviation > abs(median_cost)
