-- uses: counted_transactions, net_positions
SELECT loc, loc_type, item, change_kind, units_before, units_delta, net_units, net_amount, net_sign,
    sign(units_before) * net_sign < 0 AS flipped
FROM (
    SELECT loc, loc_type, item,
        CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END
            AS change_kind,
        sum(if(early, units * weight, 0))::DECIMAL(20, 4) AS units_before,
        sum(if(early, 0, units * weight))::DECIMAL(20, 4) AS units_delta
    FROM (
        SELECT *, (tran_data_timestamp < TIMESTAMP '2024-07-01') IS TRUE AS early
        FROM counted_transactions
    )
    GROUP BY loc, loc_type, item
)
JOIN net_positions USING (loc, loc_type, item)
