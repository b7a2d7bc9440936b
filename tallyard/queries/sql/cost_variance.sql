-- uses: net_positions, landed_cost
SELECT item, count(*) AS n_positions, sum(net_units)::DECIMAL(20, 4) AS net_units,
    sum(abs(net_amount) * net_sign)::DECIMAL(20, 4) AS booked_cost,
    sum(round(net_units::DECIMAL(18, 4) * unit_cost, 4))::DECIMAL(20, 4) AS posted_cost,
    (posted_cost - booked_cost)::DECIMAL(20, 4) AS cost_gap,
    count(*) FILTER (sign(net_amount) = -net_sign) AS n_opposed
FROM net_positions
JOIN landed_cost USING (item)
WHERE net_sign <> 0 AND net_amount IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY item
