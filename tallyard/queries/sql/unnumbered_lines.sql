-- The lines of the virtual transfers. The cost is divided in whole ten-thousandths, because
-- DuckDB divides decimals as doubles.
-- uses: routed_legs, net_positions, primary_sources
SELECT l.*, item, abs(net_units) AS tsf_qty,
    (((20000 * amount + units) // (2 * units))::DECIMAL(20, 0) * 0.0001)::DECIMAL(20, 4)
        AS tsf_cost,
    supp_pack_size
FROM routed_legs l
JOIN (
    SELECT *, abs(net_amount * 10000)::HUGEINT AS amount, abs(net_units * 10000)::HUGEINT AS units
    FROM net_positions WHERE net_sign <> 0
) USING (loc, loc_type, net_sign)
JOIN primary_sources USING (item)
