-- uses: counted_transactions, primary_sources, landed_cost
WITH positions AS (
    SELECT if(tran_data_timestamp < TIMESTAMP '2024-07-01', 1, 2) AS run_no, loc, loc_type, item,
        sum(units * weight)::DECIMAL(18, 4) AS net_units,
        abs(sum(units * weight) * 10000)::HUGEINT AS u,
        abs(sum(total_cost * weight) * 10000)::HUGEINT AS a
    FROM counted_transactions GROUP BY ALL HAVING net_units <> 0
), lines AS (
    SELECT p.*, abs(net_units) AS qty,
        round(qty * (((20000 * a + u) // (2 * u))::DECIMAL(20, 0) * 0.0001)::DECIMAL(20, 4), 4)
            AS cost
    FROM positions p JOIN primary_sources USING (item)
), history(run_no, loc, loc_type, tran_code, units, total_cost) AS (
    SELECT run_no, loc, loc_type, unnest([30, 32]), qty, cost FROM lines
    UNION ALL SELECT run_no, 9006, 'W', if(net_units > 0, 30, 32), qty, cost FROM lines
    UNION ALL SELECT run_no, 9009, 'W', if(net_units > 0, 32, 30), qty, cost FROM lines
    UNION ALL
    SELECT run_no, loc, loc_type, 95, net_units, round(net_units * unit_cost, 4)
    FROM positions LEFT JOIN landed_cost USING (item)
    UNION ALL
    SELECT (SELECT min(run_no) FROM positions), loc, loc_type, 95, units, total_cost
    FROM stock_ledger WHERE tran_code = 95 AND gl_ref_no = 1 AND EXISTS (FROM positions)
)
SELECT run_no, loc, loc_type, tran_code, count(*) AS n_rows,
    coalesce(sum(units), 0)::DECIMAL(20, 4) AS units,
    coalesce(sum(total_cost), 0)::DECIMAL(20, 4) AS total_cost
FROM history GROUP BY ALL
