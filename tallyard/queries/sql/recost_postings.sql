-- uses: landed_cost
SELECT tran_id, loc, loc_type, item, units, unit_cost, total_cost AS old_cost,
    round(units * unit_cost, 4)::DECIMAL(20, 4) AS new_cost,
    (new_cost - coalesce(total_cost, 0))::DECIMAL(20, 4) AS adjustment
FROM stock_ledger
JOIN landed_cost USING (item)
WHERE tran_code = 95 AND gl_ref_no = 1 AND adjustment <> 0
