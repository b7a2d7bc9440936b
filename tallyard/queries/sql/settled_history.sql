-- The history of a settlement run, without row ids and transfer numbers.
-- uses: unnumbered_lines, post_commission_ledger, primary_suppliers
WITH valued AS (
    SELECT *, round(tsf_qty::DECIMAL(18, 4) * tsf_cost, 4)::DECIMAL(20, 4) AS total_cost
    FROM unnumbered_lines
), moved AS (
    SELECT item, from_loc AS loc, from_loc_type AS loc_type, 32 AS tran_code, tsf_qty AS units,
        total_cost, DATE '2024-07-15' AS tran_date, to_loc
    FROM valued
    UNION ALL
    SELECT item, to_loc, to_loc_type, 30, tsf_qty, total_cost, DATE '2024-07-15', to_loc FROM valued
    UNION ALL
    SELECT item, loc, loc_type, 95, units, total_cost, tran_date, NULL FROM post_commission_ledger
    UNION ALL
    SELECT item, loc, loc_type, 95, units, total_cost, tran_date, NULL
    FROM stock_ledger
    WHERE tran_code = 95 AND gl_ref_no = 1 AND EXISTS (FROM post_commission_ledger)
)
SELECT moved.*, supplier_id,
    CASE WHEN tran_date > DATE '2024-06-30' THEN tran_date ELSE DATE '2024-07-01' END AS post_date
FROM moved
LEFT JOIN primary_suppliers USING (item)
