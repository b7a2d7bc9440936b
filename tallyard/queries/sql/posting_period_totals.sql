SELECT if(rolled, DATE '2024-07-01', tran_date) AS post_date, loc, loc_type, tran_code,
    count(*) AS n_rows,
    coalesce(sum(units), 0)::DECIMAL(20, 4) AS units,
    coalesce(sum(total_cost), 0)::DECIMAL(20, 4) AS total_cost,
    count(*) FILTER (rolled) AS n_rolled,
    coalesce(sum(total_cost) FILTER (rolled), 0)::DECIMAL(20, 4) AS rolled_cost
FROM (SELECT *, tran_date IS NULL OR tran_date <= DATE '2024-06-30' AS rolled FROM stock_ledger)
GROUP BY ALL
