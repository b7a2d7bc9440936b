-- uses: net_positions, primary_sources, settlement_violations
WITH attempts(attempt, n_violations) AS (
    SELECT 1, count(*) FROM settlement_violations UNION ALL SELECT 2, 0
), taken AS (
    SELECT attempt, p.*, (SELECT count(*) FROM primary_sources s WHERE s.item = p.item) AS n_sources
    FROM attempts JOIN net_positions p ON n_violations = 0 AND net_sign <> 0
    WHERE attempt = 1 OR item IN (SELECT item FROM primary_sources)
), counts AS (
    SELECT attempt,
        2 * count(DISTINCT (loc, loc_type, net_sign)) AS n_transfers,
        2 * sum(n_sources) AS n_lines,
        4 * sum(n_sources) + count(*) + (
            SELECT count(*) FROM stock_ledger l
            WHERE tran_code = 95 AND gl_ref_no = 1
                AND (attempt = 1 OR l.item IN (SELECT item FROM primary_sources))
        ) AS n_history,
        2 * sum(n_rows) AS n_lineage
    FROM taken GROUP BY attempt
), held AS (
    FROM (SELECT item FROM tran_feed UNION ALL SELECT item FROM stock_ledger)
    ANTI JOIN primary_sources USING (item)
)
SELECT attempt, if(n_violations = 0, 'published', 'aborted') AS status, n_violations,
    if(attempt = 1, 0, (SELECT count(*) FROM held)) AS n_held,
    coalesce(n_transfers, 0) AS n_transfers,
    coalesce(n_lines, 0)::BIGINT AS n_lines,
    coalesce(n_history, 0)::BIGINT AS n_history,
    coalesce(n_lineage, 0)::BIGINT AS n_lineage
FROM attempts LEFT JOIN counts USING (attempt)
