-- uses: net_positions, primary_sources
SELECT loc, loc_type, net_sign,
    sum(n_rows)::BIGINT AS n_staged,
    count(*) AS n_postings,
    sum(net_units)::DECIMAL(20, 4) AS posted_units,
    sum(n_sources)::BIGINT AS n_lines,
    count(*) FILTER (n_sources = 0) AS n_unsourced,
    4 * n_lines + n_postings AS n_ledger_rows,
    2 * n_staged AS n_lineage
FROM (
    SELECT *, (SELECT count(*) FROM primary_sources s WHERE s.item = p.item) AS n_sources
    FROM net_positions p WHERE net_sign <> 0
)
GROUP BY loc, loc_type, net_sign
