-- uses: stored_lines
WITH open_lines AS (
    SELECT *, greatest(tsf_qty - coalesce(ship_qty, 0), 0) AS remainder
    FROM stored_lines WHERE status IN ('A', 'S') AND item IS NOT NULL AND tsf_qty IS NOT NULL
), compared AS (
    SELECT item, loc, loc_type IS NOT NULL AS ranged,
        coalesce(reserved, 0)::DECIMAL(20, 4) AS reserved,
        coalesce(going, 0)::DECIMAL(20, 4) AS due_reserved,
        coalesce(expected, 0)::DECIMAL(20, 4) AS expected,
        coalesce(coming, 0)::DECIMAL(20, 4) AS due_expected
    FROM item_stock
    FULL JOIN (SELECT item, from_loc AS loc, sum(remainder) AS going FROM open_lines GROUP BY ALL)
        USING (item, loc)
    FULL JOIN (SELECT item, to_loc AS loc, sum(remainder) AS coming FROM open_lines GROUP BY ALL)
        USING (item, loc)
)
SELECT * FROM compared WHERE reserved <> due_reserved OR expected <> due_expected
