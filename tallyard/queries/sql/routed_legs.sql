-- Both virtual transfers of each work group, without their numbers.
-- uses: net_positions
WITH work AS (SELECT DISTINCT loc, loc_type, net_sign FROM net_positions)
SELECT *, 'in' AS leg,
    loc_type AS from_loc_type, loc AS from_loc, 'W' AS to_loc_type, 9006 AS to_loc
FROM work WHERE net_sign = 1
UNION ALL SELECT *, 'out', 'W', 9009, loc_type, loc FROM work WHERE net_sign = 1
UNION ALL SELECT *, 'in', 'W', 9006, loc_type, loc FROM work WHERE net_sign = -1
UNION ALL SELECT *, 'out', loc_type, loc, 'W', 9009 FROM work WHERE net_sign = -1
