-- uses: pack_edges
WITH RECURSIVE reach(pack_no, component) AS (
    SELECT pack_no, component FROM pack_edges
    UNION
    SELECT r.pack_no, e.component FROM reach r JOIN pack_edges e ON e.pack_no = r.component
), endless AS (
    SELECT DISTINCT pack_no FROM reach
    WHERE component IN (SELECT pack_no FROM reach WHERE pack_no = component)
), paths(pack_no, component, qty, depth) AS (
    SELECT pack_no, component, pack_qty::DOUBLE, 1 FROM pack_edges ANTI JOIN endless USING (pack_no)
    UNION ALL
    SELECT p.pack_no, e.component, qty * pack_qty::DOUBLE, depth + 1
    FROM paths p JOIN pack_edges e ON e.pack_no = p.component
)
SELECT pack_no, component AS leaf_item, sum(qty) AS total_qty, max(depth) AS depth, false AS cyclic
FROM paths WHERE component NOT IN (SELECT pack_no FROM pack_edges)
GROUP BY pack_no, component
UNION ALL
SELECT pack_no, NULL, NULL, NULL, true FROM endless
