-- Each item takes the lowest label among its neighbours until no label changes.
WITH RECURSIVE held AS (
    SELECT item AS a, part.item AS b
    FROM (SELECT item, unnest(pack_components) AS part FROM item_catalog) WHERE b IS NOT NULL
), links AS (
    SELECT a, b FROM held UNION SELECT b, a FROM held
), lowest(item, family_id) USING KEY (item) AS (
    SELECT item, item FROM (SELECT item FROM item_catalog UNION SELECT b FROM held)
    UNION ALL
    SELECT links.b, min(changed.family_id)
    FROM lowest changed
    JOIN links ON links.a = changed.item
    JOIN recurring.lowest known ON known.item = links.b AND changed.family_id < known.family_id
    GROUP BY links.b
)
SELECT item, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM lowest
