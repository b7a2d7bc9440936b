SELECT DISTINCT item AS pack_no, part.item AS component, part.pack_qty
FROM (SELECT item, unnest(pack_components) AS part FROM item_catalog WHERE pack_type = 'B')
WHERE part.item IS NOT NULL AND part.pack_qty IS NOT NULL
