-- uses: unnumbered_lines
SELECT item, loc, 'W' AS loc_type, 0::DECIMAL(12, 4) AS on_hand, 0::DECIMAL(12, 4) AS reserved,
    0::DECIMAL(12, 4) AS expected, 0::DECIMAL(12, 4) AS in_transit
FROM (SELECT DISTINCT item, unnest([9006, 9009])::BIGINT AS loc FROM unnumbered_lines)
ANTI JOIN item_stock USING (item, loc)
