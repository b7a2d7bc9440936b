-- uses: shipment_for_transfer
SELECT DISTINCT shipment, chosen.to_loc, item, item_desc, carton, distro_no, distro_type,
    qty_expected, qty_expected AS qty_received, standard_uom, weight_received, weight_received_uom,
    'ATS' AS inv_status
FROM (SELECT shipment, max(to_loc) AS to_loc FROM shipment_for_transfer GROUP BY shipment) chosen
JOIN shipment_lines USING (shipment)
JOIN item_catalog USING (item)
WHERE status_code <> 'R'
