SELECT tsf_no, max(shipment) AS shipment, max(bol_no) AS bol_no, max(s.to_loc) AS to_loc
FROM transfer_docs
LEFT JOIN shipment_lines s ON distro_no = tsf_no AND distro_type = 'T'
WHERE status = 'S'
GROUP BY tsf_no
