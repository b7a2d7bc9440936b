-- uses: stored_lines
SELECT tsf_no,
    if(d.status = 'S', 'C', d.status) AS status,
    if(d.status = 'S', DATE '2024-07-15', d.close_date) AS close_date,
    tsf_seq_no, item, tsf_qty, ship_qty,
    CASE WHEN d.status = 'S' AND tsf_qty <> coalesce(ship_qty, 0)
        THEN tsf_qty - coalesce(ship_qty, 0) ELSE cancelled_qty
    END::DECIMAL(20, 4) AS cancelled_qty
FROM transfer_docs d
LEFT JOIN stored_lines USING (tsf_no)
