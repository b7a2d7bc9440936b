-- uses: shipment_for_transfer
SELECT * EXCLUDE (arrives) REPLACE (
    if(arrives, 'R', status_code) AS status_code,
    if(arrives, qty_expected, qty_received) AS qty_received,
    if(arrives, DATE '2024-07-15', receive_date) AS receive_date
)
FROM (
    SELECT *,
        status_code <> 'R'
        AND shipment IN (SELECT shipment FROM shipment_for_transfer)
        AND item IN (SELECT item FROM item_catalog) AS arrives
    FROM shipment_lines
)
