-- uses: stored_lines, unnumbered_shipments, shipment_for_transfer
WITH chosen AS (
    SELECT tsf_no FROM transfer_docs WHERE context_type = 'COMM'
), awaited AS (
    FROM shipment_for_transfer SEMI JOIN chosen USING (tsf_no) WHERE shipment IS NOT NULL
), new_lines AS (
    SELECT distro_no AS tsf_no, qty_expected, item IN (SELECT item FROM item_catalog) AS arrives
    FROM unnumbered_shipments WHERE distro_no IN (FROM chosen)
), old_lines AS (
    SELECT *, status_code <> 'R' AND shipment IN (SELECT shipment FROM awaited)
        AND item IN (SELECT item FROM item_catalog) AS arrives
    FROM shipment_lines
), arrivals AS (
    SELECT tsf_no, bool_or(arrives) AS arrives FROM new_lines GROUP BY tsf_no
    UNION ALL
    SELECT tsf_no, coalesce(bool_or(arrives), false)
    FROM awaited JOIN old_lines USING (shipment) GROUP BY tsf_no
), outcomes AS (
    SELECT tsf_no, status AS status_before, close_date, close_queue, CASE
        WHEN context_type IS DISTINCT FROM 'COMM' THEN 'not_chosen'
        WHEN status NOT IN ('A', 'S') THEN 'skipped'
        WHEN arrives IS NULL THEN 'no_shipment'
        WHEN NOT arrives THEN 'empty_receipt'
        ELSE 'closed' END AS outcome
    FROM transfer_docs LEFT JOIN arrivals USING (tsf_no)
), quantities AS (
    SELECT tsf_no,
        if(outcome <> 'not_chosen' AND status = 'A' AND item IS NOT NULL AND tsf_qty > 0,
            tsf_qty, ship_qty) AS shipped,
        if(outcome = 'closed' AND tsf_qty <> coalesce(shipped, 0),
            tsf_qty - coalesce(shipped, 0), cancelled_qty) AS cancelled
    FROM stored_lines JOIN outcomes USING (tsf_no)
    UNION ALL BY NAME SELECT tsf_no, qty_expected AS received FROM new_lines WHERE arrives
    UNION ALL BY NAME
    SELECT distro_no AS tsf_no, if(arrives, qty_expected, qty_received) AS received
    FROM old_lines WHERE distro_type = 'T'
)
SELECT tsf_no, outcome,
    CASE outcome WHEN 'closed' THEN 'C' WHEN 'empty_receipt' THEN 'S' ELSE status_before END AS status,
    if(outcome = 'closed', DATE '2024-07-15', close_date) AS close_date,
    coalesce(sum(shipped), 0)::DECIMAL(20, 4) AS ship_qty,
    coalesce(sum(cancelled), 0)::DECIMAL(20, 4) AS cancelled_qty,
    coalesce(sum(received), 0)::DECIMAL(20, 4) AS qty_received,
    coalesce(len(list_filter(
        close_queue, lambda kind: outcome <> 'closed' OR kind IS DISTINCT FROM 'T')), 0) AS n_queued
FROM outcomes LEFT JOIN quantities USING (tsf_no)
GROUP BY tsf_no, outcome, status_before, outcomes.close_date, close_queue
