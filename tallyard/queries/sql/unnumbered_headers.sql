-- uses: routed_legs
SELECT *,
    DATE '2024-07-15' AS exp_dc_date, DATE '2024-07-15' AS create_date,
    DATE '2024-07-15' AS approval_date, DATE '2024-07-15' AS delivery_date,
    'BATCH' AS create_id, 'BATCH' AS approval_id,
    'A' AS inventory_type, 'A' AS status, 'MR' AS tsf_type, 'N' AS freight_code,
    'N' AS repl_tsf_approve_ind, 'COMM' AS context_type,
    'Komission Virtual Transfer' AS comment_desc,
    NULL::BIGINT AS tsf_parent_no, NULL::INTEGER AS dept, NULL::VARCHAR AS routing_code,
    NULL::DATE AS close_date, NULL::VARCHAR AS ext_ref_no, NULL::VARCHAR AS context_value
FROM routed_legs
