-- One row per line of the stored transfers, with its header.
SELECT * EXCLUDE (line), line.*
FROM (SELECT * EXCLUDE (tsf_lines, close_queue), unnest(tsf_lines) AS line FROM transfer_docs)
