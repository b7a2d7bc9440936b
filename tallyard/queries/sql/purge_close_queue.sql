SELECT doc, doc_type
FROM (SELECT tsf_no AS doc, status, unnest(close_queue) AS doc_type FROM transfer_docs)
WHERE (status = 'S' AND doc_type = 'T') IS NOT TRUE
