-- Walks down from every root; a transfer that is never reached hangs on a cycle.
WITH RECURSIVE traced(tsf_no, root_no, origin_loc, hops, state) AS (
    SELECT tsf_no, tsf_no, from_loc, 0, if(tsf_parent_no IS NULL, 'complete', 'broken')
    FROM transfer_docs
    WHERE tsf_parent_no IS NULL OR tsf_parent_no NOT IN (SELECT tsf_no FROM transfer_docs)
    UNION ALL
    SELECT child.tsf_no, root_no, origin_loc, hops + 1, state
    FROM traced JOIN transfer_docs child ON child.tsf_parent_no = traced.tsf_no
)
SELECT tsf_no, root_no, origin_loc, hops, coalesce(state, 'cycle') AS chain_state
FROM transfer_docs LEFT JOIN traced USING (tsf_no)
