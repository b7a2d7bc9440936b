-- One row per feed row, commission flag and matching rule, with the rule's weight.
SELECT f.*, CASE r.commission_sign WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS weight
FROM tran_feed f
JOIN (SELECT item, dept, item_class, subclass, unnest(comm_flags) AS flag FROM item_catalog) c
    USING (item, dept, item_class, subclass)
JOIN code_rules r
    ON r.code = f.tran_code AND (r.code <> 22 OR r.reason IS NOT DISTINCT FROM f.gl_ref_no)
WHERE f.units <> 0 AND c.flag = 'Y' AND r.commission_ind = 'Y'
