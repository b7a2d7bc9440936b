-- uses: explode_packs
SELECT item, supplier,
    sum(if(code = 'NCDTY', charge, 0))::DECIMAL(24, 8) AS est_dty,
    sum(if(code SIMILAR TO '[MN]CEXC', charge, 0))::DECIMAL(24, 8) AS est_exc,
    sum(if(code SIMILAR TO '[MN]CEXP', charge, 0))::DECIMAL(24, 8) AS est_exp,
    sum(if(code SIMILAR TO '[MN]COWT', charge, 0))::DECIMAL(24, 8) AS est_own,
    sum(if(code SIMILAR TO '[MN]COTS', charge, 0))::DECIMAL(24, 8) AS est_ots,
    sum(if(code SIMILAR TO '[MN]CTRANS_C', charge, 0))::DECIMAL(24, 8) AS est_trans_c,
    sum(if(code SIMILAR TO '[MN]CPKG', charge, 0))::DECIMAL(24, 8) AS est_pkg,
    sum(if(code SIMILAR TO '[MN]CGST', charge, 0))::DECIMAL(24, 8) AS est_gst,
    sum(if(code SIMILAR TO '[MN]COTR', charge, 0))::DECIMAL(24, 8) AS est_otr,
    sum(if(code SIMILAR TO '[MN]CAMBALAZA_C', charge, 0))::DECIMAL(24, 8) AS est_ambalaza_c,
    sum(if(code SIMILAR TO '[MN]CIMPORT_T', charge, 0))::DECIMAL(24, 8) AS est_import_t,
    sum(if(code SIMILAR TO '[MN]CFEE1', charge, 0))::DECIMAL(24, 8) AS est_fee1,
    sum(if(code SIMILAR TO '[MN]CFEE2', charge, 0))::DECIMAL(24, 8) AS est_fee2
FROM (
    SELECT p.item, supplier, expense_code AS code,
        est_exp_value::DECIMAL(20, 4) * pack_qty AS charge
    FROM explode_packs p JOIN item_expenses e ON e.item = p.exp_item
)
GROUP BY item, supplier
