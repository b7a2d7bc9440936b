-- The item lineage without the postings' ids.
-- uses: counted_transactions, post_commission_ledger
SELECT t.*, round(signed_units::DECIMAL(18, 4) * unit_cost, 4)::DECIMAL(20, 4) AS own_cost,
    units AS posted_units, total_cost AS posted_cost
FROM (
    SELECT tran_id, loc, loc_type, item, sum(units * weight)::DECIMAL(20, 4) AS signed_units
    FROM counted_transactions GROUP BY ALL
) t
JOIN post_commission_ledger USING (loc, loc_type, item)
