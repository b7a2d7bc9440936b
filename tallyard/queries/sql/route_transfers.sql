-- uses: routed_legs, settlement_run_counts
SELECT loc, loc_type, net_sign, n_lines, leg, from_loc_type, from_loc, to_loc_type, to_loc
FROM routed_legs
JOIN settlement_run_counts USING (loc, loc_type, net_sign)
