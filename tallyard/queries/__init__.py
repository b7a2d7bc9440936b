"""Entry points for every job and report: `query(spark, data_dir)` returns the result.

A query that modifies tables runs its job against a new store in the cluster's shared directory
and reads its result from the published snapshot. The tables in `data_dir` are never modified.
"""
