"""Jobs that compose operators over named tables.

Functions whose first argument is a `Run` write to tables and are executed with
`TableStore.publish(run_id, job, ...)`. Functions that take `Tables` are read-only.
"""
