"""Data I/O: table schemas, input tables, CSV extracts and published runs."""
