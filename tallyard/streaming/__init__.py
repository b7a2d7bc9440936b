"""Structured Streaming jobs that process files from an inbox directory.

Each micro-batch is published as one `TableStore` run, so it is committed exactly once and
atomically across its tables. No job sets a watermark: rows can arrive weeks late and must
still be processed.
"""
