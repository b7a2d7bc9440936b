"""Read the source system's input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from tallyard.sources import schemas


def _headers(docs: DataFrame) -> DataFrame:
    return docs.select(*schemas.TRANSFER_HEADER_SCHEMA)


def _lines(docs: DataFrame) -> DataFrame:
    """Explode transfer lines, identified by line_no since tsf_seq_no may be null or duplicated."""
    exploded_df = docs.select(
        *schemas.DENORMALIZED_HEADER_COLUMNS,
        posexplode("tsf_lines").alias("at", "line"),
    )
    return exploded_df.select(
        *schemas.DENORMALIZED_HEADER_COLUMNS, (col("at") + 1).alias("line_no"), "line.*"
    )


def _close_queue(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("tsf_no").alias("doc"), explode("close_queue").alias("doc_type")
    )


# Transfers arrive as nested documents but are stored as flat tables, because the virtual
# transfer of a high-volume location has too many lines to fit in a single row.
_DOCUMENT_PARTS = {
    "transfer_headers": _headers,
    "transfer_lines": _lines,
    "close_queue": _close_queue,
}


def is_input(name: str) -> bool:
    """Return whether the table comes from the source system."""
    return name in schemas.INPUT_SCHEMAS or name in _DOCUMENT_PARTS


def input_path(source_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return (
        f"{source_dir}/{'transfer_docs' if name in _DOCUMENT_PARTS else name}.parquet"
    )


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    if name in _DOCUMENT_PARTS:
        return _DOCUMENT_PARTS[name](read_input(spark, source_dir, "transfer_docs"))
    reader = spark.read.schema(schemas.to_ddl(schemas.INPUT_SCHEMAS[name]))
    return reader.parquet(input_path(source_dir, name))
