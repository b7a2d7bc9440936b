"""Read and write the transaction feed as UTF-8 CSV files with headers.

Records end with a line feed. Null is an empty field and an empty string is "". Strings containing
commas, quotes or line breaks are quoted, with embedded quotes doubled. Timestamps are ISO 8601
with microseconds and no time zone.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)

from tallyard.sources.schemas import FEED_SCHEMA, REQUIRED_COLUMNS, to_ddl

# Multiline CSV is not splittable, so each file must be small enough for a single task.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_DECIMAL_COLUMNS = {
    name: dtype for name, dtype in FEED_SCHEMA.items() if dtype.startswith("decimal")
}
_MAX_SCALE_DECIMAL = "decimal(38,22)"

# Read decimals as strings because the CSV parser silently rounds values that exceed the scale.
RECORD_SCHEMA = to_ddl(
    {**FEED_SCHEMA, **dict.fromkeys(_DECIMAL_COLUMNS, "string"), "malformed": "string"}
)


def write_extract(feed_df: DataFrame, output_dir: str, min_files: int = 8) -> None:
    """Write the feed as CSV to a new directory, split into multiple files for parallel reads."""
    records_per_file = min(RECORDS_PER_FILE, feed_df.count() // min_files + 1)
    feed_df.select(*FEED_SCHEMA).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    ).csv(output_dir)


def read_options() -> dict[str, str]:
    """Return the CSV options for batch or streaming reads of extracts with `RECORD_SCHEMA`."""
    return {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "malformed",
        # Empty fields are always read as null. Use a random marker because the default would
        # also turn "" into null, and any fixed marker could appear in the data.
        "nullValue": uuid4().hex,
    }


def validate_records(raw_df: DataFrame) -> DataFrame:
    """Cast extract records to the feed schema and add a `rejection` column, null for valid rows.

    The `rejection` struct holds the source file, the first validation error and the record.
    """
    parsed_df = raw_df.select(
        "*",
        col("_metadata.file_path").alias("file"),
        *(
            col(name).try_cast(dtype).alias(f"parsed_{name}")
            for name, dtype in _DECIMAL_COLUMNS.items()
        ),
    )
    reason = coalesce(
        when(isnotnull("malformed"), "malformed record"),
        *(
            when(isnull(name), f"{name} is missing")
            for name in REQUIRED_COLUMNS["tran_feed"]
        ),
        *(
            when(_is_invalid_decimal(name), f"{name} is not a {FEED_SCHEMA[name]}")
            for name in _DECIMAL_COLUMNS
        ),
    )
    record = coalesce("malformed", to_json(struct(*FEED_SCHEMA))).alias("record")
    return parsed_df.withColumn("reason", reason).select(
        *(
            col(f"parsed_{name}").alias(name) if name in _DECIMAL_COLUMNS else name
            for name in FEED_SCHEMA
        ),
        when(isnotnull("reason"), struct("file", "reason", record)).alias("rejection"),
    )


def _is_invalid_decimal(name: str) -> Column:
    """Check whether a non-null decimal field is non-numeric or would lose digits when cast."""
    is_lossless = col(f"parsed_{name}") == col(name).try_cast(_MAX_SCALE_DECIMAL)
    return isnotnull(name) & ~is_lossless.eqNullSafe(True)
