"""Build stock ledger entries and convert ledger rows to feed and history rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyard import codes
from tallyard.functions.dates import post_date
from tallyard.functions.decimals import extended_cost
from tallyard.functions.identifiers import posting_id, reversal_id, transfer_row_id
from tallyard.operators.costing import value_positions
from tallyard.operators.joins import join_lookup
from tallyard.operators.netting import POSITION_KEY
from tallyard.settings import RunSettings
from tallyard.sources.schemas import (
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    add_missing_columns,
)

# SQL predicate for commission postings. It is null-safe so that it can be negated.
IS_POSTING = f"tran_code <=> {codes.COMMISSION_POSTING} AND gl_ref_no <=> {codes.COMMISSION_REASON}"


def commission_postings(
    open_positions: DataFrame, landed_costs: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build one posting per position on the business date, with signed units at landed cost."""
    return value_positions(open_positions, landed_costs).withColumns(
        {
            "tran_code": lit(codes.COMMISSION_POSTING),
            "gl_ref_no": lit(codes.COMMISSION_REASON).cast("bigint"),
            "tran_date": lit(settings.business_date),
            "units": col("net_units"),
            "total_cost": col("posted_cost"),
        }
    )


def _with_ledger_columns(
    df: DataFrame, tran_id: Column, settings: RunSettings
) -> DataFrame:
    """Set the audit columns and add any missing ledger columns, preserving extra columns."""
    business_date = lit(settings.business_date)
    audit_cols = {
        "tran_id": tran_id,
        "tran_date": business_date,
        "pgm_name": lit(codes.PROGRAM_NAME),
        "ledger_timestamp": business_date.cast("timestamp_ntz"),
    }
    return add_missing_columns(df.withColumns(audit_cols), LEDGER_SCHEMA)


def post_commission_ledger(
    postings: DataFrame, settings: RunSettings, serial: int
) -> DataFrame:
    """Convert the output of `commission_postings` to ledger rows."""
    return _with_ledger_columns(
        postings, posting_id(serial, *map(col, POSITION_KEY)), settings
    )


def post_transfer_ledger(
    lines: DataFrame, settings: RunSettings, serial: int
) -> DataFrame:
    """Build an outbound and an inbound ledger row for each shipped line.

    Both rows have positive units and are valued at the line's transfer cost. The input must
    include the item hierarchy columns.
    """

    def build_side(code: int, prefix: str) -> Column:
        location_cols = [
            col(f"{prefix}_{name}").alias(name) for name in ("loc", "loc_type")
        ]
        return struct(lit(code).alias("tran_code"), *location_cols)

    sides = lines.select(
        "*",
        inline(
            array(
                build_side(codes.TRANSFER_OUT, "from"),
                build_side(codes.TRANSFER_IN, "to"),
            )
        ),
        col("tsf_qty").alias("units"),
        extended_cost("tsf_qty", "tsf_cost").alias("total_cost"),
        col("tsf_no").alias("ref_no_1"),
    )
    tran_id = transfer_row_id(serial, col("tran_code"), col("tsf_no"), col("line_no"))
    return _with_ledger_columns(sides, tran_id, settings)


def is_archived() -> Column:
    """Return a predicate for ledger rows that are copied to the history when moved."""
    return col("tran_code").isin(*codes.ARCHIVED_CODES)


def select_virtual_transfers(headers: DataFrame) -> DataFrame:
    """Select the number and destination of each transfer created by a settlement."""
    virtual_transfers = headers.filter(col("context_type") == codes.COMMISSION_CONTEXT)
    return virtual_transfers.select("tsf_no", "to_loc")


def attach_transfer_destination(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add to_loc from the transfer referenced by ref_no_1, or null if no transfer matches.

    The many rows with a null join key bypass the join, as they would skew it into a single task.
    """
    destinations = transfers.select(col("tsf_no").alias("ref_no_1"), "to_loc")
    joined = join_lookup(
        ledger.filter(isnotnull("ref_no_1")), destinations, ["ref_no_1"], "left"
    )
    return joined.unionByName(
        ledger.filter(isnull("ref_no_1")), allowMissingColumns=True
    )


def select_ledger_to_move(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add to_loc and a non-null boolean `moves` flag to every ledger row.

    A row is flagged if it references one of the transfers, regardless of its code, or if it is a
    commission posting, regardless of its age.
    """
    should_move = isnotnull("to_loc") | expr(IS_POSTING)
    return attach_transfer_destination(ledger, transfers).withColumn(
        "moves", should_move
    )


def _with_feed_timestamp(moved_rows: DataFrame) -> DataFrame:
    return moved_rows.withColumnRenamed("ledger_timestamp", "tran_data_timestamp")


def to_feed_rows(moved_rows: DataFrame) -> DataFrame:
    """Convert moved ledger rows to the feed schema, preserving their IDs and values."""
    return _with_feed_timestamp(moved_rows).select(*FEED_SCHEMA)


def to_history_rows(moved_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Convert archivable rows to history entries. Requires supplier_id and the transfer's to_loc."""
    is_transfer = col("tran_code").isin(*codes.TRANSFER_CODES)
    entries = _with_feed_timestamp(moved_rows.filter(is_archived())).withColumns(
        {
            "post_date": post_date(col("tran_date"), settings.last_month_end),
            "to_loc": when(is_transfer, col("to_loc")),
        }
    )
    return entries.select(*HISTORY_SCHEMA)


def build_reversal_entries(
    history: DataFrame, settings: RunSettings, serial: int
) -> DataFrame:
    """Build reversals of the given history entries, booked on the business date."""
    negated = history.withColumns(
        {name: -col(name) for name in ("units", "total_cost")}
    )
    tran_id = reversal_id(serial, col("tran_id"))
    return to_history_rows(
        _with_ledger_columns(negated.drop("tran_data_timestamp"), tran_id, settings),
        settings,
    )
