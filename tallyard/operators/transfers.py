"""Create the virtual transfers that balance net positions, and close transfers.

Each work group (a location and a direction) gets two transfers with the same lines:

    net sign   leg    from            to
      +1       in     the location    in warehouse
      +1       out    out warehouse   the location
      -1       in     in warehouse    the location
      -1       out    the location    out warehouse

The two legs offset each other, so the location's stock is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero, per_unit, sum_amount
from tallyard.operators.items import primary_pack_size
from tallyard.operators.joins import join_lookup
from tallyard.operators.netting import LOCATION_KEY
from tallyard.operators.numbering import assign_unique_numbers, number_rows
from tallyard.settings import RunSettings
from tallyard.sources.schemas import (
    DENORMALIZED_HEADER_COLUMNS,
    TRANSFER_HEADER_SCHEMA,
    TRANSFER_LINE_SCHEMA,
    add_missing_columns,
)

Transform = Callable[[DataFrame], DataFrame]

GROUP_KEY = (*LOCATION_KEY, "net_sign")
LEG_KEY = (*GROUP_KEY, "leg")
LEGS_PER_GROUP = 2
LEDGER_ROWS_PER_LINE = 2

# Constant header and line values for virtual transfers. The "Komission" spelling is intentional.
HEADER_VALUES = {
    "inventory_type": "A",
    "tsf_type": "MR",
    "status": codes.APPROVED,
    "freight_code": "N",
    "repl_tsf_approve_ind": codes.NO,
    "comment_desc": "Komission Virtual Transfer",
    "context_type": codes.COMMISSION_CONTEXT,
}
LINE_VALUES = {
    "status": codes.APPROVED,
    "publish_ind": codes.NO,
    "updated_by_rms_ind": codes.YES,
}


def has_status(*statuses: str) -> Column:
    """Return a predicate matching transfer headers or lines with any of the given statuses."""
    return col("status").isin(*statuses)


def work_groups(open_positions: DataFrame) -> DataFrame:
    """Aggregate positions, which must include n_sources, by location and direction.

    Each work group includes its expected output row counts and the maximum item across its
    postings (posting_item) and across its transfer lines (line_item).
    """
    n_postings = count("*")
    n_lines = F.sum("n_sources")
    n_staged = F.sum("n_rows")
    has_source = col("n_sources") > 0
    return open_positions.groupBy(*GROUP_KEY).agg(
        n_staged.alias("n_staged"),
        n_postings.alias("n_postings"),
        sum_amount("net_units").alias("posted_units"),
        n_lines.alias("n_lines"),
        count_if(~has_source).alias("n_unsourced"),
        (n_lines * LEGS_PER_GROUP * LEDGER_ROWS_PER_LINE + n_postings).alias(
            "n_ledger_rows"
        ),
        (n_staged * LEGS_PER_GROUP).alias("n_lineage"),
        F.max("item").alias("posting_item"),
        F.max(when(has_source, col("item"))).alias("line_item"),
    )


def compute_control_counts(open_positions: DataFrame) -> DataFrame:
    """Return the control counts from `work_groups`, without the item columns."""
    return work_groups(open_positions).drop("posting_item", "line_item")


def route_transfers(rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Explode each work group row into two legs, each with a source and destination."""
    is_in_leg = col("leg") == "in"
    is_from_location = is_in_leg == (col("net_sign") > 0)
    warehouse_columns = {
        "loc_type": lit(codes.WAREHOUSE),
        "loc": when(is_in_leg, settings.in_warehouse).otherwise(settings.out_warehouse),
    }
    endpoint_columns = [
        when(at_location, col(name))
        .otherwise(warehouse_columns[name])
        .alias(f"{prefix}_{name}")
        for prefix, at_location in (
            ("from", is_from_location),
            ("to", ~is_from_location),
        )
        for name in warehouse_columns
    ]
    return rows.withColumn("leg", explode(lit(["in", "out"]))).select(
        "*", *endpoint_columns
    )


def number_transfers(
    groups: DataFrame, start_number: int, settings: RunSettings
) -> DataFrame:
    """Reserve two transfer numbers for each work group: first_tsf_no and first_tsf_no + 1."""
    numbered_groups = assign_unique_numbers(
        groups, GROUP_KEY, "group_no", settings.number_lanes
    )
    first_tsf_no = col("group_no") * LEGS_PER_GROUP + start_number
    return numbered_groups.withColumn("first_tsf_no", first_tsf_no).drop("group_no")


def build_numbered_legs(rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Apply `route_transfers` and derive each leg's tsf_no from its group's first_tsf_no."""
    tsf_no = col("first_tsf_no") + (col("leg") == "out").cast("int")
    return route_transfers(rows, settings).withColumn("tsf_no", tsf_no)


def create_transfer_headers(legs: DataFrame, settings: RunSettings) -> DataFrame:
    """Create an approved header for every leg, including legs that will have no lines."""
    date_columns = ("exp_dc_date", "create_date", "approval_date", "delivery_date")
    header_values = {
        **HEADER_VALUES,
        **dict.fromkeys(date_columns, settings.business_date),
        **dict.fromkeys(("create_id", "approval_id"), settings.user),
    }
    headers = legs.withColumns(
        {name: lit(value) for name, value in header_values.items()}
    )
    return add_missing_columns(headers, TRANSFER_HEADER_SCHEMA).select(
        *LEG_KEY, *TRANSFER_HEADER_SCHEMA
    )


def build_transfer_goods(
    open_positions: DataFrame, item_sources: DataFrame
) -> DataFrame:
    """Return one row per position and primary source, with the transfer quantity and unit cost.

    The unit cost is derived from the transactions' own cost. Neither value is ever negative.
    """
    quantity = F.abs("net_units")
    return primary_pack_size(open_positions, item_sources).withColumns(
        {"tsf_qty": quantity, "tsf_cost": per_unit(F.abs("net_amount"), quantity)}
    )


def number_lines(goods: DataFrame, groups: DataFrame) -> DataFrame:
    """Join goods to their work group's first_tsf_no and assign a 1-based line_no per group.

    The maximum item always gets the last number, so lineage can derive its line without a lookup.
    """
    enriched_goods = join_lookup(
        goods,
        groups.select(*GROUP_KEY, "first_tsf_no", "n_lines", "line_item"),
        GROUP_KEY,
    )
    source_key = ["item", "supplier", "origin_country_id"]
    is_max_item = col("item") == col("line_item")
    return number_rows(
        enriched_goods, ["first_tsf_no"], source_key, "n_lines", "line_no", is_max_item
    )


def create_transfer_lines(
    numbered_goods: DataFrame, settings: RunSettings
) -> DataFrame:
    """Create approved lines for both legs, preserving any extra input columns."""
    literal_columns = {name: lit(value) for name, value in LINE_VALUES.items()}
    lines = build_numbered_legs(numbered_goods, settings).withColumns(
        {**literal_columns, "tsf_seq_no": col("line_no").cast("int")}
    )
    return add_missing_columns(
        lines, {**DENORMALIZED_HEADER_COLUMNS, **TRANSFER_LINE_SCHEMA}
    )


def filter_by_transfers(rows: DataFrame, chosen: DataFrame | None) -> DataFrame:
    """Return the headers or lines whose tsf_no is in `chosen`, or all rows if it is None."""
    return (
        rows
        if chosen is None
        else join_lookup(rows, _numbers(chosen), ["tsf_no"], "semi")
    )


def change_chosen(
    rows: DataFrame, chosen: DataFrame | None, change: Transform
) -> DataFrame:
    """Apply `change` to the rows matched by `filter_by_transfers` and pass the rest through."""
    if chosen is None:
        return change(rows)
    unmatched_rows = join_lookup(rows, _numbers(chosen), ["tsf_no"], "anti")
    return change(filter_by_transfers(rows, chosen)).unionByName(unmatched_rows)


def _numbers(chosen: DataFrame) -> DataFrame:
    return chosen.select(col("tsf_no").cast("bigint"))


def set_status(rows: DataFrame, status: str) -> DataFrame:
    """Set the status of headers or lines."""
    return rows.withColumn("status", lit(status))


def unshipped_qty() -> Column:
    """Return a line's unshipped quantity, which is negative if the line was over-shipped."""
    return col("tsf_qty") - coalesce_zero("ship_qty")


def close_headers(headers: DataFrame, settings: RunSettings) -> DataFrame:
    """Close transfers on the business date."""
    return set_status(headers, codes.CLOSED).withColumn(
        "close_date", lit(settings.business_date)
    )


def close_lines(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Close lines and cancel their unshipped quantity.

    A line that shipped exactly its quantity keeps its existing cancelled_qty.
    """
    cancelled_qty = when(unshipped_qty() != 0, unshipped_qty()).otherwise(
        col("cancelled_qty")
    )
    return close_headers(lines.withColumn("cancelled_qty", cancelled_qty), settings)


def purge_close_queue(queue: DataFrame, closed_transfers: DataFrame) -> DataFrame:
    """Remove the entries for closed transfers from the close queue."""
    closed_entries = closed_transfers.select(
        col("tsf_no").alias("doc"), lit(codes.TRANSFER_DOCUMENT).alias("doc_type")
    )
    return join_lookup(queue, closed_entries, ["doc", "doc_type"], "anti")
