"""Reconciliation of transfers, shipments, ledger and stock.

Sources are unioned and aggregated rather than joined, which needs only one shuffle of partially
aggregated data and preserves keys that appear in only one source.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import coalesce_zero, sum_or_zero
from tallyard.operators.joins import join_lookup, hint_shuffle_join
from tallyard.operators.stock import RESERVE, compute_transfer_changes
from tallyard.operators.transfers import has_status, unshipped_qty
from tallyard.sources.schemas import STOCK_BALANCES


def _union_all(*sources: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)


def transfer_listing(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the state of every transfer line, plus one row for each transfer without lines."""
    state_cols = ["tsf_no", "status", "close_date"]
    empty_transfers = headers.select(*state_cols).join(
        lines.select("tsf_no").distinct(), "tsf_no", "anti"
    )
    line_details = lines.select(
        *state_cols, "tsf_seq_no", "item", "tsf_qty", "ship_qty", "cancelled_qty"
    )
    return _union_all(line_details, empty_transfers)


def transfer_reconciliation(
    headers: DataFrame, lines: DataFrame, shipment_lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile line, manifest and ledger in/out quantities per shipped or closed transfer and item."""
    is_dispatched = has_status(codes.SHIPPED, codes.CLOSED)
    code, units = col("tran_code"), col("units")
    records = _union_all(
        lines.filter(is_dispatched).select(
            "tsf_no", "item", col("ship_qty").alias("shipped_qty")
        ),
        shipment_lines.filter(col("distro_type") == codes.TRANSFER_DOCUMENT).select(
            col("distro_no").alias("tsf_no"),
            "item",
            col("qty_expected").alias("manifest_qty"),
        ),
        ledger.filter(code.isin(*codes.TRANSFER_CODES)).select(
            col("ref_no_1").alias("tsf_no"),
            "item",
            when(code == codes.TRANSFER_OUT, units).alias("ledger_out"),
            when(code == codes.TRANSFER_IN, units).alias("ledger_in"),
        ),
    )
    measures = ("shipped_qty", "manifest_qty", "ledger_out", "ledger_in")
    totals = (
        records.filter(isnotnull("item"))
        .groupBy("tsf_no", "item")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .withColumn("balanced", least(*measures) == greatest(*measures))
    )
    return join_lookup(
        totals, headers.filter(is_dispatched).select("tsf_no"), ["tsf_no"], "semi"
    )


def stock_commitment_audit(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Return stock whose reserved or expected quantity does not match the open transfers."""
    outstanding = lines.filter(
        has_status(codes.APPROVED, codes.SHIPPED)
        & isnotnull("item")
        & (unshipped_qty() > 0)
    )
    commitments = compute_transfer_changes(
        outstanding, unshipped_qty(), RESERVE
    ).withColumnsRenamed({"reserved": "due_reserved", "expected": "due_expected"})
    measures = ("reserved", "due_reserved", "expected", "due_expected")
    totals = (
        _union_all(
            stock.withColumn("ranged", lit(True)),
            commitments.withColumn("ranged", lit(False)),
        )
        .groupBy("item", "loc")
        .agg(
            F.max("ranged").alias("ranged"),
            *(sum_or_zero(name).alias(name) for name in measures),
        )
    )
    return totals.filter(
        (col("reserved") != col("due_reserved"))
        | (col("expected") != col("due_expected"))
    )


def transfer_states(
    headers: DataFrame, lines: DataFrame, shipment_lines: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return each transfer's status, shipped, cancelled and received totals, and queue entry count."""
    transfer_shipments = shipment_lines.filter(
        col("distro_type") == codes.TRANSFER_DOCUMENT
    )
    records = _union_all(
        headers.select("tsf_no", "status", "close_date"),
        lines.select("tsf_no", "ship_qty", "cancelled_qty"),
        transfer_shipments.select(col("distro_no").alias("tsf_no"), "qty_received"),
        queue.select(col("doc").alias("tsf_no"), "doc"),
    )
    states = records.groupBy("tsf_no").agg(
        *(F.max(name).alias(name) for name in ("status", "close_date")),
        *(
            sum_or_zero(name).alias(name)
            for name in ("ship_qty", "cancelled_qty", "qty_received")
        ),
        count("doc").alias("n_queued"),
    )
    return states.filter(isnotnull("status"))


def item_location_totals(
    stock: DataFrame, ledger: DataFrame, feed: DataFrame, history: DataFrame
) -> DataFrame:
    """Return stock, ledger/feed/history row counts and history totals per item and location.

    High-precision decimals are slow to sum, so the large count-only tables omit decimal columns.
    """
    # Wrapping the join key in a struct makes the join null-safe for null items.
    join_key = struct("item", "loc").alias("place")
    transactions = _union_all(
        ledger.select(join_key, lit(True).alias("n_ledger")),
        feed.select(join_key, lit(True).alias("n_feed")),
    )
    count_exprs = (count(name).alias(name) for name in ("n_ledger", "n_feed"))
    stock_totals = stock.groupBy(join_key).agg(
        *(sum_or_zero(name).alias(name) for name in STOCK_BALANCES)
    )
    history_totals = history.groupBy(join_key).agg(
        count("*").alias("n_history"),
        sum_or_zero("units").alias("history_units"),
        sum_or_zero("total_cost").alias("history_cost"),
    )
    totals = (
        transactions.groupBy("place")
        .agg(*count_exprs)
        .join(hint_shuffle_join(history_totals), "place", "full")
        .join(hint_shuffle_join(stock_totals), "place", "full")
    )
    measures = (
        *STOCK_BALANCES,
        "n_ledger",
        "n_feed",
        "n_history",
        "history_units",
        "history_cost",
    )
    return totals.select(
        "place.*", *(coalesce_zero(name).alias(name) for name in measures)
    )
