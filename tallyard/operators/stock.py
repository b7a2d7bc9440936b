"""Stock balances per item and location.

Each transfer step only increments or decrements balances, so changes are represented as delta
rows with the stock table's columns, null where a balance is unchanged. Deltas are commutative, so
they are summed per item and location and applied in a single join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyard import codes
from tallyard.functions.decimals import AMOUNT, QUANTITY, coalesce_zero
from tallyard.functions.nulls import all_not_null
from tallyard.operators.joins import hint_shuffle_join
from tallyard.operators.transfers import route_transfers
from tallyard.settings import RunSettings
from tallyard.sources.schemas import STOCK_BALANCES

_LOCATION_STRUCT = "struct<loc bigint, loc_type string>"


@dataclass(frozen=True)
class TransferStep:
    """Per-unit balance deltas that a transfer step applies at the source and destination."""

    source: Mapping[str, int]
    destination: Mapping[str, int]


RESERVE = TransferStep({"reserved": +1}, {"expected": +1})
SHIP = TransferStep({"on_hand": -1, "reserved": -1}, {"expected": -1, "in_transit": +1})
RECEIVE = TransferStep({}, {"in_transit": -1, "on_hand": +1})
RELEASE = TransferStep({"reserved": -1}, {"expected": -1})


def _balance_changes(
    quantity: Column, unit_deltas: Sequence[Mapping[str, int]]
) -> list[Column]:
    factors = {
        name: sum(delta.get(name, 0) for delta in unit_deltas)
        for name in STOCK_BALANCES
    }
    return [
        (quantity * factor if factor else lit(None)).cast(AMOUNT).alias(name)
        for name, factor in factors.items()
    ]


def compute_transfer_changes(
    lines: DataFrame, quantity: Column, *steps: TransferStep
) -> DataFrame:
    """Compute each line's source and destination stock changes for the given quantity and steps."""

    def build_change(prefix: str, unit_deltas: Sequence[Mapping[str, int]]) -> Column:
        location_cols = [
            col(f"{prefix}_{name}").alias(name) for name in ("loc", "loc_type")
        ]
        return struct(*location_cols, *_balance_changes(quantity, unit_deltas))

    source = build_change("from", [step.source for step in steps])
    destination = build_change("to", [step.destination for step in steps])
    return lines.select("item", inline(array(source, destination)))


def compute_virtual_transfer_changes(
    positions: DataFrame, settings: RunSettings, *steps: TransferStep
) -> DataFrame:
    """Compute stock changes for both transfer legs, moving each position once per primary source."""
    legs = route_transfers(positions.filter(col("n_sources") > 0), settings)
    return compute_transfer_changes(legs, F.abs("net_units") * col("n_sources"), *steps)


def compute_receipt_changes(receipts: DataFrame) -> DataFrame:
    """Compute stock changes for received lines with a non-null quantity and destination."""
    return receipts.filter(all_not_null("qty_received", "to_loc")).select(
        "item",
        col("to_loc").alias("loc"),
        *_balance_changes(col("qty_received"), [RECEIVE.destination]),
    )


def compute_ledger_changes(ledger: DataFrame) -> DataFrame:
    """Compute the on_hand change for each ledger row with a transfer code."""
    transfer_rows = ledger.filter(col("tran_code").isin(*codes.TRANSFER_CODES))
    signed_units = col("units") * when(
        col("tran_code") == codes.TRANSFER_IN, 1
    ).otherwise(-1)
    return transfer_rows.select(
        "item", "loc", "loc_type", *_balance_changes(signed_units, [{"on_hand": +1}])
    )


def resolve_location_types(
    changes: DataFrame, stock: DataFrame, headers: DataFrame
) -> DataFrame:
    """Look up the loc_type of each loc in `changes`, since shipments do not include it.

    The type comes from the stock table or a transfer's source or destination. Unknown locations
    default to the store type and are flagged as `assumed`.
    """
    endpoints = (
        struct(f"{side}_loc", f"{side}_loc_type").cast(_LOCATION_STRUCT)
        for side in ("from", "to")
    )
    candidates = stock.select("loc", "loc_type").union(
        headers.select(inline(array(*endpoints)))
    )
    known_types = (
        candidates.distinct().groupBy("loc").agg(F.min("loc_type").alias("known"))
    )
    loc_type = coalesce("known", lit(codes.STORE)).alias("loc_type")
    locations = changes.select("loc").distinct().join(known_types, "loc", "left")
    return locations.select("loc", loc_type, isnull("known").alias("assumed"))


def aggregate_changes(changes: DataFrame) -> DataFrame:
    """Sum stock changes per item and location."""
    totals = (F.sum(name).cast(AMOUNT).alias(name) for name in STOCK_BALANCES)
    return changes.groupBy("item", "loc").agg(
        F.min("loc_type").alias("loc_type"), *totals
    )


def apply_changes(stock: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply `aggregate_changes` totals to the stock, treating missing rows and null balances as 0."""
    changes = totals.select(
        "item", "loc", struct("loc_type", *STOCK_BALANCES).alias("change")
    )
    updated_balances = [
        (coalesce_zero(name) + coalesce_zero(f"change.{name}")).cast(AMOUNT).alias(name)
        for name in STOCK_BALANCES
    ]
    loc_type = coalesce("loc_type", "change.loc_type").alias("loc_type")
    joined = stock.join(hint_shuffle_join(changes), ["item", "loc"], "full")
    return joined.select("item", "loc", loc_type, *updated_balances)


def select_balances(stock: DataFrame) -> DataFrame:
    """Select the four balances for each item and loc, replacing nulls with 0."""
    return stock.select(
        "item", "loc", *(coalesce_zero(b).cast(AMOUNT).alias(b) for b in STOCK_BALANCES)
    )


def create_missing_stock_rows(
    stock: DataFrame, items: DataFrame, settings: RunSettings
) -> DataFrame:
    """Create zero-balance stock rows for any of `items` missing at the virtual warehouses."""
    warehouses = sorted({settings.in_warehouse, settings.out_warehouse})
    locs = explode(array(*(lit(loc).cast("bigint") for loc in warehouses)))
    required_keys = items.select("item").distinct().withColumn("loc", locs)
    missing_keys = required_keys.join(
        stock.filter(col("loc").isin(warehouses)), ["item", "loc"], "anti"
    )
    zero_balances = [lit(0).cast(QUANTITY).alias(balance) for balance in STOCK_BALANCES]
    return missing_keys.select(
        "item", "loc", lit(codes.WAREHOUSE).alias("loc_type"), *zero_balances
    )
