"""Match the outbound ledger rows of transfers to their inbound rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, expr, struct

from tallyard import codes
from tallyard.functions.decimals import AMOUNT
from tallyard.functions.nulls import all_not_null
from tallyard.operators.joins import join_lookup

_PAIR_JOIN_KEY = ("tsf_no", "item", "booking_day")


def transfer_sides(ledger: DataFrame) -> DataFrame:
    """Select transfer rows with non-null join keys from a batch or streaming ledger."""
    sides = ledger.filter(col("tran_code").isin(*codes.TRANSFER_CODES))
    return sides.filter(all_not_null("ref_no_1", "item", "ledger_timestamp")).select(
        "tran_id",
        "tran_code",
        col("ref_no_1").alias("tsf_no"),
        "item",
        "units",
        "ledger_timestamp",
        col("ledger_timestamp").cast("date").alias("booking_day"),
    )


def pair_sides(outbound: DataFrame, inbound: DataFrame) -> DataFrame:
    """Join the transfer-out rows of `outbound` to the transfer-in rows of `inbound`.

    Rows match on transfer and item if the inbound row is booked 0 to 24 hours after the outbound
    row. That is always the same or the next calendar day, so the join is limited to those days.
    """

    def select_side(df: DataFrame, code: int, alias: str) -> DataFrame:
        details = struct("tran_id", "units", "ledger_timestamp").alias(alias)
        return df.filter(col("tran_code") == code).select(*_PAIR_JOIN_KEY, details)

    candidate_days = explode(array("booking_day", date_add("booking_day", 1)))
    sent = select_side(outbound, codes.TRANSFER_OUT, "sent").withColumn(
        "booking_day", candidate_days
    )
    sent_at = col("sent.ledger_timestamp")
    in_window = col("got.ledger_timestamp").between(
        sent_at, sent_at + expr("INTERVAL 24 HOURS")
    )
    return (
        join_lookup(
            sent, select_side(inbound, codes.TRANSFER_IN, "got"), _PAIR_JOIN_KEY
        )
        .filter(in_window)
        .select(
            col("sent.tran_id").alias("out_id"),
            col("got.tran_id").alias("in_id"),
            "tsf_no",
            "item",
            (col("got.units") - col("sent.units")).cast(AMOUNT).alias("units_gap"),
        )
    )


def find_new_pairs(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs with at least one side in `new`."""
    return pair_sides(new, new.unionByName(existing)).unionByName(
        pair_sides(existing, new)
    )


def add_unpaired_outbound(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """Append outbound rows with no inbound match in the time window, leaving in_id null."""
    outbound = sides.filter(col("tran_code") == codes.TRANSFER_OUT).select(
        col("tran_id").alias("out_id"), "tsf_no", "item"
    )
    unpaired = outbound.join(pairs.select("out_id").distinct(), "out_id", "anti")
    return pairs.unionByName(unpaired, allowMissingColumns=True)
