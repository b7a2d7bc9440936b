"""Streaming jobs for the stock ledger. Other tables come from the static `lookups` snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators import ledger, pairing
from tallyard.plans.ledger_drain import append_to_history
from tallyard.settings import RunSettings
from tallyard.sources.store import Run, TableStore
from tallyard.sources.tables import Tables
from tallyard.streaming.inbox import Inbox


def drain_ledger(
    inbox: Inbox, store: TableStore, lookups: Tables, settings: RunSettings
) -> StreamingQuery:
    """Route rows flagged `moves` to `tran_feed` and `history`, and the rest to `stock_ledger`."""

    def route_batch(run: Run, batch_df: DataFrame) -> None:
        transfers_df = ledger.select_virtual_transfers(lookups["transfer_headers"])
        flagged_df = run.keep(ledger.select_ledger_to_move(batch_df, transfers_df))
        append_to_history(
            run, settings, flagged_df.filter("moves"), lookups["item_sources"]
        )
        run.append("tran_feed", ledger.to_feed_rows(flagged_df.filter("moves")))
        run.append("stock_ledger", flagged_df.filter(~col("moves")))

    return inbox.publish_rows(
        inbox.rows(store.spark, "stock_ledger"), store, "drain", route_batch
    )


def pair_transfer_rows(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Append each outbound/inbound pair to `transfer_pairs` once both sides have arrived.

    A matching row can arrive arbitrarily late, so both sides are stored in `transfer_sides` rather
    than in streaming state. That table is bucketed by day, and a batch reads only its own and
    adjacent days.
    """

    def append_new_pairs(run: Run, batch_df: DataFrame) -> None:
        run.append("transfer_sides", batch_df)
        new_sides_df = run.written("transfer_sides")
        day_buckets = run.tables.buckets_of("transfer_sides", new_sides_df)
        candidate_buckets = {
            day + offset for day in day_buckets for offset in (-1, 0, 1)
        }
        existing_sides_df = run.tables.in_buckets("transfer_sides", candidate_buckets)
        run.append(
            "transfer_pairs", pairing.find_new_pairs(existing_sides_df, new_sides_df)
        )

    sides_df = pairing.transfer_sides(inbox.rows(store.spark, "stock_ledger"))
    return inbox.publish_rows(sides_df, store, "pairing", append_new_pairs)
