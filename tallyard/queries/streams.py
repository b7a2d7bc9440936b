"""Queries that replay a full input table through each streaming job, with restarts in between."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.ledger import is_archived
from tallyard.operators.pairing import add_unpaired_outbound
from tallyard.queries.common import DEFAULT_SETTINGS, create_store
from tallyard.reports.statements import posted_totals
from tallyard.settings import RunSettings
from tallyard.sources.extracts import write_extract
from tallyard.sources.schemas import FEED_SCHEMA, conform_to_schema
from tallyard.sources.scratch import Scratch
from tallyard.sources.tables import Tables
from tallyard.streaming import costs, feed, ledger
from tallyard.streaming.inbox import Inbox
from tallyard.streaming.replay import replay


def _run_stream_replay(
    df: DataFrame,
    job: Callable[..., StreamingQuery],
    *args: Any,
    deal_by: str = "tran_id",
) -> Tables:
    """Replay all rows of `df` through a streaming job and return its output tables."""
    store = create_store(df.sparkSession)
    replay(df, [deal_by], lambda inbox: job(inbox, store, *args))
    return store.snapshot()


def load_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as text extracts, load them into a typed table, and return that table."""
    store = create_store(spark)
    with Scratch(spark) as scratch:
        inbox = Inbox(scratch.new_path())
        write_extract(Tables(spark, data_dir)["tran_feed"], inbox.folder)
        feed.load_extracts(inbox, store).awaitTermination()
    return conform_to_schema(store.snapshot()["tran_feed"], FEED_SCHEMA)


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and deduplicate resent transactions."""
    tables = _run_stream_replay(
        Tables(spark, data_dir)["tran_feed"], feed.drop_resent_transactions
    )
    return conform_to_schema(tables["tran_feed"], FEED_SCHEMA)


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the incrementally updated net positions."""
    lookups = Tables(spark, data_dir)
    return _run_stream_replay(lookups["tran_feed"], feed.keep_net_positions, lookups)[
        "net_positions"
    ]


def stream_batch_settlement(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Settle each micro-batch independently and return posting totals per position."""
    lookups = Tables(spark, data_dir)
    tables = _run_stream_replay(
        lookups["tran_feed"], feed.settle_batches, lookups, settings
    )
    return posted_totals(tables["commission_postings"])


def stream_daily_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commission movements by booking day and location, including late-arriving rows."""
    lookups = Tables(spark, data_dir)
    return _run_stream_replay(
        lookups["tran_feed"], feed.keep_daily_commission, lookups
    )["daily_commission"]


def stream_ledger_move(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the ledger and return each row's destination: history, feed only or ledger."""
    lookups = Tables(spark, data_dir)
    tables = _run_stream_replay(
        lookups["stock_ledger"], ledger.drain_ledger, lookups, settings
    )

    def tag_destination(df: DataFrame, destination: str, *extra_cols: str) -> DataFrame:
        return df.select("tran_id", lit(destination).alias("destination"), *extra_cols)

    archived = tag_destination(
        tables["history"], "history", "post_date", "supplier_id", "to_loc"
    )
    feed_only = tag_destination(tables["tran_feed"].filter(~is_archived()), "feed_only")
    retained = tag_destination(tables["stock_ledger"], "ledger")
    return archived.unionByName(feed_only.union(retained), allowMissingColumns=True)


def stream_transfer_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair streamed outbound rows with all matching inbound rows within a day, as a left join."""
    tables = _run_stream_replay(
        Tables(spark, data_dir)["stock_ledger"], ledger.pair_transfer_rows
    )
    return add_unpaired_outbound(tables["transfer_pairs"], tables["transfer_sides"])


def stream_current_cost(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current cost per supply source from a stream of out-of-order cost changes."""
    changes = Tables(spark, data_dir)["cost_history"]
    tables = _run_stream_replay(
        changes, costs.keep_current_costs, settings, deal_by="active_date"
    )
    return tables["current_costs"]
