"""Streaming jobs for the transaction feed. Other tables come from the static `lookups` snapshot."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.decimals import coalesce_zero, sum_or_zero
from tallyard.functions.nulls import all_not_null
from tallyard.operators import ledger, netting
from tallyard.operators.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_batch,
    find_duplicate_hashes,
    with_content_hash,
)
from tallyard.operators.joins import add_up
from tallyard.plans import valuation
from tallyard.settings import RunSettings
from tallyard.sources import extracts
from tallyard.sources.schemas import FEED_SCHEMA, OUTPUT_TABLES, conform_to_schema
from tallyard.sources.store import Run, TableStore
from tallyard.sources.tables import Tables
from tallyard.streaming.inbox import Inbox

log = logging.getLogger(__name__)


def load_extracts(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Append each text extract to `tran_feed` once; invalid records go to `rejected_records`."""

    def load_batch(run: Run, batch_df: DataFrame) -> None:
        is_rejected = isnotnull("rejection")
        observation = Observation()
        observed_df = batch_df.observe(
            observation, count_if(is_rejected).alias("n_rejected")
        )
        run.append("tran_feed", observed_df.filter(~is_rejected))
        run.wait()
        # Re-parsing only when there are rejected records is cheaper than caching every record.
        if n_rejected := observation.get["n_rejected"]:
            log.warning("run %s rejected %d records", run.run_id, n_rejected)
            run.append(
                "rejected_records", batch_df.filter(is_rejected).select("rejection.*")
            )

    reader = inbox.reader(store.spark).schema(extracts.RECORD_SCHEMA)
    raw_df = reader.options(**extracts.read_options()).csv(inbox.folder)
    return inbox.publish_rows(
        extracts.validate_records(raw_df), store, "extracts", load_batch
    )


def drop_resent_transactions(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Append deduplicated transactions to `tran_feed`, however late the duplicates arrive.

    Processed rows are tracked in `seen_transactions`, which avoids unbounded streaming state.
    Duplicates share a date, so a batch reads only its own day buckets, starting with just the
    hashes. Full rows are read only for days that have a duplicate hash.
    """

    def append_new_transactions(run: Run, batch_df: DataFrame) -> None:
        tables = run.tables
        incoming_df = with_content_hash(batch_df)

        def read_seen(dates_df: DataFrame) -> DataFrame:
            day_buckets = tables.buckets_of("seen_transactions", dates_df)
            return tables.in_buckets("seen_transactions", day_buckets)

        hashes_df = run.keep(incoming_df.select(*FINGERPRINT_COLUMNS))
        duplicates_df = run.keep(
            find_duplicate_hashes(hashes_df, read_seen(dates_df=hashes_df))
        )
        run.append(
            "tran_feed",
            deduplicate_batch(
                incoming_df, read_seen(dates_df=duplicates_df), duplicates_df
            ),
        )
        run.append(
            "seen_transactions",
            with_content_hash(conform_to_schema(run.written("tran_feed"), FEED_SCHEMA)),
        )

    return inbox.publish_rows(
        inbox.rows(store.spark, "tran_feed"), store, "dedup", append_new_transactions
    )


def keep_net_positions(
    inbox: Inbox, store: TableStore, lookups: Tables
) -> StreamingQuery:
    """Upsert changed totals into `net_positions`. The state holds a running total per position."""

    def upsert_positions(run: Run, updates_df: DataFrame) -> None:
        run.upsert(
            "net_positions",
            netting.apply_item_flags(updates_df, lookups["item_catalog"]),
        )

    totals_df = netting.aggregate_booked_totals(
        inbox.rows(store.spark, "tran_feed"), lookups["code_rules"]
    )
    return inbox.publish_updates(totals_df, store, "positions", upsert_positions)


def settle_batches(
    inbox: Inbox, store: TableStore, lookups: Tables, settings: RunSettings
) -> StreamingQuery:
    """Net each micro-batch independently and append its postings to `commission_postings`.

    Landed costs are published once per business date, so all batches are valued with the
    same costs, even across restarts.
    """

    def snapshot_landed_costs(run: Run) -> None:
        run.replace("landed_costs", valuation.landed_costs(lookups, settings))

    cost_run_id = f"landed-costs-{settings.business_date}"
    costs_df = store.publish(cost_run_id, snapshot_landed_costs).written_by(
        cost_run_id, "landed_costs"
    )

    def append_postings(run: Run, batch_df: DataFrame) -> None:
        positions_df = valuation.get_positions_with_supplier(lookups, batch_df)
        run.append(
            "commission_postings",
            ledger.commission_postings(positions_df, costs_df, settings),
        )

    stream_df = inbox.rows(store.spark, "tran_feed").select(*netting.NETTED_COLUMNS)
    return inbox.publish_rows(stream_df, store, "settlement", append_postings)


def keep_daily_commission(
    inbox: Inbox, store: TableStore, lookups: Tables
) -> StreamingQuery:
    """Maintain `daily_commission`: movement per booking day and location, including late rows.

    Each micro-batch is aggregated as a static DataFrame and added to the affected days' totals.
    A stateful stream would have to join the catalog before aggregating, without adaptive query
    execution to handle the skew from best-selling items.
    """
    key_columns = OUTPUT_TABLES["daily_commission"].key

    def upsert_daily_totals(run: Run, batch_df: DataFrame) -> None:
        positions_df = netting.net_positions(
            batch_df,
            lookups["item_catalog"],
            lookups["code_rules"],
            by=["booking_day", "backdated"],
        )
        measures = {
            "n_rows": F.sum("n_rows"),
            "net_units": sum_or_zero("net_units"),
            "net_amount": sum_or_zero("net_amount"),
            "n_backdated": coalesce_zero(F.sum(when(col("backdated"), col("n_rows")))),
        }
        daily_df = positions_df.groupBy(*key_columns).agg(
            *(measures[name].alias(name) for name in measures)
        )
        run.upsert("daily_commission", daily_df, partial(add_up, keys=key_columns))

    booking_day = col("tran_data_timestamp").cast("date")
    booked_df = inbox.rows(store.spark, "tran_feed").filter(
        all_not_null("tran_data_timestamp")
    )
    stream_df = booked_df.select(
        *netting.NETTED_COLUMNS,
        booking_day.alias("booking_day"),
        (col("tran_date") < booking_day).alias("backdated"),
    )
    return inbox.publish_rows(stream_df, store, "daily-commission", upsert_daily_totals)
