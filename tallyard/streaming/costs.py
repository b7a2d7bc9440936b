"""Streaming job for supplier cost changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.supplier_costs import current_costs
from tallyard.settings import RunSettings
from tallyard.sources.store import Run, TableStore
from tallyard.streaming.inbox import Inbox


def keep_current_costs(
    inbox: Inbox, store: TableStore, settings: RunSettings
) -> StreamingQuery:
    """Upsert changes into `current_costs`. The state holds each item source's effective cost."""

    def upsert_costs(run: Run, updates_df: DataFrame) -> None:
        run.upsert("current_costs", updates_df)

    costs_df = current_costs(inbox.rows(store.spark, "cost_history"), settings)
    return inbox.publish_updates(costs_df, store, "costs", upsert_costs)
