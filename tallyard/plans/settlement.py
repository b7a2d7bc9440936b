"""Settle a batch of commission transactions.

    batch -> positions -> work groups -> transfers -> shipments, ledger rows 30 and 32
                       -> stock
                       -> postings at landed cost -> ledger rows 95
    new ledger rows and leftover postings -> feed and history
    batch and work groups -> lineage

All locations are settled in one pass. They share only the transfer number sequence and the
virtual warehouse stock, and stock changes are additive, so their order does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.operators import (
    items,
    ledger,
    lineage,
    netting,
    shipping,
    stock,
    transfers,
)
from tallyard.operators.prefilter import prefilter_by_keys
from tallyard.operators.violations import settlement_violations
from tallyard.plans import counters, validation, valuation
from tallyard.plans.counters import SERIAL, SHIPMENT, TRANSFER
from tallyard.plans.fulfilment import apply_stock_changes
from tallyard.plans.ledger_drain import exclude_already_copied
from tallyard.settings import RunSettings
from tallyard.sources.schemas import LEDGER_SCHEMA
from tallyard.sources.store import Run, TableStore
from tallyard.sources.tables import Tables

# A virtual transfer is shipped and received in full, so there is no stock to release on close.
FULL_TRANSFER_STEPS = (stock.RESERVE, stock.SHIP, stock.RECEIVE)


def run_settlement(
    store: TableStore,
    run_id: str,
    settings: RunSettings,
    batch: DataFrame | None = None,
    *,
    strict: bool = False,
    hold_back: bool = False,
    positions: DataFrame | None = None,
    mentioned: Mapping[str, int] | None = None,
    landed_costs: DataFrame | None = None,
) -> Tables:
    """Settle a batch, publish all changed tables atomically and return the resulting snapshot.

    Args:
        run_id: Unique run identifier. Resubmitting a published run is a no-op.
        batch: Feed rows to settle; defaults to the whole feed. Feed rows are not flagged as
            settled, so consecutive runs must be given disjoint batches.
        strict: Raise `SettlementAborted` on any violation, instead of only reporting it.
        hold_back: Exclude the feed and ledger rows of items without a primary source, which
            cause all violations, and copy them to the quarantine table.
        positions: Precomputed `valuation.get_positions_with_supplier` for the batch, so that
            retries on the same tables net it only once. They are read repeatedly, so they should
            come from a materialized table.
        mentioned: Precomputed `counters.get_max_referenced_numbers` for the input tables and the
            batch, so that multiple runs on the same input scan it for used numbers only once.
        landed_costs: Landed costs from an earlier run with the same settings and item tables,
            to publish and use for postings instead of recomputing them.
    """

    def settle(run: Run) -> None:
        settlement = Settlement(
            run, settings, batch, strict, hold_back, positions, mentioned, landed_costs
        )
        for step in settlement.steps():
            step()

    return store.publish(run_id, settle)


class Settlement:
    """The steps that settle one batch within a run.

    Steps submit their writes asynchronously. Each table is planned and written in the background
    as soon as its upstream tables are ready, so independent writes run concurrently.

    Netting starts on construction. Staging tables are scoped to the run, so staged data never
    leaks into the next one.
    """

    def __init__(
        self,
        run: Run,
        settings: RunSettings,
        batch: DataFrame | None = None,
        strict: bool = False,
        hold_back: bool = False,
        positions: DataFrame | None = None,
        mentioned: Mapping[str, int] | None = None,
        landed_costs: DataFrame | None = None,
    ) -> None:
        self._run = run
        self._tables = run.tables
        self._settings = settings
        self._batch = run.tables["tran_feed"] if batch is None else batch
        self._sources = run.tables["item_sources"]
        self._strict = strict
        self._hold_back = hold_back
        self._given_positions = positions
        self._mentioned = mentioned
        self._given_costs = landed_costs
        run.replace("staged_positions", self._net)
        self._settles_anything = run.start(
            "emptiness", lambda: not self._positions().isEmpty()
        )
        self._first_free: Future[dict[str, int]] | None = None

    def steps(self) -> list[Callable[[], None]]:
        """Return the steps of a full settlement in execution order."""
        return [
            self.validate,
            self.group,
            self.transfer,
            self.post,
            self.archive,
            self.link,
        ]

    def validate(self) -> None:
        """Report violations and quarantine held-back rows. Strict runs abort on any violation."""
        self._run.replace("settlement_violations", self._violations)
        if self._strict:
            violations = self._run.written("settlement_violations")
            validation.abort_on_violations(
                self._run, violations, validation.SettlementAborted
            )
        if self._hold_back:
            self._run.append("quarantine", self._held_rows)

    def group(self) -> None:
        """Build work groups by location and direction, and reserve their transfer numbers."""
        self._first_free = self._run.start("counters", self._free_numbers)
        self._run.append("work_groups", self._numbered_groups)
        self._run.start("issued numbers", self._move_counters)

    def transfer(self) -> None:
        """Write the transfers as shipped, received and closed, and apply their stock changes.

        Missing stock rows are inserted, which ranges the items at the virtual warehouses.
        """
        self._run.replace("staged_goods", self._numbered_goods)
        self._run.append("transfer_headers", self._closed_headers)
        self._run.append("transfer_lines", self._closed_lines)
        self._run.append("shipment_lines", self._received_shipments)
        apply_stock_changes(
            self._run, partial(self._stock_changes, *FULL_TRANSFER_STEPS)
        )

    def reserve(self) -> None:
        """Write approved transfers and reserve stock for a later run. Alternative to `transfer`."""
        self._run.replace("staged_goods", self._numbered_goods)
        self._run.append("transfer_headers", self._headers)
        self._run.append("transfer_lines", self._lines)
        apply_stock_changes(self._run, partial(self._stock_changes, stock.RESERVE))

    def post(self) -> None:
        """Write the commission postings and the landed costs used to value them."""
        costs = self._given_costs
        if costs is None:
            costs = partial(valuation.landed_costs, self._tables, self._settings)
        self._run.replace("landed_costs", costs)
        self._run.append("commission_postings", self._postings)

    def archive(self) -> None:
        """Move the new ledger rows and leftover postings to the feed and history tables.

        The new rows would be purged from the ledger in the same run, so they are never written to
        it. All moved rows have an archived code, so the feed rows come from the written history.
        """
        self._run.append(
            "history", lambda: ledger.to_history_rows(self._moved(), self._settings)
        )
        self._run.append("tran_feed", self._feed_rows)
        self._run.replace(
            "stock_ledger", self._staying_postings, where=ledger.IS_POSTING
        )

    def link(self) -> None:
        """Write the lineage linking the batch's transactions to their transfers and ledger rows."""
        self._run.append("lineage", self._lineage)

    def _net(self) -> DataFrame:
        positions = self._given_positions
        if positions is None:
            positions = valuation.get_positions_with_supplier(self._tables, self._batch)
        return positions.filter(col("n_sources") > 0) if self._hold_back else positions

    def _positions(self) -> DataFrame:
        if self._given_positions is not None:
            return self._net()
        return self._run.written("staged_positions")

    def _violations(self) -> DataFrame:
        return settlement_violations(
            self._positions(), self._leftovers(), self._sources
        )

    def _held_rows(self) -> DataFrame:
        """Return the rows to quarantine, prefiltering by unsourced item to minimize the shuffle."""
        ledger_rows = ledger.to_feed_rows(self._tables["stock_ledger"])
        candidates = self._batch.withColumn("held_from", lit("tran_feed")).unionByName(
            ledger_rows.withColumn("held_from", lit("stock_ledger"))
        )
        unsourced_items = items.filter_missing_primary_source(
            candidates.select("item").distinct(), self._sources
        )
        return items.filter_missing_primary_source(
            prefilter_by_keys(candidates, unsourced_items, "item"), self._sources
        )

    def _numbered_groups(self) -> DataFrame:
        groups = transfers.work_groups(self._positions())
        return transfers.number_transfers(groups, self._first(TRANSFER), self._settings)

    def _free_numbers(self) -> dict[str, int]:
        # The input feed is scanned anyway, so only scan the batch if it may contain other rows.
        batch_to_scan = self._batch if self._tables.current_parts("tran_feed") else None
        return counters.find_first_free_numbers(
            self._tables,
            counters.COUNTERS,
            batch=batch_to_scan,
            mentioned=self._mentioned,
        )

    def _first(self, counter: str) -> int:
        return self._first_free.result()[counter]

    def _move_counters(self) -> None:
        n_issued_expr = (
            F.max("first_tsf_no") + transfers.LEGS_PER_GROUP - self._first(TRANSFER)
        )
        n_issued = self._run.written("work_groups").agg(n_issued_expr).first()[0] or 0
        if n_issued > counters.DEFAULT_RANGE_SIZE:
            raise OverflowError(
                f"{n_issued} transfer numbers are more than were found to be free"
            )
        for counter, count in ((TRANSFER, n_issued), (SHIPMENT, n_issued), (SERIAL, 1)):
            self._run.counters[counter] = self._first(counter) + count

    def _legs(self) -> DataFrame:
        return transfers.build_numbered_legs(
            self._run.written("work_groups"), self._settings
        )

    def _numbered_goods(self) -> DataFrame:
        goods = transfers.build_transfer_goods(self._positions(), self._sources)
        return transfers.number_lines(goods, self._run.written("work_groups"))

    def _headers(self) -> DataFrame:
        return transfers.create_transfer_headers(self._legs(), self._settings)

    def _lines(self) -> DataFrame:
        return transfers.create_transfer_lines(
            self._run.written("staged_goods"), self._settings
        )

    def _closed_headers(self) -> DataFrame:
        return transfers.close_headers(self._headers(), self._settings)

    def _closed_lines(self) -> DataFrame:
        return transfers.close_lines(shipping.ship_lines(self._lines()), self._settings)

    def _received_shipments(self) -> DataFrame:
        """Build received shipments, numbered by offset from `tsf_no` to avoid a sort or join."""
        shipment_no = col("tsf_no") - self._first(TRANSFER) + self._first(SHIPMENT)
        shipments = shipping.create_shipments(
            self._lines().withColumn("shipment", shipment_no)
        )
        return shipping.mark_received(shipments, self._settings)

    def _stock_changes(self, *transfer_steps: stock.TransferStep) -> DataFrame:
        return stock.compute_virtual_transfer_changes(
            self._positions(), self._settings, *transfer_steps
        )

    def _postings(self) -> DataFrame:
        costs = self._run.written("landed_costs")
        return ledger.commission_postings(self._positions(), costs, self._settings)

    def _leftovers(self) -> DataFrame:
        leftover_postings = validation.get_leftover_postings(
            self._tables, self._settles_anything.result()
        )
        return (
            items.filter_with_primary_source(leftover_postings, self._sources)
            if self._hold_back
            else leftover_postings
        )

    def _staying_postings(self) -> DataFrame:
        postings = self._tables["stock_ledger"].filter(ledger.IS_POSTING)
        if not self._settles_anything.result():
            return postings
        return (
            items.filter_missing_primary_source(postings, self._sources)
            if self._hold_back
            else postings.limit(0)
        )

    def _moved(self) -> DataFrame:
        settings = self._settings
        serial = self._first(SERIAL)
        columns = [*LEDGER_SCHEMA, "supplier_id"]
        leftover_postings = items.attach_primary_supplier(
            self._leftovers(), self._sources
        ).select(columns)
        postings = self._run.written("commission_postings")
        commission_rows = ledger.post_commission_ledger(
            postings, settings, serial
        ).select(columns)
        lines = self._lines().drop(*netting.LOCATION_KEY)
        transfer_rows = ledger.post_transfer_ledger(lines, settings, serial).select(
            *columns, "to_loc"
        )
        return transfer_rows.unionByName(
            commission_rows.union(leftover_postings), allowMissingColumns=True
        )

    def _feed_rows(self) -> DataFrame:
        return exclude_already_copied(self._tables, self._run.written("history"))

    def _lineage(self) -> DataFrame:
        rules = self._tables["code_rules"]
        transactions = netting.get_position_transactions(
            self._positions(), self._batch, rules
        )
        return lineage.build_link_lineage(
            transactions, lineage.build_leg_links(self._legs(), self._first(SERIAL))
        )
