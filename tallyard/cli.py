"""The command line: `python -m tallyard --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tallyard.operators.days import booked_between
from tallyard.plans import (
    catch_up,
    chosen_transfers,
    fulfilment,
    ledger_drain,
    settlement_parts,
)
from tallyard.plans.day_end import run_day_end
from tallyard.plans.reversal import reverse_settlement
from tallyard.plans.settlement import run_settlement
from tallyard.plans.validation import RunAborted, Verdict, check_settlement
from tallyard.queries.catalog import all_queries
from tallyard.session import build_session
from tallyard.settings import RunSettings, SettingsError
from tallyard.sources.records import DEFAULT_BUCKETS
from tallyard.sources.schemas import OUTPUT_TABLES
from tallyard.sources.scratch import get_session_scratch
from tallyard.sources.store import Run, TableStore
from tallyard.sources.tables import Tables
from tallyard.streaming import costs, feed, ledger
from tallyard.streaming.inbox import Inbox

log = logging.getLogger(__name__)

EXIT_USAGE_ERROR = 2
EXIT_VIOLATIONS = 3

JOBS = {
    "stage-transactions": settlement_parts.stage_transactions,
    "create-virtual-transfers": settlement_parts.create_virtual_transfers,
    "range-items": settlement_parts.range_items,
    "post-commission": settlement_parts.post_commission,
    "approve-transfers": fulfilment.approve_transfers,
    "post-transfer-ledger": fulfilment.post_transfer_ledger,
    "ship-transfers": fulfilment.ship_transfers,
    "receive-transfers": fulfilment.receive_transfers,
    "close-transfers": fulfilment.close_transfers,
    "fulfil-transfers": fulfilment.fulfil_transfers,
    "fulfil-chosen-transfers": chosen_transfers.fulfil_chosen_transfers,
    "check-documents": fulfilment.check_documents,
    "move-ledger-rows": ledger_drain.move_ledger_rows,
    "backfill-postings": catch_up.backfill_postings,
    "reverse-settlement": reverse_settlement,
}
STREAMS = {
    "load-extracts": feed.load_extracts,
    "drop-resent-transactions": feed.drop_resent_transactions,
    "keep-net-positions": feed.keep_net_positions,
    "keep-daily-commission": feed.keep_daily_commission,
    "settle-batches": feed.settle_batches,
    "drain-ledger": ledger.drain_ledger,
    "pair-transfer-rows": ledger.pair_transfer_rows,
    "keep-current-costs": costs.keep_current_costs,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 2 for wrong arguments and 3 for violations."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(
        logging.DEBUG if args.debug else logging.INFO
    )
    try:
        with (
            nullcontext()
            if args.command is _list
            else get_session_scratch(build_session())
        ):
            return args.command(args) or 0
    except RunAborted as aborted:
        log.error("%s", aborted)
        return EXIT_VIOLATIONS
    except SettingsError as error:
        log.error("%s", error)
        return EXIT_USAGE_ERROR


def _settle(args: argparse.Namespace) -> None:
    """Settle a batch of the feed and publish the result."""
    settings = _settings(args)
    store = _open_store(args)
    batch = _batch(args, store)
    tables = run_settlement(
        store,
        args.run_id,
        settings,
        batch,
        strict=args.strict,
        hold_back=args.hold_back,
    )
    log.info(
        "%s",
        Verdict.of(tables.written_by(args.run_id, "settlement_violations")).message,
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_staged", "n_postings", "n_ledger_rows")
    ]
    tables.written_by(args.run_id, "work_groups").agg(*counts).show()


def _day_end(args: argparse.Namespace) -> None:
    """Finish the open transfers, drain the ledger and settle a batch of the feed."""
    settled = booked_between(args.booked_from, args.booked_before)
    _log_unresolved_violations(
        run_day_end(_open_store(args), args.run_id, _settings(args), settled)
    )


def _check(args: argparse.Namespace) -> int:
    """Publish the violations of a batch without settling it."""
    store = _open_store(args)
    verdict = check_settlement(store, args.run_id, _batch(args, store))
    log.info("%s", verdict.message)
    return 0 if verdict.may_proceed else EXIT_VIOLATIONS


def _job(args: argparse.Namespace) -> None:
    """Publish one run of a batch job."""
    job, store = JOBS[args.name], _open_store(args)
    offered = {
        "days": args.day,
        "chosen": _get_selected_transfers(args, store),
        "strict": args.strict or None,
        "hold_back": args.hold_back or None,
        "settlement_id": args.settlement,
    }
    given = {name: value for name, value in offered.items() if value is not None}
    arguments = {**_build_kwargs(job, args), **given}
    try:
        inspect.signature(job).bind("run", **arguments)
    except TypeError as error:
        raise SettingsError(f"{args.name}: {error}") from error
    _log_unresolved_violations(store.publish(args.run_id, job, **arguments))


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox."""
    job, spark = STREAMS[args.name], build_session()
    arguments = _build_kwargs(job, args, lookups=Tables(spark, args.source))
    inbox = Inbox(args.inbox, args.poll)
    store = TableStore(spark, args.output, n_buckets=args.buckets)
    job(inbox, store, **arguments).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a query on the delivered tables."""
    query = all_queries()[args.name]
    spark = build_session()
    arguments = _build_kwargs(query, args) if args.settings else {}
    _save_or_show(query(spark, args.source, **arguments), args)


def _list(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _table(args: argparse.Namespace) -> None:
    """Read the current state of a table."""
    _save_or_show(_open_store(args).snapshot()[args.name], args)


def _compact(args: argparse.Namespace) -> None:
    """Fold the parts that many runs have added to a table into one."""
    TableStore(build_session(), args.output).publish(
        args.run_id, Run.compact, args.name
    )


def _open_store(args: argparse.Namespace) -> TableStore:
    return TableStore(build_session(), args.output, args.source, args.buckets)


def _get_selected_transfers(
    args: argparse.Namespace, store: TableStore
) -> DataFrame | None:
    """The transfers named on the command line or in a table; None if there is no such choice."""
    if not args.transfer and not args.transfers:
        return None
    numbers = lit(args.transfer or []).cast("array<bigint>")
    named = store.spark.range(1).select(explode(numbers).alias("tsf_no"))
    if args.transfers:
        return named.union(store.spark.read.parquet(args.transfers).select("tsf_no"))
    return named


def _log_unresolved_violations(tables: Tables) -> None:
    if "document_violations" in tables:
        verdict = Verdict.of(tables["document_violations"])
        if not verdict.may_proceed:
            log.warning("unresolved in document_violations: %s", verdict.message)


def _batch(args: argparse.Namespace, store: TableStore) -> DataFrame:
    return store.snapshot()["tran_feed"].filter(
        booked_between(args.booked_from, args.booked_before)
    )


def _settings(args: argparse.Namespace) -> RunSettings:
    try:
        values = (
            tomllib.loads(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {args.settings}: {error}") from error
    return RunSettings.from_mapping(values)


def _build_kwargs(
    function: Callable, args: argparse.Namespace, **offered: Any
) -> dict[str, Any]:
    """Those of the offered arguments, and the settings, for which the function has parameters."""
    parameters = inspect.signature(function).parameters
    if "settings" in parameters:
        offered["settings"] = _settings(args)
    return {name: value for name, value in offered.items() if name in parameters}


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "DAY"}
    options = {
        "source": {"help": "folder of the delivered tables"},
        "output": {"help": "folder of the published runs"},
        "run-id": {"help": "names the run; a published run is not run again"},
        "settings": {"type": Path, "help": "TOML file with the run settings"},
        "booked-from": {**day, "help": "leave out rows booked before this day"},
        "booked-before": {
            **day,
            "help": "leave out rows booked from this day on, or at no time",
        },
        "strict": {
            "action": "store_true",
            "help": "publish nothing if there is a violation",
        },
        "hold-back": {
            "action": "store_true",
            "help": "set aside what would be a violation",
        },
        "transfer": {
            "type": int,
            "action": "append",
            "help": "act only on this transfer",
        },
        "transfers": {
            "help": "act only on the transfers whose tsf_no this Parquet table lists"
        },
        "settlement": {"help": "the run id of the settlement to reverse"},
        "day": {**day, "action": "append", "help": "a day to backfill, by default all"},
        "inbox": {"help": "folder in which files arrive"},
        "poll": {
            "help": "keep running and look for files this often, such as '5 minutes'"
        },
        "save": {
            "help": "write all rows to this new Parquet folder instead of showing some"
        },
    }
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Settle commission trade."
    )
    parser.add_argument(
        "--debug", action="store_true", help="log every table that is written"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="per keyed table of a new store",
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, required: str = "", optional: str = "", names: Any = None
    ) -> None:
        spelt = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(spelt, help=command.__doc__)
        sub.set_defaults(command=command)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for name in required.split():
            sub.add_argument(f"--{name}", required=True, **options[name])
        for name in optional.split():
            sub.add_argument(f"--{name}", **options[name])

    add(
        _settle,
        "source output run-id settings",
        "booked-from booked-before strict hold-back",
    )
    add(_check, "source output run-id", "booked-from booked-before")
    add(_day_end, "source output run-id settings", "booked-from booked-before")
    job_options = "settings day strict hold-back transfer transfers settlement"
    add(_job, "source output run-id", job_options, JOBS)
    add(_stream, "inbox source output", "settings poll", STREAMS)
    add(_query, "source", "settings save", all_queries())
    add(_list)
    add(_table, "output", "source save", OUTPUT_TABLES)
    add(_compact, "output run-id", names=OUTPUT_TABLES)
    return parser
