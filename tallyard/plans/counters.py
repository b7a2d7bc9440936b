"""Allocate sequence numbers from a free range above those already stored or referenced.

Dangling references count as used, so a ledger row or shipment that references a missing transfer
is never accidentally linked to a new one. Numbers issued by earlier runs are below their published
counters, so only externally supplied rows need to be scanned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyard.functions.identifiers import (
    BILL_PREFIX,
    ROW_ID_PREFIX,
    extract_number_after,
)
from tallyard.sources.store import Run
from tallyard.sources.tables import Tables

TRANSFER, SHIPMENT, SERIAL = COUNTERS = ("transfer", "shipment", "serial")

# A settlement uses about four transfer numbers per location.
DEFAULT_RANGE_SIZE = 2**26

# Reference columns are free-form. Values at or above this limit are treated as outliers:
# allocation avoids them instead of continuing from them.
_PLAUSIBLE_NUMBER_LIMIT = 2**62


def get_max_referenced_numbers(
    tables: Tables, counters: Sequence[str] = COUNTERS, batch: DataFrame | None = None
) -> dict[str, int]:
    """Return each counter's maximum number in the source tables and the batch, floored at 0."""
    max_dfs = (
        _unpivot_counters(df, [(name, F.max(number)) for name, number in entries])
        for df, entries in _sources(tables, dict.fromkeys(counters, 0), batch)
    )
    return dict(
        reduce(DataFrame.union, max_dfs)
        .groupBy("counter")
        .agg(F.max("number"))
        .collect()
    )


def find_first_free_numbers(
    tables: Tables,
    counters: Sequence[str],
    range_size: int = DEFAULT_RANGE_SIZE,
    batch: DataFrame | None = None,
    mentioned: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Return the first of `range_size` free numbers per counter, usually with one scan per table.

    Args:
        batch: Feed rows to check for references in addition to the source tables.
        mentioned: Precomputed `get_max_referenced_numbers` result for the same source tables and
            batch, which avoids that scan.
    """
    lower_bounds = {
        counter: tables.record.counters.get(counter, 1) - 1 for counter in counters
    }
    if mentioned is None:
        mentioned = get_max_referenced_numbers(tables, counters, batch)

    # The gap search is only needed when there is an outlier to avoid.
    max_numbers = {
        counter: max(lower_bound, mentioned[counter])
        for counter, lower_bound in lower_bounds.items()
    }
    if all(last_used < _PLAUSIBLE_NUMBER_LIMIT for last_used in max_numbers.values()):
        return {counter: last_used + 1 for counter, last_used in max_numbers.items()}
    unpivoted_dfs = (
        _unpivot_counters(df, entries)
        for df, entries in _sources(tables, lower_bounds, batch)
    )
    used_numbers = reduce(DataFrame.union, unpivoted_dfs).filter(isnotnull("number"))
    return {
        counter: last_used + 1
        for counter, last_used in _last_before_gap(used_numbers, range_size).collect()
    }


def reserve_numbers(
    run: Run, counter: str, count: int = 1, mentioned: Mapping[str, int] | None = None
) -> int:
    """Reserve `count` consecutive numbers for the run and return the first."""
    start_number = find_first_free_numbers(
        run.tables, [counter], max(count, DEFAULT_RANGE_SIZE), mentioned=mentioned
    )[counter]
    run.counters[counter] = start_number + count
    return start_number


def _sources(
    tables: Tables, lower_bounds: Mapping[str, int], batch: DataFrame | None
) -> Iterator[tuple[DataFrame, list[tuple[Column, Column]]]]:
    """Yield each table to scan with its (counter, number) pairs, nulling numbers below bounds."""
    source_tables = Tables(tables.spark, tables.source_dir)
    references = _counter_references()
    sources = [
        (source_tables[name], references[name])
        for name in references
        if name in source_tables
    ]
    if batch is not None:
        sources.append((batch, references["tran_feed"]))
    last_issued = [
        (counter, lit(lower_bound)) for counter, lower_bound in lower_bounds.items()
    ]
    sources.append((tables.spark.range(1, numPartitions=1), last_issued))

    for df, columns in sources:
        entries = [
            (lit(counter), when(number >= lower_bounds[counter], number.cast("bigint")))
            for counter, number in columns
            if counter in lower_bounds
        ]
        if entries:
            yield df, entries


def _counter_references() -> dict[str, list[tuple[str, Column]]]:
    """Map each table to the (counter, column) pairs for the numbers it references."""
    transaction_references = [
        (TRANSFER, col("ref_no_1")),
        (SERIAL, extract_number_after(ROW_ID_PREFIX, "tran_id")),
    ]
    return {
        "tran_feed": transaction_references,
        "stock_ledger": transaction_references,
        "transfer_headers": [
            (TRANSFER, col("tsf_no")),
            (TRANSFER, col("tsf_parent_no")),
        ],
        "shipment_lines": [
            (TRANSFER, col("distro_no")),
            (SHIPMENT, col("shipment")),
            (SHIPMENT, extract_number_after(BILL_PREFIX, "bol_no")),
        ],
    }


def _unpivot_counters(
    df: DataFrame, entries: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Unpivot (counter, number) expressions, which may be aggregates, into one row per pair."""
    pairs = (
        struct(name.alias("counter"), number.alias("number"))
        for name, number in entries
    )
    return df.select(array(*pairs).alias("pairs")).select(inline("pairs"))


def _last_before_gap(used_numbers: DataFrame, range_size: int) -> DataFrame:
    """Return a number followed by `range_size` free numbers for each counter.

    The largest candidate below the outlier limit is preferred. Numbers are bucketed into blocks of
    `range_size`: if the maximum of two adjacent blocks falls in the first, the second is free.
    """
    number = col("number")
    block = expr(f"number div {range_size}")
    max_per_pair = (
        used_numbers.withColumn("pair", explode(array(block, block - 1)))
        .groupBy("counter", "pair")
        .agg(F.max(number).alias("number"))
    )
    max_below_limit = F.max(when(number < _PLAUSIBLE_NUMBER_LIMIT, number))
    candidates = max_per_pair.filter(block == col("pair"))
    return candidates.groupBy("counter").agg(coalesce(max_below_limit, F.min(number)))
