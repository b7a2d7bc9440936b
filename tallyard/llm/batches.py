"""Helpers for running vectorised Python in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyard.llm.documents import text_or_empty

SLICE_BYTES = 4 << 20


def add_library_to_worker_path() -> None:
    """Add this library's location on the driver to the Python workers' PYTHONPATH.

    This is sufficient on a single machine or a shared mount. Otherwise, ship it with `--py-files`.
    """
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_by_size(sizes: Iterable[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows by size into contiguous slices, each exceeding `limit` by less than one row."""
    sizes = np.asarray(sizes, dtype=np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to the text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield kernel(texts[row_slice])
            pa.default_memory_pool().release_unused()

    add_library_to_worker_path()
    return arrow_udf(apply, result_type)(text_or_empty())


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each Arrow record batch and return a DataFrame with the given schema."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(batch)

    add_library_to_worker_path()
    return df.mapInArrow(apply, schema)
