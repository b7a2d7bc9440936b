"""Materialize intermediate results to shared storage so that they survive executor loss.

Each temporary table is cleaned up by its owner: a `Scratch` for the intermediate steps of a
computation, or the session for results returned to a caller.
"""

from __future__ import annotations

import tempfile
from itertools import count
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is optional only in local mode, where it defaults to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch:
    """A scratch directory for intermediate tables. As a context manager, it cleans up on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "tallyard")
        self._numbers = count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def remove_at_exit(self) -> None:
        """Schedule cleanup at process exit, for use outside a `with` block."""
        self._folder.remove_at_exit()

    def new_path(self, label: str = "step") -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder.path}/{label}-{next(self._numbers)}"

    def keep(self, df: DataFrame, label: str = "step") -> DataFrame:
        """Write a DataFrame to Parquet and read it back. The result is valid until cleanup.

        This truncates the lineage and gives the optimizer accurate size statistics.
        """
        path = self.new_path(label)
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)


_RESULTS: dict[tuple[str, str], Scratch] = {}
_RESULTS_LOCK = Lock()


def get_session_scratch(spark: SparkSession) -> Scratch:
    """Get or create the application-wide scratch directory for results returned to callers.

    It is deleted at process exit. A long-running application can free it earlier by working
    inside `with get_session_scratch(spark):`.
    """
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    with _RESULTS_LOCK:
        if cache_key not in _RESULTS:
            _RESULTS[cache_key] = Scratch(spark)
            _RESULTS[cache_key].remove_at_exit()
        return _RESULTS[cache_key]


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the session's scratch directory."""
    return get_session_scratch(spark).new_path(label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the session's scratch directory and read it back."""
    return get_session_scratch(df.sparkSession).keep(df, label)
