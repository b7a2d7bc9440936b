from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyard import TableStore
from tallyard.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def make_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes input tables to a temp directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def make_store(
    spark: SparkSession,
    make_dir: Callable[..., str],
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[..., TableStore]:
    """Return a factory for a `TableStore` with the given input tables and no published runs."""
    return lambda **tables: TableStore(
        spark, str(tmp_path_factory.mktemp("store")), make_dir(**tables)
    )


@pytest.fixture(scope="session")
def awkward_dir(make_dir: Callable[..., str]) -> str:
    return make_dir(**generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(make_dir: Callable[..., str]) -> str:
    return make_dir()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session configs and restore them after the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
