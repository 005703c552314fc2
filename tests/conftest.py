from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from sparkrisk.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_SLICE_KEY, build_session
from tests import odd_tables
from tests.compare import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("sparkrisk tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(setting):
    """Force small inputs through the code paths for data too large to broadcast or to sort in a single task."""
    setting(ROWS_PER_SLICE_KEY, 5)
    setting(MAX_BROADCAST_BYTES_KEY, 0)


@pytest.fixture(params=["ordinary", "huge"])
def any_size(request):
    """Run a test on both the default and the large-data (``as_if_huge``) code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every write, checkpoint and collect in a test, including within micro-batches."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def patch_action(target_cls: type, name: str) -> None:
        action = getattr(target_cls, name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_physical_plan(self if target_cls is dataframe_cls else self._df)
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, name, wrapper)

    for name in ("checkpoint", "collect", "toArrow"):
        patch_action(dataframe_cls, name)
    for name in ("parquet", "text", "csv"):
        patch_action(DataFrameWriter, name)
    return captured_plans


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory, odd_rows) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return odd_tables.generate_all_tables()


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory, odd_rows) -> str:
    """Create a dataset in which every table is empty except ``saved_models`` and ``monitor_batches``."""
    tables = {
        name: rows if name in ("saved_models", "monitor_batches") else []
        for name, rows in odd_rows.items()
    }
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["small", "odd"])
def data_dir(request) -> str:
    """Run a test against both the sample tables and the hand-built edge-case tables."""
    return request.getfixturevalue(request.param)
