import os
from pathlib import Path

import pytest

from scoreloom.operators.core import tallies
from scoreloom.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import find_shuffle_exchanges


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_scans(monkeypatch):
    """Limit new cells per scan so that ``tallies`` refines small tables over multiple passes, as it does large ones."""
    monkeypatch.setattr(tallies, "NEW_CELLS_PER_SCAN", 1)


@pytest.fixture
def as_on_a_cluster(configure, many_scans):
    """Simulate a cluster on small inputs: many partitions and Arrow batches, multi-pass scans and shuffle joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that executes a DataFrame and counts the shuffled rows containing a given column.

    The count includes shuffles from DataFrames checkpointed during the test.
    """
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def count_shuffled_rows(result, column: str) -> int:
        result.collect()
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result)
        ]
        exchanges = {
            exchange.id(): exchange
            for plan in plans
            for exchange in find_shuffle_exchanges(plan)
            if column in exchange.schema().fieldNames()
        }
        return sum(
            exchange.metrics().apply("shuffleRecordsWritten").value()
            for exchange in exchanges.values()
        )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return count_shuffled_rows
