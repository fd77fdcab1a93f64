"""Tests for publishing tables to the store and resolving the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from scoreloom.sources import store as store_module
from scoreloom.sources.store import MissingInputError, Store
from scoreloom.sources.workspace import get_checkpoint_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def read_sorted_rows(store, name="table"):
    return sorted(map(tuple, store.read(name).collect()))


def test_overwrite_replaces_rows_and_retains_previous_files(spark, store, tmp_path):
    store.write("table", create_key_value_df(spark, ("a", 1)))
    previous_files = set(tmp_path.rglob("*"))
    store.write("table", create_key_value_df(spark, ("b", 2)))
    assert read_sorted_rows(store) == [("b", 2)]
    assert previous_files < set(tmp_path.rglob("*"))


def test_uncommitted_version_is_ignored(spark, store):
    store.write("table", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), store.publishing("table", {}) as version_dir:
        create_key_value_df(spark, ("lost", 0)).write.parquet(version_dir)
        raise InterruptedError
    assert read_sorted_rows(store) == [("a", 1)]
    store.append("table", create_key_value_df(spark, ("b", 2)), {"mark": 1})
    assert (read_sorted_rows(store), store.notes("table")) == (
        [("a", 1), ("b", 2)],
        {"mark": 1},
    )


def test_tiered_compaction_preserves_all_appended_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 3)
    rows = [("a", batch_id % 4) for batch_id in range(11)]
    dir_counts = []
    for batch_id, row in enumerate(rows):
        store.append(
            "table", create_key_value_df(spark, row).coalesce(1), {"batch": batch_id}
        )
        dir_counts.append(
            len({Path(file).parent for file in store.read("table").inputFiles()})
        )
    assert dir_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert (read_sorted_rows(store), store.notes("table")) == (
        sorted(rows),
        {"batch": 10},
    )


def test_append_failure_after_compaction_leaves_table_unchanged(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 2)
    for value in (1, 2):
        store.append("table", create_key_value_df(spark, ("a", value)), {})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_publish", lambda *_: 1 / 0)
        store.append("table", create_key_value_df(spark, ("lost", 0)), {})
    store.append("table", create_key_value_df(spark, ("a", 3)), {})
    assert read_sorted_rows(store) == [("a", 1), ("a", 2), ("a", 3)]


def test_reads_latest_version_published_by_another_instance(spark, store, tmp_path):
    assert not store.has("table")
    for value in (1, 2):
        Store(spark, str(tmp_path)).write(
            "table", create_key_value_df(spark, ("a", value))
        )
    assert read_sorted_rows(store) == [("a", 2)]


def test_read_raises_on_missing_table(store):
    assert not store.has("table")
    with pytest.raises(MissingInputError):
        store.read("table")


def test_partition_can_be_overwritten_and_read_independently(spark, store):
    store.write(
        "table",
        create_key_value_df(spark, ("a", 1), ("a", 2), ("007", 3), ("x/y %", 4)),
        partition_by="key",
    )
    store.replace_partitions(
        "table", create_key_value_df(spark, ("a", 9), ("new", 5)), "key"
    )
    assert read_sorted_rows(store) == [("007", 3), ("a", 9), ("new", 5), ("x/y %", 4)]
    assert (
        spark.read.parquet(store.path(f"table/{store.version('table')}/key=a"))
        .first()
        .value
        == 9
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    assert store.write(
        "table", create_key_value_df(spark), partition_by="key"
    ).dtypes == [("key", "string"), ("value", "int")]
    assert read_sorted_rows(store) == []


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_UPSERTS", 3)
    expected = {}
    for value, key in enumerate("abacbda"):
        store.upsert("table", create_key_value_df(spark, (key, value)), ["key"], {})
        expected[key] = value
        assert read_sorted_rows(store) == sorted(expected.items())
    assert len({Path(file).parent for file in store.read("table").inputFiles()}) <= 3


def session_stub(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_uses_configured_path():
    assert (
        get_checkpoint_dir(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub(master, {}))


def test_local_session_falls_back_to_local_checkpoint_dir():
    assert Path(get_checkpoint_dir(session_stub("local[2]", {}))).is_dir()
