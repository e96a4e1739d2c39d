from pathlib import Path

import pytest

from claimloom import TableStore
from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import stage
from claimloom.sources.store import Partitions
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "my store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_table(
        spark, "key string, value int", rows
    ).coalesce(1)


def test_replaced_table_is_kept_on_disk_but_no_longer_read(store, pairs):
    store.replace("t", pairs(("a", 1)))
    store.replace("t", pairs(("b", 2)))
    assert collect_sorted_rows(store.read("t")) == [("b", 2)]
    (unused_dir,) = store.unused_folders()
    assert Path(unused_dir).is_dir()


def test_empty_table_preserves_schema(store, pairs):
    store.replace("t", pairs())
    assert store.read("t").dtypes == [("key", "string"), ("value", "int")]
    assert store.read("t").isEmpty()


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(ValueError, match="no table called absent"):
        store.read("absent")


def test_failed_commit_leaves_tables_unchanged(store, pairs):
    store.replace("t", pairs(("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.commit("stopped") as txn:
        txn.append("t", pairs(("b", 2)))
        txn.replace("other", pairs(("c", 3)))
        assert collect_sorted_rows(txn.read("t", like=pairs())) == [("a", 1), ("b", 2)]
        raise KeyboardInterrupt
    assert store.table_names() == ["t"] and not store.has_commit("stopped")
    assert collect_sorted_rows(store.read("t")) == [("a", 1)]


def test_commit_once_is_idempotent_per_label(spark, store, pairs):
    for label in ("run/1", "run/1", "run/11"):
        reopened = TableStore(spark, store.root)
        reopened.commit_once(label, lambda txn: txn.append("t", pairs(("a", 1))))
    assert collect_sorted_rows(store.read("t")) == [("a", 1), ("a", 1)]


def test_merge_upserts_and_deletes_by_key(store, pairs):
    with store.commit() as txn:
        untouched_files = txn.append("t", pairs(("z", 9))).inputFiles()
        txn.append("t", pairs((None, 0), ("a", 1), ("a", 1), ("b", 2), ("c", 3)))
    updates_df = pairs((None, 5), ("a", 6), ("d", 7))
    with store.commit() as txn:
        txn.merge(
            "t", updates_df, ["key"], deleting=updates_df.union(pairs(("b", None)))
        )
    assert collect_sorted_rows(store.read("t")) == [
        (None, 5),
        ("a", 6),
        ("c", 3),
        ("d", 7),
        ("z", 9),
    ]
    assert set(untouched_files) < set(store.read("t").inputFiles())


def test_small_upsert_writes_only_changed_rows(scattered, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BROADCAST_LIMIT_BYTES", 0)
    store = TableStore(scattered, str(tmp_path))
    store.replace("t", scattered.range(50_000).selectExpr("id", "0 AS v"))
    base_files = set(store.read("t").inputFiles())
    with store.commit() as txn:
        txn.merge(
            "t", scattered.range(0, 50_000, 500).selectExpr("id", "1 AS v"), ["id"]
        )
        keys_df = stage(scattered.range(499, 502))
        assert collect_sorted_rows(txn.matching("t", keys_df, keys_df)) == [
            (499, 0),
            (500, 1),
            (501, 0),
        ]
    table = store.read("t")
    assert tuple(table.selectExpr("count(*)", "sum(v)").first()) == (50_000, 100)
    assert scattered.read.parquet(*set(table.inputFiles()) - base_files).count() == 100


@pytest.mark.parametrize("stored_rows", [5, 50_000])
def test_changes_are_compacted_at_folder_limit(spark, store, monkeypatch, stored_rows):
    monkeypatch.setattr("claimloom.sources.store.MAX_CHANGE_FOLDERS", 3)
    base_df = store.replace(
        "t", spark.range(0, stored_rows, 1, 1).selectExpr("id", "0 AS v")
    )
    for batch in range(1, 5):
        updates_df = create_literal_table(
            spark, "id long, v int", [(0, batch), (-batch, batch)]
        ).coalesce(1)
        with store.commit() as txn:
            txn.merge(
                "t", updates_df, ["id"], deleting=spark.range(batch, batch + 1, 1, 1)
            )
    table = store.read("t")
    assert collect_sorted_rows(table.filter("id < 5")) == [
        (-4, 4),
        (-3, 3),
        (-2, 2),
        (-1, 1),
        (0, 4),
    ]
    assert len({Path(file).parent for file in table.inputFiles()}) <= 3
    assert (base_df.inputFiles()[0] in table.inputFiles()) == (stored_rows > 5)


def test_replace_overwrites_only_specified_partitions(store, pairs):
    df = pairs((None, 0), ("a/b c", 1), ("kept", 2), ("emptied", 3))
    target_partitions = Partitions.of(df.filter("value <> 2"), "key")
    with store.commit() as txn:
        txn.append("t", df, by="key")
        assert collect_sorted_rows(txn.read("t", df, target_partitions), "value") == [
            (0,),
            (1,),
            (3,),
        ]
        txn.replace("t", pairs((None, 4), ("a/b c", 5)), target_partitions)
    assert collect_sorted_rows(store.read("t")) == [
        (None, 4),
        ("a/b c", 5),
        ("kept", 2),
    ]


def test_commit_deletes_staged_files_and_labels_persist_across_commits(
    spark, store, pairs
):
    staged_files = []
    store.commit_once(
        "first", lambda txn: staged_files.extend(stage(pairs(("a", 1))).inputFiles())
    )
    assert staged_files and not any(
        Path.from_uri(file).exists() for file in staged_files
    )
    for number in range(11):
        store.commit_once(f"later {number}", lambda txn: None)
    reopened = TableStore(spark, store.root)
    assert all(map(reopened.has_commit, ["first", "later 3", "later 10"]))
    assert not reopened.has_commit("later 11")
