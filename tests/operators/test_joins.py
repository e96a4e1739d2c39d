from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import new_scratch_path, stage
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "how, null_safe, expected",
    [
        ("inner", False, [("a", 1, "x")]),
        ("left", False, [(None, 3, None), ("a", 1, "x"), ("b", 2, None)]),
        ("anti", False, [(None, 3), ("b", 2)]),
        ("semi", True, [(None, 3), ("a", 1)]),
    ],
)
def test_join_spread_matches_plain_join(spark, how, null_safe, expected):
    left_df = create_literal_table(
        spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)]
    )
    right_df = create_literal_table(
        spark, "key string, label string", [("a", "x"), (None, "y")]
    )
    assert (
        collect_sorted_rows(
            joins.join_spread(left_df, right_df, ["key"], how, null_safe=null_safe)
        )
        == expected
    )


def test_join_spread_splits_skew_between_aggregations_on_join_key(scattered):
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = scattered.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        return "skew=true" in get_physical_plan(totals_df)

    assert uses_skew_join(joins.join_spread(df, counts_df, ["key"]))
    assert not uses_skew_join(df.join(counts_df, "key"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_hot_keys_and_preserves_row_counts(
    scattered, how, null_safe
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 999 END AS key"
    left_df = scattered.range(900_000, numPartitions=16).selectExpr(key_expr)
    right_df = create_literal_table(
        scattered, "key bigint", zip([None, 0, *range(500)])
    )
    salted_df = joins.join_salted(left_df, right_df, ["key"], how, null_safe)
    counts = (
        salted_df.groupBy("key", F.spark_partition_id().alias("task")).count().collect()
    )

    expected_df = joins.join_spread(
        left_df, F.broadcast(right_df), ["key"], how, null_safe=null_safe
    )
    expected = dict(expected_df.groupBy("key").count().collect())
    actual = Counter()
    for key, _, count in counts:
        actual[key] += count
        assert key not in (0, None) or count < expected[key] / 2
    assert actual == expected


def test_salted_join_splits_hundreds_of_hot_keys(scattered, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df = scattered.range(30_000, numPartitions=10).selectExpr("id % 300 AS id")
    joined_df = joins.join_salted(df, scattered.range(300), ["id"])
    grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy("id")
    actual = collect_sorted_rows(
        grouped.agg(F.count("*"), F.count_distinct("task") > 1)
    )
    assert actual == [(key, 100, True) for key in range(300)]


@pytest.mark.parametrize("rows_per_salt", [20, 20_000])
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_join_by_group_matches_plain_joins(scattered, monkeypatch, how, rows_per_salt):
    """Half of the rows share one group key, which is a hot key at the lower salting threshold."""
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    key_exprs = (
        "IF(id % 2 = 0, 0, nullif(id % 31, 1)) AS claim",
        "nullif(id % 3, 2) AS line",
    )
    left_df = scattered.range(400, numPartitions=4).selectExpr(
        "id", *key_exprs, "id % 5 AS patient"
    )
    categories_df = scattered.range(40).selectExpr(*key_exprs, "id AS category")
    stays_df = scattered.range(20).selectExpr(
        key_exprs[0], "id % 5 AS patient", "id AS stay"
    )
    join_specs = [(categories_df, ["claim", "line"]), (stays_df, ["claim", "patient"])]
    expected_df = left_df
    for right_df, join_keys in join_specs:
        expected_df = joins.join_spread(
            expected_df, F.broadcast(right_df), join_keys, how, "id % 7 > 0"
        )
    joined_df = joins.join_by_group(
        left_df, "claim", join_specs, how, where="id % 7 > 0"
    )
    actual = collect_sorted_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == collect_sorted_rows(expected_df)
    assert (len({row[-1] for row in actual if row[1] == 0}) > 1) == (
        rows_per_salt == 20
    )


def test_join_by_group_scales_partitions_with_input_size(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "2")
    df = scattered.range(4_000_000).selectExpr("id DIV 40 AS claim")
    lookup_df = scattered.range(100_000).selectExpr("id AS claim")
    joined_df = joins.join_by_group(df, "claim", [(lookup_df, ["claim"])])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 1_000_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives(scattered):
    df = scattered.range(200_000)
    keys_df = scattered.range(0, 200_000, 10)
    filtered_df = joins.apply_bloom_filter(df, keys_df, ["id"], or_where="id = 7")
    match_count, total_count = filtered_df.selectExpr(
        "count_if(id % 10 = 0 OR id = 7)", "count(*)"
    ).first()
    assert match_count == 20_001 and total_count - match_count < 50


def test_stored_side_is_broadcast_only_below_the_limit(scattered):
    df = scattered.range(10)
    assert "Broadcast" in get_physical_plan(
        joins.join_to_stored(df, scattered.range(10), ["id"])
    )
    large_df = scattered.range(10**6)
    assert "Broadcast" not in get_physical_plan(
        joins.join_to_stored(df, large_df, ["id"], "left")
    )
    # An inner join broadcasts only the fixed-size Bloom filter.
    inner_plan = get_physical_plan(joins.join_to_stored(df, large_df, ["id"]))
    assert (
        inner_plan.count("BroadcastHashJoin")
        == inner_plan.count("BroadcastHashJoin [pmod(")
        == 1
    )


def test_semi_join_filters_unmatched_keys_before_shuffle(scattered, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BROADCAST_LIMIT_BYTES", 0)
    stored_df = scattered.range(6).selectExpr("id % 2 AS id", "id AS label")
    joined_df = joins.join_to_stored(scattered.range(100), stored_df, ["id"], "semi")
    assert (
        "Exchange hashpartitioning"
        in get_physical_plan(joined_df).partition("BroadcastHashJoin [pmod(")[0]
    )
    assert collect_sorted_rows(joined_df) == [(0,), (1,)]


def test_lookup_is_broadcast_only_below_the_limit(scattered, monkeypatch):
    def is_broadcast():
        lookup_df = joins.broadcast_if_small(scattered.range(100))
        return "BroadcastHashJoin" in get_physical_plan(
            scattered.range(1000).join(lookup_df, "id")
        )

    assert is_broadcast()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert not is_broadcast()


def test_stage_writes_to_session_checkpoint_dir(scattered, tmp_path):
    scattered.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    scattered.conf.set("spark.checkpoint.dir", str(tmp_path))
    staged_df = stage(scattered.range(3))
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        file.startswith(Path(tmp_path).as_uri()) for file in staged_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock(conf={})
    session.sparkContext.configure_mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session)
