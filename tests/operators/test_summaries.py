"""Tests for the ranking, set, reshaping and data quality check operators."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.operators import checks
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.ranking import get_top_fraction, with_running_totals
from claimloom.operators.reshape import (
    LabelBitmask,
    count_matches,
    format_nonzero_cells,
    build_wide_table,
)
from claimloom.operators.sets import k_means, aggregate_cooccurrences
from tests.support import assert_same_rows, collect_sorted_rows


def test_ranks_and_cumulative_shares_span_partitions(scattered):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), f"id{n}", rng.choice([5, 5, rng.randint(-9, 9)]))
        for n in range(400)
    ]
    rows += [("zero", "up", 4), ("zero", "down", -4)]
    expected = []
    for group in ("a", "b", "zero"):
        ranked = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        cumsum = list(itertools.accumulate(row[2] for row in ranked))
        for rank in range(math.ceil(len(ranked) / 2)):
            expected.append(
                (
                    *ranked[rank],
                    rank + 1,
                    cumsum[rank] / cumsum[-1] if cumsum[-1] else None,
                )
            )
    df = create_literal_table(scattered, "team string, id string, amount int", rows)
    assert_same_rows(
        get_top_fraction(df, "team", "amount", "id", one_in=2).collect(), expected
    )


def test_cooccurrence_totals_include_self_pairs(spark):
    rows = [(["a", "b"], 1), (["a", "b"], 2), (["b"], 4), ([], 8)]
    df = create_literal_table(spark, "items array<string>, paid int", rows)
    assert collect_sorted_rows(aggregate_cooccurrences(df, "items", ["paid"])) == [
        ("a", "a", 2, 3),
        ("a", "b", 2, 3),
        ("b", "b", 3, 7),
    ]


def test_k_means_assigns_one_cluster_per_distinct_set_when_fewer_than_k(spark):
    df = create_literal_table(spark, "items array<int>", zip([[0], [0], [1, 2]]))
    model = k_means(df, "items", vocabulary_size=3, segments=6)
    assert collect_sorted_rows(model.assign(df, "items")) == [
        ([0], 0, 0.0),
        ([0], 0, 0.0),
        ([1, 2], 1, 0.0),
    ]


def test_k_means_reseeds_empty_cluster(spark):
    weights = {
        range(4, 10): 21,
        range(4, 9): 20,
        range(5, 9): 19,
        range(1, 4): 15,
        range(1, 5): 14,
    }
    sets = [list(items) for items, weight in weights.items() for _ in range(weight)]
    df = create_literal_table(spark, "items array<int>", zip(sets))
    # The third cluster becomes empty; the set with 19 rows is then the farthest from its centroid.
    assert sorted(k_means(df, "items", vocabulary_size=10, segments=3).sizes) == [
        19,
        29,
        41,
    ]


def test_k_means_recovers_synthetic_clusters(spark):
    rng = random.Random(4)
    sets = [
        sorted(rng.sample(range(start, start + 6), 5))
        for start in (0, 6)
        for _ in range(60)
    ]
    model = k_means(
        create_literal_table(spark, "items array<int>", zip(sets)),
        "items",
        12,
        segments=2,
    )
    assert model.sizes.tolist() == [60, 60]
    assert np.sort(model.centres[:, :6].sum(axis=1)) == pytest.approx([0, 5])


def test_wide_table_handles_multiword_bitmask_and_special_column_names(spark):
    labels = [f"c{i}" for i in range(130)] + ["C0", "key", "a.b `c`", "it's \\"]
    rows = [
        ("x", name) for name in ("c63", "c64", "c129", "C0", "it's \\", "unknown")
    ] + [("y", None)]
    bitmask = LabelBitmask(labels)
    grouped_df = bitmask.per_group(
        create_literal_table(spark, "key string, label string", rows), ["key"], "label"
    )
    wide_df = build_wide_table(
        grouped_df,
        ["key"],
        ((name, f"IF({bitmask.has(name)}, 1, 0)") for name in labels),
    )
    assert wide_df.columns[-4:] == ["C0_", "key_", "a.b `c`", "it's \\"]
    assert collect_sorted_rows(
        wide_df.select("key", format_nonzero_cells(wide_df, ["key"], labels))
    ) == [
        ("x", "c63,c64,c129,C0,it's \\"),
        ("y", ""),
    ]


def test_count_matches_returns_zero_for_unmatched_rules(spark):
    counts_df = count_matches(spark.range(0), {"any": "true"}, "rule", "rows")
    assert collect_sorted_rows(counts_df) == [("any", 0)]


@pytest.mark.parametrize(
    "check, failures, status, passed",
    [
        (checks.unique("t", "code"), 1, "error", False),
        (checks.unique("t", "code", "number"), 0, "pass", True),
        (checks.not_null("t", "code", severity=checks.WARN), 2, "warn", True),
        (checks.accepted_values("t", "code", ["b"]), 1, "error", False),
    ],
)
def test_failure_count_and_status_per_check_type(
    spark, check, failures, status, passed
):
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 1), (None, 1), (None, 1)]
    df = create_literal_table(spark, "code string, number int", rows)
    results_df = checks.run_checks({"t": df}.get, [check])
    assert collect_sorted_rows(results_df, "failures", "status") == [(failures, status)]
    assert checks.report_checks(results_df) is passed


def test_running_totals_span_partitions_and_handle_null_group_key(scattered):
    df = scattered.range(200).selectExpr("IF(id < 150, NULL, id % 2) AS team", "id")
    totals_df = with_running_totals(
        df, "team", [F.desc("id")], place=F.lit(1), sum=F.col("id")
    )
    ids_by_team = {None: range(150), 0: range(150, 200, 2), 1: range(151, 200, 2)}
    assert collect_sorted_rows(totals_df) == [
        (team, row_id, len(ids[i + 1 :]), sum(ids[i + 1 :]))
        for team, ids in ids_by_team.items()
        for i, row_id in enumerate(ids)
    ]
