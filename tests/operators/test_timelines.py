"""Compare the sequence and interval operators with brute-force results on random rows."""

import itertools
import random
from datetime import date, timedelta

import pytest

from claimloom.operators import intervals, sequences
from claimloom.operators.lookups import create_literal_table
from tests.support import assert_same_rows, collect_sorted_rows

RANGES = intervals.IntervalColumns("key", "id", "first", "last")
RANGE_SCHEMA = "key string, id string, first date, last date"


@pytest.fixture
def events():
    rng = random.Random(5)
    return sorted(
        (
            rng.choice("aaab"),
            rng.randrange(9),
            step,
            rng.choice([None, rng.randrange(999)]),
        )
        for step in range(120)
    )


@pytest.fixture
def ranges():
    """Generate mostly short intervals, including some with reversed, null or extreme bounds."""
    rng = random.Random(7)
    rows = [("c", "endless", date(1900, 1, 1), date(9999, 12, 31))]
    for i in range(300):
        start = date(2022, 1, 1) + timedelta(rng.randrange(400))
        end = start + timedelta(rng.choice([-3, 0, 0, 1, 2, 4] * 5 + [40]))
        bounds = [None if rng.random() < 0.1 else day for day in (start, end)]
        rows.append((rng.choice("aabbc"), f"r{i}", *bounds))
    return rows


def contains(interval, day):
    return (
        None not in (interval[2], interval[3], day)
        and interval[2] <= day <= interval[3]
    )


def find_overlapping_pairs(rows):
    return {
        (left[0], *sorted([left[1], right[1]]))
        for left, right in itertools.permutations(rows, 2)
        if left[0] == right[0]
        and (contains(left, right[2]) or contains(left, right[3]))
    }


def test_running_aggregates_and_next_row_span_days(scattered, events):
    df = create_literal_table(
        scattered, "key string, day int, step int, value int", events
    )
    df = sequences.with_running_max(df, "key", "day", "step", "value", "highest")
    df = sequences.with_reverse_running_min(df, "key", "day", "step", "value", "lowest")
    df = sequences.with_next_row(df, "key", "day", "step", "next")
    expected = []
    for _, group in itertools.groupby(events, key=lambda event: event[0]):
        timeline = list(group)
        for i, event in enumerate(timeline):
            prefix = [value for *_, value in timeline[: i + 1] if value is not None]
            suffix = [value for *_, value in timeline[i:] if value is not None]
            next_step = timeline[i + 1][2] if i + 1 < len(timeline) else None
            expected.append(
                (
                    event[2],
                    max(prefix, default=None),
                    min(suffix, default=None),
                    next_step,
                )
            )
    assert_same_rows(
        collect_sorted_rows(df, "step", "highest", "lowest", "next.step"), expected
    )


def test_single_key_and_day_is_split_into_ordered_partitions(scattered):
    df = scattered.range(4000).selectExpr(
        "'busy' AS key", "struct(0 AS day, id) AS event"
    )
    partitioned_df = sequences.with_range_partition_id(df, "key", "event", "part")
    partition_ids = [
        partition_id
        for _, partition_id in collect_sorted_rows(partitioned_df, "event", "part")
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and max(map(partition_ids.count, set(partition_ids))) < 1000
    )


def test_each_overlapping_pair_is_found_once(scattered, ranges):
    pairs_df = intervals.find_overlap_pairs(
        create_literal_table(scattered, RANGE_SCHEMA, ranges), RANGES
    )
    assert collect_sorted_rows(pairs_df) == sorted(find_overlapping_pairs(ranges))


def test_overlap_groups_contain_exactly_the_overlapping_rows(scattered, ranges):
    groups_df = intervals.find_overlap_groups(
        create_literal_table(scattered, RANGE_SCHEMA, ranges), RANGES
    )
    groups_by_id = {}
    for _, row_id, group in collect_sorted_rows(groups_df):
        groups_by_id.setdefault(row_id, set()).add(group)
    pairs = find_overlapping_pairs(ranges)
    assert set(groups_by_id) == {row_id for _, *row_ids in pairs for row_id in row_ids}
    assert all(
        groups_by_id[left_id] & groups_by_id[right_id] for _, left_id, right_id in pairs
    )


def test_containing_intervals_are_counted(scattered, ranges):
    probes, candidates = ranges[150:], ranges[:150]
    result_df = intervals.with_containing_interval(
        create_literal_table(
            scattered, "key string, probe string, one date, two date", probes
        ),
        "one",
        "two",
        create_literal_table(scattered, RANGE_SCHEMA, candidates),
        RANGES,
        "holders",
    )
    expected = []
    for key, probe_id, start, end in probes:
        matching_ids = [
            row[1]
            for row in candidates
            if row[0] == key and contains(row, start) and contains(row, end)
        ]
        expected.append(
            (
                probe_id,
                matching_ids[0] if len(matching_ids) == 1 else None,
                len(matching_ids),
            )
        )
    assert_same_rows(collect_sorted_rows(result_df, "probe", "id", "holders"), expected)


def test_adjacent_intervals_merge_into_contiguous_spans(scattered, ranges):
    valid_ranges = [row for row in ranges[1:] if contains(row, row[2])]
    covered = {
        (key, day)
        for key, _, start, end in valid_ranges
        for day in range(start.toordinal(), end.toordinal() + 1)
    }
    starts = sorted((key, day) for key, day in covered if (key, day - 1) not in covered)
    ends = sorted((key, day) for key, day in covered if (key, day + 1) not in covered)
    df = create_literal_table(scattered, RANGE_SCHEMA, ranges[1:])
    assert collect_sorted_rows(
        intervals.merge_adjacent(df, "key", "first", "last")
    ) == [
        (key, date.fromordinal(start), date.fromordinal(end))
        for (key, start), (_, end) in zip(starts, ends)
    ]
