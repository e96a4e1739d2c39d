"""Tests for quote-based conversation threading. All conversations are synthetic."""

import random

from claimloom.llm import quotations
from claimloom.llm.quotations import thread_conversations
from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def run_threading(spark, rows):
    messages = create_literal_table(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return thread_conversations(
        with_conflicting_columns(messages, "position", "message", "quotes")
    )


def test_handles_nested_rewrapped_partial_and_unmatched_quotes_and_edge_case_rows(
    spark,
):
    long_text = generate_text(random.Random(0), 3000)
    turns = [
        "Which train should I take? The early one is cheaper.",
        "> WHICH train\r\n> should I take\r\nTake the late one, by all means.",
        "On Monday, Kim wrote:\n\n>The early one is cheaper!\nNot on Sundays, it isn't.",
        "> > Which train should I take?\n> Take the late one, by all means.\n"
        "Why?\n> Said elsewhere.\nOh.",
        "> A remark that is only made later on.\n2 > 1",
        "A remark that is only made later on.",
    ]
    rows = [(1, 10 * i, "user", text) for i, text in enumerate(turns)]
    rows += [
        rows[1],
        (2, None, None, None),
        (2, 5, "b", long_text),
        (2, 5, "a", f"> {turns[0]}"),
    ]
    rows += [
        (None, 1, "user", "Hello"),
        (None, 2, "user", ""),
        (None, 3, "user", ">hello.\nHi"),
    ]
    columns = "conv_id", "position", "depth", "turn", "parent_turn", "quotes", "text"
    assert collect_sorted_rows(run_threading(spark, rows), *columns) == [
        (None, 0, 0, 1, None, [], "Hello"),
        (None, 1, 1, 2, 1, [], ""),
        (None, 2, 1, 3, 1, [(1, 1)], "Hi"),
        (1, 0, 0, 0, None, [], turns[0]),
        (1, 1, 1, 10, 0, [(1, 0)], "Take the late one, by all means."),
        (1, 2, 2, 30, 10, [(1, 10), (2, 0)], "Why?\nOh."),
        (1, 3, 3, 40, 30, [], "2 > 1"),
        (1, 4, 4, 50, 40, [], turns[5]),
        (1, 5, 1, 20, 0, [(1, 0)], "Not on Sundays, it isn't."),
        (2, 0, 0, 5, None, [], ""),
        (2, 1, 1, 5, 5, [], long_text),
        (2, 2, 2, None, 5, [], ""),
    ]


def test_random_reply_trees_are_ordered_depth_first(scattered, monkeypatch):
    monkeypatch.setattr(quotations, "SIBLINGS_PER_BLOCK", 4)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 0)
    rng, rows, expected = random.Random(1), [], []
    for conv_id, num_turns in enumerate([1, 2, 7, 30]):
        texts = [generate_text(rng, 2) for _ in range(num_turns)]
        parents = [None] + [
            rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, num_turns)
        ]
        for turn, parent in enumerate(parents):
            quote = "" if parent is None else f"> {texts[parent]}\n"
            rows.append((conv_id, turn, "user", quote + texts[turn]))
        stack = [(0, 0)]
        for position in range(num_turns):
            turn, depth = stack.pop()
            expected.append(
                (conv_id, position, depth, turn, "user", texts[turn], parents[turn])
            )
            stack += [
                (child, depth + 1)
                for child in reversed(range(num_turns))
                if parents[child] == turn
            ]
    assert_same_rows(run_threading(scattered, rows).drop("quotes").collect(), expected)


def test_empty_table(spark):
    assert run_threading(spark, []).isEmpty()
