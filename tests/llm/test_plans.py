"""Physical plan checks for every step, including staged writes. All texts are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.quotations import thread_conversations
from claimloom.operators import joins
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import stage
from tests.llm.support import documents
from tests.support import get_physical_plan, collect_sorted_rows

FORBIDDEN_PLAN_NODES = re.compile(
    r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin|Broadcast\w+"
)


@pytest.fixture
def plans(monkeypatch):
    """Capture each Parquet write's physical plan, treating all tables as too large to broadcast."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    return captured_plans


def test_decontamination_avoids_python_udfs_and_broadcasts(scattered, plans):
    docs = documents(
        scattered, [(1, "So, what is two plus two?"), (2, "What is it?"), (3, None)]
    )
    items = create_literal_table(
        scattered, "item_id long, text string", [(1, "What is two plus two")]
    )
    assert collect_sorted_rows(stage(drop_contaminated(docs, items)), "doc_id") == [
        (2,),
        (3,),
    ]
    assert len(plans) > 1 and not FORBIDDEN_PLAN_NODES.findall("\n".join(plans))


def test_threading_avoids_python_udfs_and_broadcasts(scattered, plans):
    texts = [
        "Lunch at noon?",
        "I am away.",
        "> Lunch at noon?\nYes.",
        "> I am away.\nPity.",
    ]
    schema = "conv_id long, turn int, role string, text string"
    messages = create_literal_table(
        scattered, schema, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    threaded = collect_sorted_rows(
        stage(thread_conversations(messages)), "position", "text"
    )
    assert threaded == list(
        enumerate(["Lunch at noon?", "I am away.", "Pity.", "Yes."])
    )
    assert len(plans) > 1 and not FORBIDDEN_PLAN_NODES.findall("\n".join(plans))
