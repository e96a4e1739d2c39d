"""Compare sketch-based estimates with exact results."""

from decimal import Decimal

import pytest

from claimloom.analytics import estimates
from claimloom.operators.lookups import create_literal_table
from tests.support import collect_sorted_rows


@pytest.fixture(params=["sample_dir", "messy_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that the rows match, allowing the last column to differ by 5% or by 2."""
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )
    assert len(estimated) == len(exact)


def test_column_profile_is_accurate_from_empty_to_high_cardinality(spark):
    cardinalities = [1, 40, 3_000, 16_000, 60_000, 1_000_000]
    df = spark.range(cardinalities[-1]).selectExpr(
        *(f"id % {n} AS n{n}" for n in cardinalities)
    )
    profile_df = estimates.profile_columns({"full": df, "empty": spark.range(0)})
    exact = [("full", f"n{n}", cardinalities[-1], 0, n) for n in cardinalities] + [
        ("empty", "id", 0, 0, 0)
    ]
    assert_close_counts(collect_sorted_rows(profile_df), exact)


def test_percentile_is_exact_beyond_double_precision(spark):
    amount = Decimal("123456789012345678.123456")
    spend_df = create_literal_table(
        spark,
        "patient_id string, year_month string, service_category_1 string, total_paid decimal(38,6)",
        [("P", "202201", "Other", amount)],
    )
    assert collect_sorted_rows(estimates.estimate_spend_percentiles(spend_df)) == [
        (2022, "Other", 1, amount, amount, amount)
    ]
