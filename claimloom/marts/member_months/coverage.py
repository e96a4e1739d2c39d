"""Convert coverage spans into calendar months and continuous enrollment periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import year_month
from claimloom.operators.intervals import merge_adjacent
from claimloom.settings import Settings


def covered_months(
    eligibility: DataFrame, group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Return year_month and month_start for each group and calendar month that a span overlaps.

    Overlapping spans are merged into one 12-bit mask per year, so rows are shuffled at year grain
    and exploded into months only afterwards.
    """
    spans = eligibility.filter(
        "trunc(enrollment_start_date, 'month') <= enrollment_end_date"
    ).selectExpr(
        *group_cols,
        f"greatest(enrollment_start_date, make_date({settings.first_year}, 1, 1)) AS first_day",
        f"least(enrollment_end_date, make_date({settings.last_year}, 12, 31)) AS last_day",
    )
    span_years = spans.filter("year(first_day) <= year(last_day)").withColumn(
        "year", F.expr("explode(sequence(year(first_day), year(last_day)))")
    )
    first_month = "IF(year = year(first_day), month(first_day), 1)"
    last_month = "IF(year = year(last_day), month(last_day), 12)"
    yearly_masks = span_years.groupBy(*group_cols, "year").agg(
        F.expr(
            f"bit_or(shiftleft(2, {last_month}) - shiftleft(1, {first_month})) AS month_bits"
        )
    )
    return (
        yearly_masks.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .filter("getbit(month_bits, month) = 1")
        .selectExpr(*group_cols, "make_date(year, month, 1) AS month_start")
        .withColumn("year_month", year_month("month_start"))
    )


def member_months(eligibility: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per patient, payer and covered month, ignoring spans with a null end date."""
    return covered_months(eligibility, ["patient_id", "payer"], settings).selectExpr(
        "patient_id",
        "year_month",
        "left(year_month, 4) AS year",
        "right(year_month, 2) AS month",
        "month_start",
        "last_day(month_start) AS month_end",
        "payer",
    )


def build_enrollment_periods(eligibility: DataFrame) -> DataFrame:
    """Return each patient's continuous coverage periods across payers, with the gap before each."""
    spans = eligibility.filter("patient_id IS NOT NULL").selectExpr(
        "patient_id",
        "enrollment_start_date AS period_start",
        "enrollment_end_date AS period_end",
    )
    # Periods are disjoint, so the date range bounds the size of each window partition.
    previous_end = F.lag("period_end").over(
        Window.partitionBy("patient_id").orderBy("period_start")
    )
    return merge_adjacent(
        spans, "patient_id", "period_start", "period_end"
    ).withColumns(
        {
            "covered_days": F.datediff("period_end", "period_start") + 1,
            "gap_days": F.datediff("period_start", previous_end) - 1,
        }
    )
