"""Aggregate claim lines into spend per patient and month, and compute PMPM averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import service_date
from claimloom.functions.dates import year_month
from claimloom.functions.sql import quoted
from claimloom.marts.service_categories.codes import CATEGORY_TREE, OTHER
from claimloom.marts.service_categories.rules import LINE_KEY, with_categories
from claimloom.operators.joins import Sample, union_all

PHARMACY_CATEGORY = "Pharmacy"
PATIENT_MONTH_KEY = ["patient_id", "year_month"]
SPEND_KEY = [*PATIENT_MONTH_KEY, "service_category_1", "service_category_2"]
MEASURES = ("paid", "allowed")


def build_spend_lines(
    lines: DataFrame,
    categories: DataFrame,
    pharmacy: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Return line amounts with their `SPEND_KEY`. A line counts fully in each of its categories."""
    common_cols = ["patient_id", "paid_amount", "allowed_amount"]
    medical_lines = lines.select(
        *LINE_KEY, *common_cols, year_month(service_date()).alias("year_month")
    )
    pharmacy_lines = pharmacy.select(
        *common_cols,
        year_month("dispensing_date").alias("year_month"),
        F.lit(PHARMACY_CATEGORY).alias("service_category_1"),
    )
    return union_all(
        [
            with_categories(medical_lines, categories, sample=sample).drop(*LINE_KEY),
            pharmacy_lines,
        ]
    )


def patient_month_spend(
    lines: DataFrame,
    categories: DataFrame,
    pharmacy: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Sum paid and allowed amounts per patient, month and category, regardless of enrollment."""
    totals = (
        F.sum(f"{measure}_amount").alias(f"total_{measure}") for measure in MEASURES
    )
    return (
        build_spend_lines(lines, categories, pharmacy, sample)
        .groupBy(*SPEND_KEY)
        .agg(*totals)
    )


def aggregate_member_month_amounts(
    member_months: DataFrame, spend: DataFrame
) -> DataFrame:
    """Return member months with `spent`, a map of totals by leaf category (null if no spend).

    A patient with two payers has their full spend in both rows. A month has few categories, so they
    are kept in one map and expanded to fifty columns only in `pivot_spend_by_category`.
    """
    category = F.expr("coalesce(service_category_2, service_category_1)")
    monthly_spend = (
        spend.withColumn("category", category)
        .groupBy(*PATIENT_MONTH_KEY)
        .agg(_totals_by_category())
    )
    return member_months.select(*PATIENT_MONTH_KEY, "payer").join(
        monthly_spend, PATIENT_MONTH_KEY, "left"
    )


def pivot_spend_by_category(amounts: DataFrame) -> DataFrame:
    """Pivot `spent` into non-null paid and allowed columns for each category at both levels."""
    passthrough_cols = amounts.drop("spent").columns
    column_specs = _get_wide_column_specs()
    leaf_measures = dict.fromkeys(
        term for terms in column_specs.values() for term in terms
    )
    leaf_amounts = amounts.selectExpr(
        *passthrough_cols,
        *(
            f"coalesce(spent[{quoted(category)}].total_{measure}, 0) AS `{category} {measure}`"
            for category, measure in leaf_measures
        ),
    )
    return leaf_amounts.selectExpr(
        *passthrough_cols,
        *(
            " + ".join(f"`{category} {measure}`" for category, measure in terms)
            + f" AS {name}"
            for name, terms in column_specs.items()
        ),
    )


def compute_pmpm(amounts: DataFrame) -> DataFrame:
    """Return each month's member count and the mean of each `pivot_spend_by_category` amount."""
    category_totals = (
        amounts.selectExpr(
            "year_month", "posexplode_outer(spent) AS (place, category, totals)"
        )
        .groupBy("year_month", "category")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS members"),
            *(
                F.sum(f"totals.total_{measure}").alias(f"total_{measure}")
                for measure in MEASURES
            ),
        )
    )
    monthly_totals = category_totals.groupBy("year_month").agg(
        F.sum("members").alias("member_months"), _totals_by_category()
    )
    pmpm_exprs = (
        f"CAST({name} AS DOUBLE) / member_months AS {name}"
        for name in _get_wide_column_specs()
    )
    return pivot_spend_by_category(monthly_totals).selectExpr(
        "year_month", "member_months", *pmpm_exprs
    )


def aggregate_member_month_paid(
    member_months: DataFrame, spend: DataFrame
) -> DataFrame:
    """Add total_paid to each member month, for reports that need no category breakdown."""
    paid_totals = spend.groupBy(*PATIENT_MONTH_KEY).agg(
        F.sum("total_paid").alias("total_paid")
    )
    joined = member_months.join(paid_totals, PATIENT_MONTH_KEY, "left")
    return joined.withColumn("total_paid", F.expr("coalesce(total_paid, 0)"))


def _totals_by_category() -> Column:
    entries = "collect_list(struct(category, struct(total_paid, total_allowed)))"
    return F.expr(
        f"map_from_entries({entries} FILTER (WHERE category IS NOT NULL)) AS spent"
    )


def _get_wide_column_specs() -> dict[str, list[tuple[str, str]]]:
    """Map each amount column of the wide tables to the (leaf category, measure) pairs it sums."""
    subcategories = sorted(name for names in CATEGORY_TREE.values() for name in names)
    groups = [
        ("total", (*subcategories, OTHER, PHARMACY_CATEGORY)),
        ("medical", (*subcategories, OTHER)),
        *CATEGORY_TREE.items(),
        *((name, (name,)) for name in (PHARMACY_CATEGORY, OTHER, *subcategories)),
    ]
    column_specs = {}
    for measure in MEASURES:
        for group, categories in groups:
            name = f"{group.lower().replace(' ', '_')}_{measure}"
            # Avoid a column name collision: Office Visit exists at both category levels.
            name += "_2" if name in column_specs else ""
            column_specs[name] = [(category, measure) for category in categories]
    return column_specs
