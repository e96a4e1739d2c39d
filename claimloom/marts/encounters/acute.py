"""Identify acute inpatient claims, aggregate their lines and validate their headers.

A single aggregation computes the min and max of each header column. These provide the header
values and detect inconsistencies between a claim's lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.flags import FlagSet, flag_columns
from claimloom.marts.service_categories.rules import ACUTE_INDICATORS, with_drg_checks
from claimloom.operators.reshape import count_matches

# Maps each header column to the aggregate function that gives its claim-level value.
HEADER_AGGREGATIONS = {
    "patient_id": "max",
    "claim_start_date": "min",
    "claim_end_date": "max",
    "admission_date": "min",
    "discharge_date": "max",
    "admit_source_code": "max",
    "admit_type_code": "max",
    "discharge_disposition_code": "max",
    "facility_npi": "max",
    "claim_type": "max",
}

# Claim line columns required by this module.
LINE_COLUMNS = (
    "claim_id",
    *HEADER_AGGREGATIONS,
    "data_source",
    "bill_type_code",
    "revenue_center_code",
    "ms_drg_code",
    "apr_drg_code",
)


def _missing_and_unique_checks(column: str) -> dict[str, str]:
    return {
        f"{column}_not_unique": f"min_{column} <> max_{column}",
        f"{column}_missing": f"max_{column} IS NULL",
    }


def _date_order_check(start_column: str, end_column: str) -> dict[str, str]:
    return {f"{start_column}_after_{end_column}": f"{start_column} > {end_column}"}


DQ_CHECKS = {
    **_missing_and_unique_checks("patient_id"),
    **_missing_and_unique_checks("claim_start_date"),
    **_missing_and_unique_checks("claim_end_date"),
    **_date_order_check("claim_start_date", "claim_end_date"),
    **_missing_and_unique_checks("admission_date"),
    **_missing_and_unique_checks("discharge_date"),
    **_date_order_check("admission_date", "discharge_date"),
    **_missing_and_unique_checks("admit_type_code"),
    **_missing_and_unique_checks("admit_source_code"),
    **_missing_and_unique_checks("discharge_disposition_code"),
    **_missing_and_unique_checks("facility_npi"),
    **_missing_and_unique_checks("claim_type"),
    "claim_type_not_institutional": "'institutional' NOT IN (min_claim_type, max_claim_type)",
    "start_date_not_determined": "start_date IS NULL",
    "end_date_not_determined": "end_date IS NULL",
    **_date_order_check("start_date", "end_date"),
}

# Checks on the values that determine how claims merge. All other checks are informational.
DQ_PROBLEM_FLAGS = (
    *_missing_and_unique_checks("patient_id"),
    *_missing_and_unique_checks("discharge_disposition_code"),
    *_missing_and_unique_checks("facility_npi"),
    "start_date_not_determined",
    "end_date_not_determined",
    "start_date_after_end_date",
)


def build_claim_headers(header_ranges: DataFrame) -> DataFrame:
    """Return one header row per acute inpatient claim, regardless of claim type."""
    columns = [
        "claim_id",
        *HEADER_AGGREGATIONS,
        "start_date",
        "end_date",
        "data_source",
    ]
    return header_ranges.selectExpr(*columns)


def build_claim_dq_flags(header_ranges: DataFrame) -> DataFrame:
    """Return one row per acute claim with a 0/1 flag per check, plus dq_problem and dq_insight."""
    insight_flags = [name for name in DQ_CHECKS if name not in DQ_PROBLEM_FLAGS]
    flagged = header_ranges.withColumns(flag_columns(DQ_CHECKS))
    return flagged.selectExpr(
        "claim_id",
        f"greatest({', '.join(DQ_PROBLEM_FLAGS)}) AS dq_problem",
        f"greatest({', '.join(insight_flags)}) AS dq_insight",
        *DQ_CHECKS,
    )


def build_dq_summary(flags: DataFrame) -> DataFrame:
    """Return numbered summary rows with the total acute claim count and the count per flag."""
    predicates = {
        "Total acute inpatient institutional claims": "true",
        "Acute inpatient institutional claims with insights": "dq_insight = 1",
        "Acute inpatient institutional claims with problems": "dq_problem = 1",
        **{name: f"{name} = 1" for name in DQ_CHECKS},
    }
    numbered_predicates = {
        f"{n:02d} {label}": predicate
        for n, (label, predicate) in enumerate(predicates.items(), 1)
    }
    return count_matches(flags, numbered_predicates, "field", "total_count")


def aggregate_header_ranges(lines: DataFrame, terminology: DataFrame) -> DataFrame:
    """Identify and aggregate acute claims for `build_claim_headers` and `build_claim_dq_flags`."""
    indicators = FlagSet("signs", ACUTE_INDICATORS)
    lines_with_id = lines.filter("claim_id IS NOT NULL").selectExpr(*LINE_COLUMNS)
    claims = _aggregate_by_claim(
        with_drg_checks(lines_with_id, terminology), indicators.on_any_row()
    )
    return claims.filter(indicators.has(*ACUTE_INDICATORS))


def aggregate_prefiltered_header_ranges(lines: DataFrame) -> DataFrame:
    """Like `aggregate_header_ranges`, but for lines already filtered to acute claims."""
    return _aggregate_by_claim(lines)


def _aggregate_by_claim(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    range_aggs = (
        F.expr(f"{func}({name}) AS {func}_{name}")
        for name in HEADER_AGGREGATIONS
        for func in ("min", "max")
    )
    return (
        lines.groupBy("claim_id")
        .agg(*extra_aggs, F.max("data_source").alias("data_source"), *range_aggs)
        .selectExpr(
            "*",
            *(f"{func}_{name} AS {name}" for name, func in HEADER_AGGREGATIONS.items()),
        )
        .selectExpr(
            "*",
            "coalesce(admission_date, claim_start_date) AS start_date",
            "coalesce(discharge_date, claim_end_date) AS end_date",
        )
    )
