"""Approximate counts and percentiles that use mergeable sketches to avoid shuffling every value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import extract_year
from claimloom.functions.sql import identifier, quoted
from claimloom.operators.joins import broadcast_if_small, union_all
from claimloom.operators.staging import stage

# 2^14 buckets give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Spark disables vectorized reads and whole-stage codegen for much wider projections.
COLUMNS_PER_SCAN = 50

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_patients(claim_lines: DataFrame) -> DataFrame:
    """Count claim lines and estimate distinct patients per billing provider and year.

    A null grouping column marks a subtotal or the grand total.
    """
    group_cols = ["billing_npi", "service_year"]
    visits = claim_lines.selectExpr(
        "billing_npi", "year(claim_start_date) AS service_year", "patient_id"
    )
    sketch = F.hll_sketch_agg(F.expr(_hash_expr("patient_id")), HLL_PRECISION_BITS)
    # Merge the per-group sketches into totals, so the lines are scanned and hashed only once.
    return (
        visits.dropna()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .cube(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, scanning each column once."""

    def metrics_expr(name: str) -> str:
        column = identifier(name)
        estimate = (
            f"hll_sketch_estimate(hll_sketch_agg({column}, {HLL_PRECISION_BITS}))"
        )
        return (
            f"struct({quoted(name)} AS column_name, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count, {estimate} AS distinct_values)"
        )

    def profile_batch(table_name: str, names: Sequence[str]) -> DataFrame:
        columns = map(identifier, names)
        hashed = tables[table_name].selectExpr(
            *(f"{_hash_expr(col)} AS {col}" for col in columns)
        )
        metrics = hashed.selectExpr(
            f"array({', '.join(map(metrics_expr, names))}) AS measures"
        )
        return metrics.selectExpr(
            f"{quoted(table_name)} AS source_table", "inline(measures)"
        )

    return union_all(
        profile_batch(table_name, df.columns[start : start + COLUMNS_PER_SCAN])
        for table_name, df in tables.items()
        for start in range(0, len(df.columns), COLUMNS_PER_SCAN)
    )


def estimate_spend_percentiles(spend: DataFrame) -> DataFrame:
    """Estimate `PERCENTILES` of monthly patient spend, per year and level 1 service category."""
    group_cols = ["calendar_year", "service_category_1"]
    monthly_spend = stage(
        spend.dropna(subset=["patient_id", "year_month", "total_paid"])
        .groupBy("patient_id", "year_month", "service_category_1")
        .agg(F.sum("total_paid").alias("paid"))
        .select(
            extract_year("year_month").alias("calendar_year"),
            "service_category_1",
            "paid",
        )
    )
    approx_percentiles = F.percentile_approx(
        F.col("paid").cast("double"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates = monthly_spend.groupBy(*group_cols).agg(
        approx_percentiles.alias("estimates")
    )
    # The sketch stores doubles, so a second pass recovers the corresponding exact amounts.
    exact_amounts = (
        F.expr(
            f"min(IF(CAST(paid AS DOUBLE) = estimates[{index}], paid, NULL)) AS {name}"
        )
        for index, name in enumerate(PERCENTILES)
    )
    joined = monthly_spend.join(broadcast_if_small(stage(estimates)), group_cols)
    return joined.groupBy(*group_cols).agg(
        F.count("*").alias("patient_months"), *exact_amounts
    )


def _hash_expr(column: str) -> str:
    """Return SQL for a null-preserving 64-bit hash of any type, including empty strings."""
    return f"IF({column} IS NULL, NULL, xxhash64({column}))"
