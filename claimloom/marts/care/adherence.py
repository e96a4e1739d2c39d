"""Medication adherence, measured as the proportion of days covered (PDC)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_yearly_adherence(pharmacy_claims: DataFrame) -> DataFrame:
    """Compute PDC for each patient, drug and calendar year with at least two fills.

    The period runs from the year's first fill to year end. An early refill starts when the previous
    supply runs out, so covered days equal the supply carried in, plus the period's fills, minus the
    supply remaining at the end. This avoids exploding fills into one row per day.
    """
    patient_drug_key = ["patient_id", "drug_code"]
    fills = (
        pharmacy_claims.dropna(subset=["patient_id", "ndc_code", "dispensing_date"])
        .groupBy(
            "patient_id",
            F.expr("replace(ndc_code, '.', '') AS drug_code"),
            "dispensing_date",
        )
        .agg(
            F.max("days_supply").alias("supply"),
            F.expr("any(quantity < 0) AS reversed"),
        )
        .filter("supply > 0 AND reversed IS NOT TRUE")
    )
    # There is at most one fill per day, so the date range bounds the window partition size.
    running_window = Window.partitionBy(*patient_drug_key).orderBy("dispensing_date")
    # Backdate each fill by all prior supply. The cumulative supply runs out as if it had been taken
    # continuously from the latest of these dates.
    effective_start = F.max(
        F.expr("unix_date(dispensing_date) - (supplied - supply)")
    ).over(running_window)
    yearly_fills = (
        fills.withColumn("supplied", F.sum("supply").over(running_window))
        .withColumn("runs_out", effective_start + F.col("supplied"))
        .groupBy(*patient_drug_key, F.year("dispensing_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("fills"),
            F.min("dispensing_date").alias("first_fill_date"),
            F.sum("supply").alias("supply"),
            F.expr("min(runs_out - supply) AS first_taken"),
            F.max("runs_out").alias("runs_out"),
        )
        .filter("fills >= 2")
    )
    period_start = "unix_date(first_fill_date)"
    next_year_start = "unix_date(make_date(calendar_year + 1, 1, 1))"
    covered_days = f"first_taken - {period_start} + supply - greatest(runs_out - {next_year_start}, 0)"
    return yearly_fills.selectExpr(
        *patient_drug_key,
        "calendar_year",
        "fills",
        "first_fill_date",
        f"{next_year_start} - {period_start} AS period_days",
        f"int({covered_days}) AS covered_days",
    ).selectExpr("*", "covered_days / period_days AS proportion_covered")
