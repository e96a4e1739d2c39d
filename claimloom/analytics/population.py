"""Population health analytics: service utilization and comorbidity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.claims import service_date
from claimloom.functions.dates import year_month
from claimloom.marts.pmpm.spend import PATIENT_MONTH_KEY
from claimloom.marts.service_categories.rules import LINE_KEY, with_categories
from claimloom.operators.joins import join_spread, prevent_broadcast
from claimloom.operators.sets import aggregate_cooccurrences


def compute_utilization_rates(
    claim_lines: DataFrame, categories: DataFrame, patient_months: DataFrame
) -> DataFrame:
    """Compute annualized claims per thousand members, by month and level 2 service category.

    `patient_months` has one row per non-null patient ID and covered month.
    """
    dated_lines = claim_lines.select(
        *LINE_KEY, "patient_id", year_month(service_date()).alias("year_month")
    )
    categorized = with_categories(dated_lines, categories).select(
        *PATIENT_MONTH_KEY, "service_category_2", "claim_id"
    )
    member_counts = patient_months.groupBy("year_month").agg(
        F.count("*").alias("members")
    )
    utilization = (
        join_spread(
            categorized.distinct(),
            prevent_broadcast(patient_months),
            PATIENT_MONTH_KEY,
            "semi",
        )
        .groupBy("year_month", "service_category_2")
        .agg(
            F.count_distinct("claim_id").alias("claims"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    return utilization.join(member_counts, "year_month").selectExpr(
        "*", "claims * 12000 / members AS annual_claims_per_thousand"
    )


def compute_comorbidity_lift(condition_sets: DataFrame) -> DataFrame:
    """Compute the lift of each pair of conditions that co-occur in at least one patient.

    `condition_sets` is read twice. The condition hierarchy bounds both the number of pairs per
    patient and the size of the result.
    """
    total_patients = condition_sets.agg(F.count("*").cast("double")).scalar()
    # A condition's maximum count comes from its self-pair, which counts all patients who have it.
    pairs = aggregate_cooccurrences(condition_sets, "conditions").select(
        F.col("item_a").alias("condition_a"),
        F.col("item_b").alias("condition_b"),
        F.col("rows").alias("patients_both"),
        F.max("rows").over(Window.partitionBy("item_a")).alias("patients_a"),
        F.max("rows").over(Window.partitionBy("item_b")).alias("patients_b"),
    )
    lift = (
        total_patients
        * F.col("patients_both")
        / F.expr("CAST(patients_a AS DOUBLE) * patients_b")
    )
    return pairs.filter("condition_a < condition_b").withColumn("lift", lift)
