"""Cost analytics by encounter, patient, payer, condition and payment lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.claims import service_date
from claimloom.functions.dates import calendar_month_diff, year_month, extract_year
from claimloom.marts.encounters.attach import PATIENT_CLAIM_KEY
from claimloom.operators.joins import join_spread, prevent_broadcast, union_all
from claimloom.operators.ranking import get_top_fraction


def aggregate_encounter_costs(
    encounter_claims: DataFrame, claim_lines: DataFrame
) -> DataFrame:
    """Aggregate facility and professional claim counts and paid amounts per encounter."""
    claim_totals = claim_lines.groupBy(*PATIENT_CLAIM_KEY).agg(
        F.sum("paid_amount").alias("paid")
    )
    agg_exprs = (
        "count_if(claim_role = 'facility') AS facility_claims",
        "count_if(claim_role = 'professional') AS professional_claims",
        "coalesce(sum(paid) FILTER (WHERE claim_role = 'facility'), 0) AS facility_paid",
        "coalesce(sum(paid) FILTER (WHERE claim_role = 'professional'), 0) AS professional_paid",
        "coalesce(sum(paid), 0) AS total_paid",
    )
    claim_costs = encounter_claims.join(
        prevent_broadcast(claim_totals), PATIENT_CLAIM_KEY
    )
    return claim_costs.groupBy("encounter_id", "patient_id").agg(
        *map(F.expr, agg_exprs)
    )


def get_high_cost_patients(spend: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Return each year's top 1/`one_in_n` of patients by spend, with cumulative spend share."""
    annual_spend = (
        spend.dropna(subset=["patient_id", "year_month"])
        .groupBy(extract_year("year_month").alias("calendar_year"), "patient_id")
        .agg(F.expr("coalesce(sum(total_paid), 0) AS total_paid"))
    )
    return get_top_fraction(
        annual_spend, "calendar_year", "total_paid", "patient_id", one_in_n
    ).selectExpr(
        "calendar_year",
        "patient_id",
        "rank AS spend_rank",
        "total_paid",
        "cumulative_share",
    )


def compute_risk_adjusted_spend(
    member_paid: DataFrame, risk_scores: DataFrame
) -> DataFrame:
    """Compute scored members' mean spend divided by their mean risk score, per payer and month."""
    valid_scores = risk_scores.select("patient_id", "payment_risk_score").dropna()
    return (
        join_spread(member_paid, valid_scores, ["patient_id"])
        .groupBy("payer", "year_month")
        .agg(
            F.count("*").alias("member_months"),
            F.expr("CAST(sum(total_paid) AS DOUBLE) / count(*) AS paid_pmpm"),
            F.expr(
                "CAST(sum(payment_risk_score) AS DOUBLE) / count(*) AS average_risk"
            ),
        )
        .withColumn("adjusted_pmpm", F.try_divide("paid_pmpm", "average_risk"))
    )


def aggregate_member_years(patient_paid: DataFrame) -> DataFrame:
    """Roll up patient-month rows into covered months and total spend per patient and year."""
    return patient_paid.groupBy(
        "patient_id", extract_year("year_month").alias("calendar_year")
    ).agg(F.count("*").alias("covered_months"), F.sum("total_paid").alias("total_paid"))


def aggregate_condition_costs(
    member_years: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute prevalence and all-cause spend of members diagnosed to date, per year and condition.

    `member_years` is the output of `aggregate_member_years` and is read twice.
    """
    onsets = conditions.groupBy("patient_id", "condition_name").agg(
        F.year(F.min("first_diagnosis_date")).alias("onset_year")
    )
    member_counts = member_years.groupBy("calendar_year").agg(
        F.count("*").alias("members")
    )
    condition_totals = (
        member_years.join(onsets, "patient_id")
        .filter("onset_year <= calendar_year")
        .groupBy("calendar_year", "condition_name")
        .agg(
            F.count("*").alias("patients"),
            F.sum("covered_months").alias("covered_months"),
            F.sum("total_paid").alias("total_paid"),
        )
    )
    return condition_totals.join(member_counts, "calendar_year").selectExpr(
        "calendar_year",
        "condition_name",
        "patients",
        "patients / members AS prevalence",
        "covered_months",
        "total_paid",
        "CAST(total_paid AS DOUBLE) / covered_months AS paid_pmpm",
    )


def build_lag_triangle(
    medical_claims: DataFrame, pharmacy_claims: DataFrame
) -> DataFrame:
    """Aggregate paid amounts by service month and payment lag in months, with running totals."""
    payments = union_all(
        claims.select(
            F.lit(source_table).alias("source_table"),
            year_month(service_date_col).alias("service_month"),
            calendar_month_diff(service_date_col, "paid_date").alias("lag_months"),
            "paid_amount",
        )
        for source_table, claims, service_date_col in (
            ("medical_claim", medical_claims, service_date()),
            ("pharmacy_claim", pharmacy_claims, F.col("dispensing_date")),
        )
    )
    month_window = Window.partitionBy("source_table", "service_month")
    cumulative = F.sum("paid_amount").over(month_window.orderBy("lag_months"))
    total = F.sum("paid_amount").over(month_window)
    return (
        payments.groupBy("source_table", "service_month", "lag_months")
        .agg(F.sum("paid_amount").alias("paid_amount"))
        .filter("lag_months IS NOT NULL AND paid_amount IS NOT NULL")
        .withColumn("cumulative_paid", cumulative)
        .withColumn(
            "completion", F.try_divide(cumulative.cast("double"), total.cast("double"))
        )
    )
