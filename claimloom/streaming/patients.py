"""Patient-level tables built from streamed claim lines: condition registry and readmission alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import BILL_CLASS
from claimloom.functions.sql import in_list_expr
from claimloom.marts.chronic.families import diagnosed_conditions
from claimloom.marts.encounters.merge import STILL_A_PATIENT, TRANSFERRED
from claimloom.marts.readmissions.stays import READMISSION_WINDOW_DAYS
from claimloom.marts.service_categories.codes import INPATIENT_BILL_CLASSES
from claimloom.operators.joins import union_all
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, TableStore
from claimloom.streaming.batches import process_available_batches, register_new_keys

REGISTRY = "condition_registry"
SEEN_CLAIMS = "seen_claims"
ALERTS = "readmission_alerts"


def update_condition_registry(
    claim_lines: DataFrame, hierarchy: DataFrame, store: TableStore
) -> None:
    """Upsert first and last diagnosis dates and distinct claim counts per patient and condition."""
    key_columns = ["patient_id", "condition_name"]
    date_aggs = (
        F.min("first_diagnosis_date").alias("first_diagnosis_date"),
        F.max("last_diagnosis_date").alias("last_diagnosis_date"),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        by_claim = stage(batch_df.groupBy(*key_columns, "claim_id").agg(*date_aggs))
        new_claims = register_new_keys(
            draft, SEEN_CLAIMS, by_claim.select(*key_columns, "claim_id").dropna()
        )
        new_claim_counts = new_claims.selectExpr(*key_columns, "1L AS claim_count")
        increments = union_all([by_claim.drop("claim_id"), new_claim_counts])
        existing_df = draft.matching(
            REGISTRY, increments, by_claim.select(*key_columns)
        )
        claim_count = F.expr("coalesce(sum(claim_count), 0) AS claim_count")
        updated_df = (
            existing_df.unionByName(increments)
            .groupBy(*key_columns)
            .agg(*date_aggs, claim_count)
        )
        draft.merge(REGISTRY, updated_df, key_columns)

    diagnoses = diagnosed_conditions(
        claim_lines.filter("patient_id IS NOT NULL"), hierarchy
    ).selectExpr(
        *key_columns,
        "claim_id",
        "diagnosis_date AS first_diagnosis_date",
        "diagnosis_date AS last_diagnosis_date",
    )
    process_available_batches(diagnoses, store, process_batch)


def update_readmission_alerts(claim_lines: DataFrame, store: TableStore) -> None:
    """Upsert an alert for each admission within `READMISSION_WINDOW_DAYS` after a discharge.

    Per-patient state holds sets of admission and discharge dates, so it is bounded by the number of
    calendar days. Each new line recomputes the patient's alerts, so arrival order does not matter.
    """
    is_continuing_care = in_list_expr(
        "discharge_disposition_code", (STILL_A_PATIENT, TRANSFERRED)
    )
    patient_dates = (
        claim_lines.filter(
            f"patient_id IS NOT NULL AND {in_list_expr(BILL_CLASS, INPATIENT_BILL_CLASSES)}"
        )
        .groupBy("patient_id")
        .agg(
            F.collect_set("admission_date").alias("admissions"),
            F.expr(
                f"collect_set(IF({is_continuing_care}, NULL, discharge_date)) AS discharges"
            ),
        )
    )
    in_readmission_window = (
        f"day -> datediff(admission_date, day) BETWEEN 1 AND {READMISSION_WINDOW_DAYS}"
    )
    latest_discharge = F.expr(f"array_max(filter(discharges, {in_readmission_window}))")
    alerts = (
        patient_dates.selectExpr(
            "patient_id", "explode(admissions) AS admission_date", "discharges"
        )
        .withColumn("prior_discharge_date", latest_discharge)
        .withColumn(
            "days_since_discharge", F.datediff("admission_date", "prior_discharge_date")
        )
        .filter("prior_discharge_date IS NOT NULL")
        .drop("discharges")
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.merge(ALERTS, batch_df, ["patient_id", "admission_date"])

    process_available_batches(alerts, store, process_batch)
