"""Running totals of paid amounts and invalid claim lines per source and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import HAS_REQUIRED_KEYS, service_date
from claimloom.functions.dates import year_month
from claimloom.functions.flags import flag_columns
from claimloom.operators.joins import join_to_stored
from claimloom.operators.lookups import is_unlisted, with_code_checks
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, TableStore
from claimloom.streaming.batches import process_available_batches, register_new_keys

MONTHLY_PAID = "monthly_paid"
SEEN_LINES = "seen_lines"
CLAIM_QUALITY = "claim_quality"
QUARANTINE = "quarantined_lines"

_CHECKED_COLUMNS = (
    "claim_id",
    "claim_line_number",
    "patient_id",
    "claim_start_date",
    "claim_end_date",
    "admission_date",
    "discharge_date",
    "paid_date",
    "diagnosis_code_type",
    "diagnosis_code_1",
    "data_source",
)

LINE_ERROR_RULES = {
    "missing_key": f"NOT ({HAS_REQUIRED_KEYS})",
    "unenrolled": "patient_id IS NOT NULL AND enrolled IS NULL",
    "reversed_date": "claim_start_date > claim_end_date OR admission_date > discharge_date",
    "invalid_diagnosis": f"diagnosis_code_type = 'icd-10-cm' AND {is_unlisted('diagnosis_code_1')}",
}


def update_monthly_paid(claim_lines: DataFrame, store: TableStore) -> None:
    """Update line counts and paid totals per source and service month, counting duplicates once.

    Lines missing claim_id or claim_line_number cannot be deduplicated, so each one is counted.
    """
    group_keys = ["data_source", "year_month"]
    dedup_keys = [
        "claim_id",
        "claim_line_number",
        *group_keys,
        "paid_date",
        "paid_amount",
    ]
    has_ids = "claim_id IS NOT NULL AND claim_line_number IS NOT NULL"

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        keys = batch_df.filter(has_ids).withColumn(
            "paid_month", year_month("paid_date")
        )
        new_lines = register_new_keys(draft, SEEN_LINES, keys, by="paid_month").drop(
            "paid_month"
        )
        increments = new_lines.unionByName(
            batch_df.filter(f"NOT ({has_ids})")
        ).selectExpr(
            *group_keys, "1L AS line_count", "coalesce(paid_amount, 0) AS total_paid"
        )
        _add_to_totals(draft, MONTHLY_PAID, increments, group_keys)

    process_available_batches(
        claim_lines.withColumn("year_month", year_month(service_date())).select(
            *dedup_keys
        ),
        store,
        process_batch,
    )


def update_claim_quality(
    claim_lines: DataFrame,
    eligibility: DataFrame,
    terminology: DataFrame,
    store: TableStore,
) -> None:
    """Update line and error counts per source and paid month, and quarantine invalid lines.

    The quarantine table stores each invalid line's error flags and the full record as JSON.
    """
    group_keys = ["data_source", "paid_month"]
    enrolled_patients = stage(
        eligibility.selectExpr("patient_id", "true AS enrolled").distinct()
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        flagged_lines = stage(
            _flag_line_errors(batch_df, enrolled_patients, terminology)
        )
        draft.append(QUARANTINE, flagged_lines.filter("faulty = 1").drop("faulty"))
        count_exprs = (
            f"{name} AS {name}_lines" for name in (*LINE_ERROR_RULES, "faulty")
        )
        increments = flagged_lines.selectExpr(
            *group_keys, "1 AS line_count", *count_exprs
        )
        _add_to_totals(draft, CLAIM_QUALITY, increments, group_keys)

    # Pack the row into a struct so each join copies it as one binary value, not column by column.
    process_available_batches(
        claim_lines.selectExpr(*_CHECKED_COLUMNS, "struct(*) AS line"),
        store,
        process_batch,
    )


def _flag_line_errors(
    claim_lines: DataFrame, enrolled_patients: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Return each line's source, paid month and `LINE_ERROR_RULES` flags, plus its JSON if invalid."""
    joined_df = join_to_stored(claim_lines, enrolled_patients, ["patient_id"], "left")
    return (
        with_code_checks(joined_df, terminology, {"diagnosis_code_1": "icd_10_cm"})
        .withColumns(
            {"paid_month": year_month("paid_date"), **flag_columns(LINE_ERROR_RULES)}
        )
        .withColumn("faulty", F.greatest(*LINE_ERROR_RULES))
        .withColumn("line", F.expr("IF(faulty = 1, to_json(line), NULL)"))
        .select("data_source", "paid_month", *LINE_ERROR_RULES, "faulty", "line")
    )


def _add_to_totals(
    draft: Draft, table_name: str, increments: DataFrame, group_keys: Sequence[str]
) -> None:
    """Add the non-key columns of `increments` to the running totals per source and month."""
    sums = (
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in group_keys
    )
    draft.replace(
        table_name,
        draft.read(table_name, like=increments)
        .unionByName(increments)
        .groupBy(*group_keys)
        .agg(*sums),
    )
