"""Incremental refresh of inpatient encounters, with a change log for downstream consumers.

Each batch rebuilds the headers of its claims, then recomputes encounters only for the patients
currently or previously associated with those claims. Additional lines never make an acute claim
non-acute, so headers are upserted and never deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.incremental.arrivals import ingest_claim_lines
from claimloom.marts.encounters import acute, merge
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, TableStore

CLAIMS = "acute_inpatient_claims"
ENCOUNTERS = "inpatient_encounters"
CHANGES = "encounter_changes"


def apply_encounter_batch(
    store: TableStore, batch_id: int, lines: DataFrame, terminology: DataFrame
) -> None:
    """Apply a batch of claim lines to the stored encounters and append to the change log."""

    def apply_changes(draft: Draft) -> None:
        existing_lines, new_lines = ingest_claim_lines(draft, lines, acute.LINE_COLUMNS)
        ranges = acute.aggregate_header_ranges(
            existing_lines.unionByName(new_lines), terminology
        )
        headers = stage(acute.build_claim_headers(ranges))
        old_headers = draft.matching(CLAIMS, headers, headers.select("claim_id"))
        affected_patients = stage(
            old_headers.unionByName(headers).select("patient_id").distinct()
        )
        draft.merge(CLAIMS, headers, ["claim_id"])

        claims = stage(draft.matching(CLAIMS, headers, affected_patients))
        after = merge.aggregate_encounters(merge.assign_encounters(claims))
        before = draft.matching(ENCOUNTERS, after, affected_patients)
        changes = draft.append(CHANGES, _diff_encounters(before, after, batch_id))
        upserts = changes.filter("change <> 'delete'").select(*after.columns)
        draft.merge(
            ENCOUNTERS, upserts, ["encounter_id"], changes.filter("change = 'delete'")
        )

    store.commit_once(f"batch-{batch_id}", apply_changes)


def read_change_log(store: TableStore) -> DataFrame:
    """Read all logged inserts, updates and deletes. Deletes hold the encounter's last values."""
    return store.read(CHANGES).select(
        "batch",
        "encounter_id",
        "change",
        "patient_id",
        "claim_count",
        "encounter_start_date",
        "encounter_end_date",
    )


def _diff_encounters(before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    old = before.select("encounter_id", F.struct(*after.columns).alias("old"))
    new = after.select("encounter_id", F.struct(*after.columns).alias("new"))
    op_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.join(new, "encounter_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"{batch_id} AS batch",
            f"{op_expr} AS change",
            "coalesce(new, old) AS encounter",
        )
        .select("batch", "change", "encounter.*")
    )
