"""Incremental aggregation of spend by patient, month and category.

Each batch retracts the previous contributions of its claims and adds their current ones. Rows also
track line and non-null amount counts, which determine when a total becomes null or a row is
deleted. The table is partitioned by month, and a batch reads and overwrites only the affected
partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.incremental.arrivals import ingest_claim_lines
from claimloom.marts.pmpm.spend import SPEND_KEY, build_spend_lines
from claimloom.marts.service_categories.rules import LINE_KEY, categorize_lines
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, Partitions, TableStore

SPEND_TABLE = "patient_month_spend"

_LINE_COLUMNS = (
    *LINE_KEY,
    "claim_type",
    "patient_id",
    "claim_start_date",
    "claim_end_date",
    "place_of_service_code",
    "bill_type_code",
    "ms_drg_code",
    "apr_drg_code",
    "revenue_center_code",
    "hcpcs_code",
    "paid_amount",
    "allowed_amount",
)

# Per-line delta for each measure. `sign` is 1 to add a line and -1 to retract it.
_DELTA_EXPRS = {
    "total_paid": "IF(sign > 0, paid_amount, -paid_amount)",
    "total_allowed": "IF(sign > 0, allowed_amount, -allowed_amount)",
    "paid_count": "IF(paid_amount IS NULL, 0, sign)",
    "allowed_count": "IF(allowed_amount IS NULL, 0, sign)",
    "line_count": "sign",
}


def apply_spend_batch(
    store: TableStore,
    batch_id: int,
    lines: DataFrame,
    pharmacy: DataFrame,
    terminology: DataFrame,
) -> None:
    """Apply a batch of new claim lines to the stored spend table."""

    def build_signed_lines(
        medical_lines: DataFrame, pharmacy_lines: DataFrame, sign: int
    ) -> DataFrame:
        spend_lines = build_spend_lines(
            medical_lines, categorize_lines(medical_lines, terminology), pharmacy_lines
        )
        return spend_lines.withColumn("sign", F.lit(sign))

    def apply_changes(draft: Draft) -> None:
        existing_lines, new_lines = ingest_claim_lines(draft, lines, _LINE_COLUMNS)
        existing_lines = stage(existing_lines)
        agg_exprs = [
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in _DELTA_EXPRS.items()
        ]
        deltas = stage(
            build_signed_lines(existing_lines.unionByName(new_lines), pharmacy, 1)
            .unionByName(build_signed_lines(existing_lines, pharmacy.limit(0), -1))
            .groupBy(*SPEND_KEY)
            .agg(*agg_exprs)
            .filter(" OR ".join(f"{name} <> 0" for name in _DELTA_EXPRS))
            .withColumn("last_changed_batch", F.lit(batch_id))
        )
        affected_partitions = Partitions.of(deltas, "year_month")
        merged = _merge_spend_deltas(
            deltas, draft.read(SPEND_TABLE, deltas, affected_partitions)
        )
        draft.replace(SPEND_TABLE, merged.filter("line_count > 0"), affected_partitions)

    store.commit_once(f"batch-{batch_id}", apply_changes)


def read_current_spend(store: TableStore) -> DataFrame:
    """Read the current spend, including the batch that last changed each row's totals."""
    return store.read(SPEND_TABLE).select(
        *SPEND_KEY, "total_paid", "total_allowed", "last_changed_batch"
    )


def _merge_spend_deltas(deltas: DataFrame, existing: DataFrame) -> DataFrame:
    tagged_deltas = deltas.selectExpr("*", "false AS old")
    combined = existing.selectExpr("*", "true AS old").unionByName(tagged_deltas)
    tracked_cols = ("total_paid", "total_allowed", "last_changed_batch")
    is_unchanged = (
        "total_paid <=> old_total_paid AND total_allowed <=> old_total_allowed"
    )
    last_changed_expr = (
        f"IF({is_unchanged}, coalesce(old_last_changed_batch, batch), batch)"
    )
    return (
        combined.groupBy(*SPEND_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _DELTA_EXPRS),
            *(
                F.expr(f"max({name}) FILTER (WHERE old) AS old_{name}")
                for name in tracked_cols
            ),
            F.expr("max(last_changed_batch) FILTER (WHERE NOT old) AS batch"),
        )
        .withColumn("total_paid", F.expr("IF(paid_count > 0, total_paid, NULL)"))
        .withColumn(
            "total_allowed", F.expr("IF(allowed_count > 0, total_allowed, NULL)")
        )
        .selectExpr(
            *SPEND_KEY, *_DELTA_EXPRS, f"{last_changed_expr} AS last_changed_batch"
        )
    )
