"""Upsert feed records into a stored table, keeping the most recently sent record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_spread
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, TableStore


def seed_table(store: TableStore, table_name: str, df: DataFrame) -> None:
    """Seed the table from `df` on the first run, with null file_name and line_number."""
    seed_rows = df.selectExpr(
        "*", "CAST(NULL AS STRING) AS file_name", "CAST(NULL AS BIGINT) AS line_number"
    )
    store.commit_once(
        f"{table_name}.start", lambda txn: txn.replace(table_name, seed_rows)
    )


def upsert_latest(
    txn: Draft, table_name: str, records: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert the latest record per key, unless the stored record is at least as recent.

    File names sort by send date, so files can safely arrive out of order or be replayed.
    """
    version = "struct(file_name, line_number)"
    latest_expr = F.expr(f"max_by(struct(*), {version}) AS record")
    latest = stage(records.groupBy(*key_cols).agg(latest_expr).select("record.*"))
    existing = txn.matching(table_name, records, latest.select(*key_cols)).filter(
        "file_name IS NOT NULL"
    )
    stored_versions = existing.selectExpr(*key_cols, f"{version} AS stored_sent")
    updates = join_spread(
        latest, stored_versions, key_cols, "anti", where=f"stored_sent >= {version}"
    )
    txn.merge(table_name, updates, key_cols)
