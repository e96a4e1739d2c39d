"""Claim line ingestion. Lines are retained because a late-arriving line affects its whole claim."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.operators.joins import join_to_stored
from claimloom.sources.store import Draft

LINES_TABLE = "claim_lines"


def ingest_claim_lines(
    draft: Draft, lines: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append the lines' `columns` and return (existing lines of the same claims, new lines)."""
    valid_lines = lines.filter("claim_id IS NOT NULL").selectExpr(*columns)
    existing_lines = draft.read(LINES_TABLE, like=valid_lines)
    new_lines = draft.append(LINES_TABLE, valid_lines)
    claim_ids = new_lines.select("claim_id").distinct()
    return join_to_stored(existing_lines, claim_ids, ["claim_id"], "semi"), new_lines
