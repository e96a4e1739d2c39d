"""Streaming upserts from incoming files into the pharmacy claim table."""

from pyspark.sql import DataFrame

from claimloom.feeds import records, upsert
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, TableStore
from claimloom.streaming.batches import process_available_batches

CLAIMS = "pharmacy_claim"
REJECTED = "rejected_lines"


def upsert_pharmacy_claims(
    landing_lines: DataFrame, seed_df: DataFrame, store: TableStore
) -> None:
    """Upsert streamed claims into a table seeded from `seed_df`. A file must not span batches."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_df = stage(records.parse_pharmacy_claims(batch_df))
        upsert.upsert_latest(
            draft,
            CLAIMS,
            records.accepted(parsed_df),
            ["claim_id", "claim_line_number"],
        )
        draft.merge(
            REJECTED,
            records.get_rejected_records(parsed_df).distinct(),
            records.POSITION_COLUMNS,
        )

    upsert.seed_table(store, CLAIMS, seed_df)
    process_available_batches(
        landing_lines.filter("feed = 'pharmacy_claim'").select(
            *records.POSITION_COLUMNS, "line_text"
        ),
        store,
        process_batch,
    )
