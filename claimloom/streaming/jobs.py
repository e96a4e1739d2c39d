"""Entry points for the streaming jobs.

Rerun a job with the same `output_dir` to resume from its checkpoint. `files_per_batch` splits a
backlog into micro-batches; by default all pending files are processed in a single batch.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.inputs import ParquetInputs
from claimloom.sources.schemas import PHARMACY_CLAIM
from claimloom.sources.store import TableStore
from claimloom.streaming import patients, pharmacy, totals


def stream_pharmacy_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming files into the pharmacy claim table, keeping the last correction sent."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    landing_lines = inputs.stream("landing_line", files_per_batch)
    pharmacy.upsert_pharmacy_claims(landing_lines, inputs["pharmacy_claim"], store)
    return store.read(pharmacy.CLAIMS).select(*PHARMACY_CLAIM.names, "file_name")


def stream_monthly_paid(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update paid totals per source and service month, deduplicating redelivered claim lines."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    totals.update_monthly_paid(inputs.stream("medical_claim", files_per_batch), store)
    return store.read(totals.MONTHLY_PAID)


def stream_claim_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count invalid claim lines per source and paid month, and quarantine them."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    claim_lines = inputs.stream("medical_claim", files_per_batch)
    totals.update_claim_quality(
        claim_lines, inputs["eligibility"], inputs["terminology"], store
    )
    return store.read(totals.CLAIM_QUALITY)


def stream_condition_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each patient's chronic conditions with their first and last diagnosis dates."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    claim_lines = inputs.stream("medical_claim", files_per_batch)
    patients.update_condition_registry(
        claim_lines, inputs["condition_hierarchy"], store
    )
    return store.read(patients.REGISTRY)


def stream_readmission_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert alerts for admissions within 30 days of a discharge, regardless of arrival order."""
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, output_dir)
    patients.update_readmission_alerts(
        inputs.stream("medical_claim", files_per_batch), store
    )
    return store.read(patients.ALERTS)
