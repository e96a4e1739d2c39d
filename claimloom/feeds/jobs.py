"""File ingestion jobs. Each atomically writes its table, rejected lines and a load report."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import records, upsert
from claimloom.functions.sql import quoted
from claimloom.operators.staging import stage
from claimloom.sources.files import read_lines
from claimloom.sources.inputs import ParquetInputs
from claimloom.sources.schemas import PHARMACY_CLAIM, PROVIDER
from claimloom.sources.store import Draft, TableStore


def pharmacy_feed_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load pharmacy claim files into a typed table and return each record with an accepted flag.

    Reads the plain or gzip files in `files_dir` if given, otherwise the landing_line table.
    """
    lines = _read_feed_lines(spark, input_dir, "pharmacy_claim", files_dir)
    parsed = stage(records.parse_pharmacy_claims(lines))
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace(
            "pharmacy_claim", records.accepted(parsed).select(*PHARMACY_CLAIM.names)
        )
        _write_reports(txn, parsed)
    return parsed.selectExpr(
        *records.POSITION_COLUMNS, "reason IS NULL AS accepted", *PHARMACY_CLAIM.names
    )


def code_list_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load code lists into a typed table, keeping codes as strings and overwriting earlier loads.

    Reads the plain or gzip files in `files_dir` if given, otherwise the landing_line table.
    """
    lines = _read_feed_lines(spark, input_dir, "code_list", files_dir)
    parsed = stage(records.parse_code_lists(lines))
    with TableStore(spark, output_dir).commit() as txn:
        _write_reports(txn, parsed)
        return txn.replace("code_list", records.accepted(parsed))


def provider_directory_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert provider directory releases into the provider table and return the updated table.

    Reads the plain or gzip files in `files_dir` if given, otherwise the landing_line table.
    """
    lines = _read_feed_lines(spark, input_dir, "provider", files_dir)
    parsed = stage(records.parse_providers(lines))
    store = TableStore(spark, output_dir)
    upsert.seed_table(store, "provider", ParquetInputs(spark, input_dir)["provider"])
    with store.commit() as txn:
        upsert.upsert_latest(txn, "provider", records.accepted(parsed), ["npi"])
        _write_reports(txn, parsed)
    return store.read("provider").select(*PROVIDER.names, "file_name")


def _read_feed_lines(
    spark: SparkSession, input_dir: str, feed: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return read_lines(spark, files_dir)
    return ParquetInputs(spark, input_dir)["landing_line"].filter(
        f"feed = {quoted(feed)}"
    )


def _write_reports(txn: Draft, parsed: DataFrame) -> None:
    txn.replace("rejected_lines", records.get_rejected_records(parsed))
    txn.replace("load_report", records.load_report(parsed))
