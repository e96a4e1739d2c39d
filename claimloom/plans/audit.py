"""Audit build of the scoring and grouping marts, including all their intermediate tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import quoted
from claimloom.marts.ccsr import jobs as ccsr
from claimloom.marts.risk import jobs as risk
from claimloom.marts.service_categories import jobs as services
from claimloom.operators.joins import union_all
from claimloom.plans.build import Warehouse
from claimloom.plans.run import RUN_TIME_COLUMN
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import ParquetInputs

AUDITED_MARTS = (services.MART, risk.MART, ccsr.MART)

# Written with the rest, but excluded from the inventory because they repeat data in other tables.
SUPPLEMENTAL_TABLES = (
    "hcc_diagnosis_mapping",
    "service_problem_counts",
    "ccsr_code_categories",
)


def build_audit_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the risk and category marts with their audit tables and return a table inventory.

    Risk and clinical-category rows are timestamped with `run_time` (default: the build start time).
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.build(ParquetInputs(spark, input_dir), AUDITED_MARTS, settings, run_time)
    table_names = (
        name for mart in AUDITED_MARTS for name in mart.with_audit_tables().tables
    )
    inventory_names = (name for name in table_names if name not in SUPPLEMENTAL_TABLES)
    return union_all(
        _compute_table_stats(name, warehouse.read(name)) for name in inventory_names
    )


def build_closing_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the audit tables as of the payment year's close, after six months of claims run-out."""
    closing_time = datetime(settings.payment_year + 1, 7, 1, 6, tzinfo=UTC)
    return build_audit_tables(spark, input_dir, output_dir, settings, closing_time)


def _compute_table_stats(table_name: str, df: DataFrame) -> DataFrame:
    def aggregate_or_null(column: str, agg_expr: str, data_type: str) -> str:
        return f"CAST({agg_expr if column in df.columns else 'NULL'} AS {data_type})"

    run_time_utc = f"timestampadd(SECOND, unix_seconds(max({RUN_TIME_COLUMN})), TIMESTAMP_NTZ'1970-01-01')"
    return df.selectExpr(
        f"{quoted(table_name)} AS table_name",
        "count(*) AS row_count",
        f"{aggregate_or_null('patient_id', 'count(DISTINCT patient_id)', 'BIGINT')} AS patient_count",
        f"{aggregate_or_null('claim_id', 'count(DISTINCT claim_id)', 'BIGINT')} AS claim_count",
        f"{aggregate_or_null(RUN_TIME_COLUMN, run_time_utc, 'STRING')} AS run_time",
    )
