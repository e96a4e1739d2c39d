"""Build the marts that depend on reference tables using site-specific CSV overrides."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds.references import load_reference_files
from claimloom.functions.sql import identifier, quoted
from claimloom.operators.joins import union_all
from claimloom.plans.build import Warehouse, select_tables
from claimloom.plans.run import RUN_TIME_COLUMN
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import ParquetInputs
from claimloom.sources.store import TableStore

# Folder for the loaded tables, next to the mart folders. Can also be passed to `build --loaded`.
REFERENCE_FOLDER = "reference_tables"

# Maps each table affected by reference data changes to its run metadata columns.
AFFECTED_TABLES = {
    "service_category_mart": (),
    "core_encounter": (),
    "ccsr_mart": (RUN_TIME_COLUMN,),
    "ccsr_procedure_long": (RUN_TIME_COLUMN,),
    "chronic_conditions_mart": (),
    "condition_families_mart": (),
    "hcc_risk_factors": (RUN_TIME_COLUMN, "model_version", "payment_year"),
}


def build_from_reference_files(
    spark: SparkSession,
    input_dir: str,
    files_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load reference CSV files, build the affected tables and return control totals.

    Claims, and any reference tables without a CSV file, are read from `input_dir`.
    """
    warehouse = Warehouse(spark, output_dir)
    inputs = ParquetInputs(spark, input_dir)
    store = TableStore(spark, f"{warehouse.root}/{REFERENCE_FOLDER}")
    tables = {name: store.read(name) for name in load_reference_files(files_dir, store)}
    for name, df in tables.items():
        inputs.use(name, df)
    warehouse.build(inputs, select_tables(AFFECTED_TABLES), settings)
    tables |= {
        name: warehouse.read(name).drop(*metadata_cols)
        for name, metadata_cols in AFFECTED_TABLES.items()
    }
    return union_all(_compute_control_totals(name, df) for name, df in tables.items())


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows, null cells and string characters to detect data loss during loading."""
    null_count_expr = " + ".join(
        f"bigint({identifier(column)} IS NULL)" for column in df.columns
    )
    string_cols = (
        identifier(column) for column, dtype in df.dtypes if dtype == "string"
    )
    return df.selectExpr(
        f"{quoted(table_name)} AS table_name",
        "count(*) AS row_count",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        f"coalesce(sum(length(concat_ws('', {', '.join(string_cols)}))), 0) AS text_length",
    )
