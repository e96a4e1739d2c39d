"""Publish the core tables that have a service date for use by other sessions and tools.

Each table is written as plain Parquet partitioned by service_year and registered as an external
table in the Spark catalog. Every release is written to new folders before the catalog is updated,
so nothing is overwritten. The DDL is saved with the data for applications without a persistent
catalog.

    FOLDER/PREFIXcore/TABLE/RELEASE/service_year=2023/part-*.parquet
    FOLDER/PREFIXcore/_releases/00000003.sql
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.sql import identifier, quoted
from claimloom.marts.core import jobs as core
from claimloom.operators.joins import union_all
from claimloom.operators.staging import new_scratch_path, stage
from claimloom.plans.run import Run, run_concurrently
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.folders import Folder

SCHEMA = "core"

# Maps each published table to the date expression that determines its service year.
SERVICE_DATES = {
    "medical_claim": "coalesce(claim_start_date, claim_end_date)",
    "pharmacy_claim": "dispensing_date",
    "condition": "condition_date",
    "procedure": "procedure_date",
    "encounter": "encounter_start_date",
}

# Maximum open files per task, one per year. Beyond this, the task sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 16

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_SEPARATOR = ";\n"


def catalog_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    prefix: str = "",
) -> DataFrame:
    """Publish the year-partitioned core tables and return control totals read from the catalog."""
    run = Run.over(spark, input_dir, settings)
    run.inputs.check_columns(["medical_claim", "pharmacy_claim", "terminology"])
    for definition in core.MART.shared:
        run.share(definition)
    folder = output_dir or new_scratch_path(spark)
    publish_core_tables(
        spark, lambda name: run.table(core.MART.tables[name]), folder, prefix
    )
    control_totals = (
        core.compute_control_totals(
            f"{SCHEMA}.{name}",
            spark.table(_qualified_table_name(prefix, name)),
            "service_year",
        )
        for name in SERVICE_DATES
    )
    return stage(union_all(control_totals))


def publish_core_tables(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    folder: str,
    prefix: str = "",
) -> None:
    """Write and register a new release. Pass `Warehouse.read` to publish a build's output."""
    root = Folder(spark, f"{folder}/{prefix}{SCHEMA}").uri()
    release_id = uuid.uuid4().hex

    def write_table(name: str) -> list[str]:
        df = read_table(f"core_{name}")
        df = df.withColumn("service_year", F.year(F.expr(SERVICE_DATES[name])))
        path = f"{root}/{name}/{release_id}"
        table = _qualified_table_name(prefix, name)
        df.write.partitionBy("service_year").parquet(path)
        columns_ddl = ", ".join(
            f"{identifier(column)} {dtype}" for column, dtype in df.dtypes
        )
        return [
            f"DROP TABLE IF EXISTS {table}",
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet PARTITIONED BY (service_year)"
            f" LOCATION {quoted(path)}",
            f"ALTER TABLE {table} RECOVER PARTITIONS",
        ]

    schema = identifier(prefix + SCHEMA)
    statements = [f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quoted(root)}"]
    with _use_concurrent_writers(spark):
        for table_statements in run_concurrently(spark, write_table, SERVICE_DATES):
            statements += table_statements
    releases = Folder(spark, f"{root}/_releases")
    releases.add_text(f"{len(releases.names()):08d}.sql", _SEPARATOR.join(statements))
    register_published(spark, folder, prefix)


def register_published(spark: SparkSession, folder: str, prefix: str = "") -> None:
    """Register the tables of the latest release in `folder` in this application's catalog."""
    releases = Folder(spark, f"{folder}/{prefix}{SCHEMA}/_releases")
    if not (filenames := releases.names()):
        raise ValueError(f"nothing has been published in {folder}")
    for table in (_qualified_table_name(prefix, name) for name in SERVICE_DATES):
        # Dropping an external table preserves its files; dropping a managed one would delete them.
        exists = spark.catalog.tableExists(table)
        if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and was not published here; choose another prefix"
            )
    for statement in releases.read_text(filenames[-1]).split(_SEPARATOR):
        spark.sql(statement)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers to avoid the sort and spill of a partitioned write.

    This can only be configured at session level. A value already set by the user is preserved.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_CONCURRENT_WRITERS_KEY)


def _qualified_table_name(prefix: str, name: str) -> str:
    return f"{identifier(prefix + SCHEMA)}.{identifier(name)}"
