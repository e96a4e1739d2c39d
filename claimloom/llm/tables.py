"""Helpers for reading corpus tables and filtering out rejected documents."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import broadcast_if_few_rows
from claimloom.operators.staging import stage


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose doc_id is not in `rejected`, keeping all columns."""
    rejected_ids = broadcast_if_few_rows(stage(rejected.select("doc_id")))
    return docs.join(rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "anti")
