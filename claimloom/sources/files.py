"""Readers for incoming CSV and text files. Spark decompresses gzip files on read."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.joins import broadcast_if_small, join_spread
from claimloom.operators.staging import stage


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    null_value: str = "null",
) -> DataFrame:
    """Read a trusted CSV, such as a code set, with an explicit schema; fail on malformed rows."""
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        nullValue=null_value,
        escape='"',
        mode="FAILFAST",
    )


def read_exact_csv(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read CSV files or directories whose headers match the schema's columns in order.

    An unquoted empty field is null and a quoted one is an empty string. Other values are preserved,
    including whitespace and quoted newlines. A header, field count or type mismatch fails the job.
    """
    return spark.read.csv(
        paths,
        schema=schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # Spark also reads any field equal to nullValue as null, so use a sentinel that never matches.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        recursiveFileLookup=True,
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's text files as file_name, line_number (1-based) and line_text.

    Large files are split into blocks across tasks. Lines are numbered within each block, and only
    per-block aggregates are shuffled to compute the offsets that give file-level line numbers.
    """
    block_keys = ["file_name", "file_block_start"]
    # Materialize now: the generated IDs are nondeterministic and both uses must see the same values.
    lines = stage(
        spark.read.text(input_dir).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS counter",
            "value AS line_text",
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("file_block_start")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("size"), F.max("counter").alias("last_counter"))
        .select(
            *block_keys,
            (F.sum("size").over(cumulative_window) - F.col("last_counter")).alias(
                "shift"
            )
        )
    )
    return join_spread(
        lines, broadcast_if_small(stage(offsets)), block_keys
    ).selectExpr("file_name", "counter + shift AS line_number", "line_text")
