"""Code lookups against terminology tables and value sets. String matching is always exact."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.functions.sql import in_list_expr, quoted
from claimloom.operators.joins import broadcast_if_small


def with_descriptions(
    df: DataFrame, terminology: DataFrame, lookups: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add code descriptions. `lookups` maps each output column to (code column, code system)."""
    code_systems = sorted({code_system for _, code_system in lookups.values()})
    # A composite key of code system and code lets all the joins reuse a single broadcast.
    terms = broadcast_if_small(
        terminology.where(in_list_expr("code_system", code_systems)).selectExpr(
            "concat(code_system, ':', code) AS _term", "description"
        )
    )
    for output_col, (code_col, code_system) in lookups.items():
        join_condition = F.expr(
            f"_term_{output_col} = concat({quoted(code_system + ':')}, {code_col})"
        )
        df = df.join(
            terms.toDF(f"_term_{output_col}", output_col), join_condition, "left"
        )
    return df.drop(*(f"_term_{output_col}" for output_col in lookups))


def with_code_checks(
    df: DataFrame, terminology: DataFrame, code_systems: Mapping[str, str]
) -> DataFrame:
    """Look up each column in its code system, adding flags for `is_listed` and `is_unlisted`."""
    lookups = {
        f"_listed_{column}": (column, code_system)
        for column, code_system in code_systems.items()
    }
    return with_descriptions(
        df, terminology.withColumn("description", F.lit(True)), lookups
    )


def is_listed(column: str) -> str:
    """Return a SQL predicate matching valid codes. Requires `with_code_checks`."""
    return f"_listed_{column} IS NOT NULL"


def is_unlisted(column: str) -> str:
    """Return a SQL predicate matching non-null invalid codes. Requires `with_code_checks`."""
    return f"({column} IS NOT NULL AND _listed_{column} IS NULL)"


def with_membership(
    df: DataFrame, column: str, value_set: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `column` matches a `code` in `value_set`."""
    codes = broadcast_if_small(value_set.selectExpr("code AS _member").distinct())
    joined = df.join(codes, F.expr(f"{column} = _member"), "left")
    return joined.withColumn(output_col, F.expr("_member IS NOT NULL")).drop("_member")


def get_value_set(value_sets: DataFrame, set_name: str) -> DataFrame:
    """Return the rows of the named value set."""
    return value_sets.where(f"set_name = {quoted(set_name)}")


def distinct_values(lookup: DataFrame, column: str) -> list[str]:
    """Collect a lookup column's sorted distinct non-null values. Never use this on claims data."""
    rows = lookup.select(column).where(f"{column} IS NOT NULL").distinct().collect()
    return sorted(value for (value,) in rows)


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
