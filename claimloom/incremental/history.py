"""Slowly changing dimension (SCD) Type 2 history across runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_spread
from claimloom.sources.store import Draft


def apply_scd2_changes(
    draft: Draft, table_name: str, updates: DataFrame, keys: Sequence[str], as_of: date
) -> None:
    """Insert a version of each row effective `as_of`, expiring its key's current version.

    Keys missing from `updates` stay open. A row is ignored if its key's current version starts on
    or after `as_of`, so versions never overlap. `updates` is read twice.
    """
    effective_date = F.lit(as_of)
    new_versions = updates.select(
        *keys,
        *updates.drop(*keys).columns,
        effective_date.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    current = draft.read(table_name, like=new_versions).filter("valid_to IS NULL")
    is_older = F.col("valid_from") < effective_date
    expired = join_spread(
        current.filter(is_older), updates.select(*keys), keys, "semi", null_safe=True
    )
    inserts = join_spread(
        new_versions,
        current.filter(~is_older).select(*keys),
        keys,
        "anti",
        null_safe=True,
    )
    draft.merge(
        table_name,
        inserts.unionByName(expired.withColumn("valid_to", effective_date)),
        [*keys, "valid_from"],
    )
