"""Exact ranks and running totals within groups that are too large for one task.

Rows are range-partitioned by sort order. Each partition is summed independently and offset by the
totals of the preceding partitions, so a group-wide window sees only one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.staging import stage


def with_running_totals(
    rows: DataFrame, group_col: str, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total per group for each named amount, excluding the current row.

    Amounts must be non-null. Null keys form their own group. Ties in `order` break arbitrarily.
    """
    partitioned = _stage_range_partitions(rows, group_col, order)
    offset_window = Window.partitionBy(group_col).orderBy("_slice")
    offsets = partitioned.groupBy(group_col, "_slice").agg(
        *(
            (F.sum(F.sum(amount)).over(offset_window) - F.sum(amount)).alias(
                f"_before_{name}"
            )
            for name, amount in amounts.items()
        )
    )
    # Each partition's offsets are unioned in as an extra row that sorts before its data rows.
    partition_window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy(F.asc_nulls_last("_offsets"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.first(f"_before_{name}").over(partition_window)
        + F.sum(F.when(F.isnull("_offsets"), amount)).over(partition_window)
        - amount
        for name, amount in amounts.items()
    }
    return (
        partitioned.unionByName(
            offsets.withColumn("_offsets", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(running_totals)
        .filter("_offsets IS NULL")
        .select(*dict.fromkeys([*rows.columns, *amounts]))
    )


def with_row_index(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_running_totals(rows, group_col, order, **{output_col: F.lit(1)})


def get_top_fraction(
    rows: DataFrame, group_col: str, amount_col: str, tiebreak_col: str, one_in: int
) -> DataFrame:
    """Return the top 1/`one_in` of each group's rows, rounded up, with rank and cumulative_share.

    Partitions beyond the cutoff are never sorted.
    """
    order = [F.desc(amount_col), F.asc(tiebreak_col)]
    partitioned = _stage_range_partitions(rows, group_col, order)

    group_window = Window.partitionBy(group_col)
    offset_window = group_window.orderBy("_slice")
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.count("*").alias("rows"), F.sum(amount_col).alias("total"))
        .select(
            group_col,
            "_slice",
            (F.sum("rows").over(offset_window) - F.col("rows")).alias("_rows_before"),
            (F.sum("total").over(offset_window) - F.col("total")).alias(
                "_total_before"
            ),
            F.ceil(F.sum("rows").over(group_window) / one_in).alias("_last_rank"),
            F.sum("total").over(group_window).cast("double").alias("_group_total"),
        )
        .filter("_rows_before < _last_rank")
    )

    partition_window = Window.partitionBy(group_col, "_slice").orderBy(*order)
    running_total = (
        F.col("_total_before") + F.sum(amount_col).over(partition_window)
    ).cast("double")
    return (
        partitioned.join(offsets, [group_col, "_slice"])
        .withColumn(
            "rank", F.col("_rows_before") + F.row_number().over(partition_window)
        )
        .withColumn("cumulative_share", F.try_divide(running_total, "_group_total"))
        .filter("rank <= _last_rank")
        .select(*rows.columns, "rank", "cumulative_share")
    )


def _stage_range_partitions(
    rows: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    # Materialize because range boundaries are sampled and must be identical for both reads.
    return stage(
        rows.repartitionByRange(group_col, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
