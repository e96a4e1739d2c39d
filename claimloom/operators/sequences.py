"""Skew-resistant window functions that avoid processing all rows of a key in a single task.

A regular window sorts all rows of a key in one task. Here each key is split into consecutive range
partitions, which are sorted independently. Only the boundary rows are then windowed across the
key's partitions; interior rows stay grouped by their own partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_range_partition_id(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Range-partition into roughly equal sizes, even with skewed keys or dates, and add the ID."""
    return df.repartitionByRange(key, order_col).withColumn(
        output_col, F.spark_partition_id()
    )


def with_running_max(
    df: DataFrame,
    key: str,
    partition_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum up to and including each row. `order_col` must be unique per partition."""
    return _with_running_aggregate(
        df,
        key,
        partition_col,
        order_col,
        value_col,
        output_col,
        F.asc,
        F.max,
        F.greatest,
    )


def with_reverse_running_min(
    df: DataFrame,
    key: str,
    partition_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum of the current and later rows. `order_col` must be unique per partition."""
    return _with_running_aggregate(
        df, key, partition_col, order_col, value_col, output_col, F.desc, F.min, F.least
    )


def with_next_row(
    df: DataFrame, key: str, partition_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the next row's `partition_col` and `order_col` as a struct; null for a key's last row."""
    next_row = F.lead(F.struct(partition_col, order_col))
    partition_window = Window.partitionBy(key, partition_col).orderBy(order_col)
    is_boundary = (F.row_number().over(partition_window) == 1) | next_row.over(
        partition_window
    ).isNull()
    boundary_window = _partition_boundary_window(key, partition_col).orderBy(
        partition_col, order_col
    )
    return (
        df.withColumns(
            {output_col: next_row.over(partition_window), "_edge": is_boundary}
        )
        .withColumn(output_col, F.coalesce(output_col, next_row.over(boundary_window)))
        .drop("_edge")
    )


def _with_running_aggregate(
    df: DataFrame,
    key: str,
    partition_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
    sort_order: Callable[[str], Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    """Add a running aggregate per key across range partitions.

    Each partition's first row holds that partition's aggregate and receives the aggregate of all
    preceding partitions, which then seeds the running value within the partition.
    """
    start = Window.unboundedPreceding
    partition_window = Window.partitionBy(key, partition_col).orderBy(
        sort_order(order_col)
    )
    running_window = partition_window.rowsBetween(start, 0)
    preceding_partitions = (
        _partition_boundary_window(key, partition_col)
        .orderBy(sort_order(partition_col))
        .rowsBetween(start, -1)
    )
    return (
        df.withColumns(
            {
                "_edge": F.row_number().over(partition_window) == 1,
                "_carried": aggregate(value_col).over(
                    partition_window.rowsBetween(start, Window.unboundedFollowing)
                ),
            }
        )
        .withColumn(
            "_carried",
            F.when(F.col("_edge"), aggregate("_carried").over(preceding_partitions)),
        )
        .withColumn(
            output_col, aggregate(combine(value_col, "_carried")).over(running_window)
        )
        .drop("_edge", "_carried")
    )


def _partition_boundary_window(key: str, partition_col: str) -> WindowSpec:
    return Window.partitionBy(key, F.expr(f"IF(_edge, NULL, {partition_col})"))
