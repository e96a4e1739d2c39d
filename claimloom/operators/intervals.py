"""Per-key date interval operators: merging, overlap and containment.

Bounds are inclusive. An invalid interval (null or reversed bounds) contains nothing, but each of
its endpoints can still fall within another interval. No operator cross joins a key's intervals.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import join_spread

# Bucket width for range joins, about twice the length of a typical hospital stay.
BUCKET_DAYS = 16

# Dates are clamped to these bounds for bucketing, so 9999-12-31 does not add thousands of buckets.
BUCKET_DATE_BOUNDS = ("2000-01-01", "2040-01-01")


@dataclass(frozen=True)
class IntervalColumns:
    """Column names for an interval table's key, unique row ID, start date and end date."""

    key: str
    id: str
    start: str
    end: str


def merge_adjacent(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals, keeping the column names."""
    days = (
        df.filter(f"{start} <= {end}")
        .groupBy(key, F.col(start).alias("_day"))
        .agg(F.max(end).alias("_reach"))
    )
    islands = _with_island_start(days, key, allowed_step=1).groupBy(
        key, F.col("_run").alias(start)
    )
    return islands.agg(F.max("_reach").alias(end))


def with_overlap_start(
    df: DataFrame, key: str, start: str, end: str, output_col: str
) -> DataFrame:
    """Add the start date of each valid interval's island of overlapping intervals, per key.

    `df` is read twice and its rows should be distinct.
    """
    days = df.groupBy(key, F.col(start).alias("_day")).agg(F.max(end).alias("_reach"))
    islands = _with_island_start(days, key, allowed_step=0).select(key, "_day", "_run")
    return join_spread(df, islands.toDF(key, start, output_col), [key, start])


def find_overlap_groups(df: DataFrame, cols: IntervalColumns) -> DataFrame:
    """Return the key, ID and overlap_group of each row that overlaps another.

    Within a key, rows in the same group overlap directly or transitively. An invalid interval can
    appear in two groups, one per endpoint, or twice in the same group.
    """
    anchors = _get_anchor_dates(df, cols)
    max_end = F.expr(f"max(IF({cols.start} <= {cols.end}, {cols.end}, NULL)) AS _reach")
    days = anchors.groupBy(cols.key, "_day").agg(max_end, F.count("*").alias("_rows"))
    island_window = Window.partitionBy(cols.key, "_run")
    has_overlap = (F.sum("_rows").over(island_window) > 1) & F.max("_reach").over(
        island_window
    ).isNotNull()
    overlap_days = (
        _with_island_start(days, cols.key, allowed_step=0)
        .select(
            cols.key, "_day", F.when(has_overlap, F.col("_run")).alias("overlap_group")
        )
        .filter("overlap_group IS NOT NULL")
    )
    grouped = join_spread(anchors, overlap_days, [cols.key, "_day"])
    return grouped.select(cols.key, cols.id, "overlap_group")


def find_overlap_pairs(df: DataFrame, cols: IntervalColumns) -> DataFrame:
    """Return each overlapping pair once, as the key, `<id>_a` (the smaller ID) and `<id>_b`."""
    id_col, start, end = cols.id, cols.start, cols.end
    bucketed_intervals = _explode_into_buckets(
        df.selectExpr(
            cols.key, f"{id_col} AS _holder", f"{start} AS _from", f"{end} AS _to"
        )
    )
    # Emit each pair once: from the later of two valid intervals, or from the first matching
    # endpoint of an invalid interval.
    dedup_condition = (
        f"IF({start} <= {end}, _day > _from OR {id_col} > _holder,"
        f" _day <=> {start} OR NOT coalesce({start} BETWEEN _from AND _to, false))"
    )
    pairs = join_spread(
        _get_anchor_dates(df, cols).withColumn("_stretch", F.expr(_stretch("_day"))),
        bucketed_intervals,
        [cols.key, "_stretch"],
        where=f"_day BETWEEN _from AND _to AND {dedup_condition}",
    )
    return pairs.selectExpr(
        cols.key,
        f"least({id_col}, _holder) AS {id_col}_a",
        f"greatest({id_col}, _holder) AS {id_col}_b",
    )


def with_containing_interval(
    df: DataFrame,
    start: str,
    end: str,
    intervals: DataFrame,
    cols: IntervalColumns,
    count_col: str,
) -> DataFrame:
    """Add the count of the key's `intervals` containing both dates, and the ID if exactly one does.

    Rows in `df` must be distinct. Intervals with equal bounds are pre-aggregated, so the join
    fan-out is bounded by the number of distinct date ranges.
    """
    interval_counts = intervals.groupBy(
        cols.key, F.col(cols.start).alias("_from"), F.col(cols.end).alias("_to")
    ).agg(F.count("*").alias("_holders"), F.min(cols.id).alias("_holder"))
    matched = join_spread(
        df.withColumn("_stretch", F.expr(_stretch(start))),
        _explode_into_buckets(interval_counts),
        [cols.key, "_stretch"],
        "left",
        where=f"{start} BETWEEN _from AND _to AND {end} BETWEEN _from AND _to",
    )
    return matched.groupBy(*df.columns).agg(
        F.expr(f"IF(sum(_holders) = 1, min(_holder), NULL) AS {cols.id}"),
        F.expr(f"coalesce(sum(_holders), 0) AS {count_col}"),
    )


def _get_anchor_dates(df: DataFrame, cols: IntervalColumns) -> DataFrame:
    """Return the dates to test for overlap: the start if the interval is valid, else both ends."""
    start, end = cols.start, cols.end
    anchor_expr = f"explode(array({start}, IF({start} <= {end}, NULL, {end}))) AS _day"
    return df.selectExpr(cols.key, cols.id, start, end, anchor_expr).filter(
        "_day IS NOT NULL"
    )


def _with_island_start(days: DataFrame, key: str, allowed_step: int) -> DataFrame:
    """Add the island start of each interval [_day, _reach]. Expects one row per key and _day."""
    key_window = Window.partitionBy(key).orderBy("_day")
    prev_max_end = F.max("_reach").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = F.datediff("_day", prev_max_end) <= allowed_step
    with_starts = days.withColumn(
        "_run", F.when(is_contiguous, None).otherwise(F.col("_day"))
    )
    return with_starts.withColumn("_run", F.max("_run").over(key_window))


def _explode_into_buckets(intervals: DataFrame) -> DataFrame:
    buckets = F.expr(f"explode(sequence({_stretch('_from')}, {_stretch('_to')}))")
    return intervals.filter("_from <= _to").withColumn("_stretch", buckets)


def _stretch(date_col: str) -> str:
    min_date, max_date = BUCKET_DATE_BOUNDS
    return f"unix_date(least(greatest({date_col}, DATE'{min_date}'), DATE'{max_date}')) DIV {BUCKET_DAYS}"
