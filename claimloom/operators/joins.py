"""Join strategies for skewed data. Choose one based on the input:

* Code lookup tables: a plain join with `broadcast_if_small`.
* Deduplicated rows: `join_spread`, which lets adaptive query execution (AQE) split a hot key.
* Raw rows that may contain many duplicates: `join_salted`, or `join_to_stored` if the other side
  is materialized and may be small.
* Raw rows joined to tables whose keys share a column, such as the claim ID: `join_by_group`.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.staging import stage

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Lower threshold for ID tables, which are much larger in memory than on disk.
STORED_BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 100_000

# Hot keys are detected by sampling 1 in SAMPLE_ONE_IN rows and get one salt per ROWS_PER_SALT rows.
SAMPLE_ONE_IN = 1000
ROWS_PER_SALT = 20_000
# Maximum number of salts across all hot keys. Larger inputs get more rows per salt.
TOTAL_SALTS = 100_000

# `join_by_group` uses fewer partitions than configured if each would get fewer rows than this.
ROWS_PER_TASK = 200_000
# It uses more if each would exceed this, so that a task's hash tables always fit in memory.
MAX_ROWS_PER_TASK = 750_000

# Bloom filter size in 64-bit words. Rejects most non-matches when holding up to 20 million keys.
BLOOM_FILTER_WORDS = 1 << 20

# Lazily returns a materialized `sample_keys` result, shared by several joins on the same rows.
Sample = Callable[[], DataFrame]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is small; larger lookups are shuffled."""
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES
        else lookup
    )


def broadcast_if_few_rows(stored: DataFrame) -> DataFrame:
    """Broadcast a materialized table if within the size and row limits; otherwise shuffle it."""
    is_small = estimate_size_bytes(stored) <= BROADCAST_LIMIT_BYTES
    can_broadcast = is_small and stored.count() <= BROADCAST_LIMIT_ROWS
    return F.broadcast(stored) if can_broadcast else prevent_broadcast(stored)


def has_small_files(stored: DataFrame) -> bool:
    """Return whether `join_to_stored` would broadcast the table."""
    return estimate_size_bytes(stored) <= STORED_BROADCAST_LIMIT_BYTES


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so data that grows with the input is not broadcast by mistake.

    The optimizer sizes a projection of the claim lines by its share of 137 mostly empty columns and
    ignores exploded rows, so it can estimate millions of rows at a few megabytes.
    """
    return rows.hint("merge")


def join_spread(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named key columns, letting AQE split hot keys in `rows`.

    AQE skew join optimization only applies if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys before or after
    the join silently disables it. Adding a hash of the keys to the condition gives the join its
    own partitioning, so the optimization is always allowed.

    The key columns of `other` are dropped. `where` is an additional join condition.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    equality_op = "<=>" if null_safe else "="
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})",
        *(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in key_aliases.items()
        ),
        f"({where})",
    ]
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def sample_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample the key columns for hot key detection."""
    return rows.select(*columns).sample(1 / SAMPLE_ONE_IN, seed=0)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sample: Sample | None = None,
    where: str = "true",
) -> DataFrame:
    """Join with `join_spread`, salting hot keys to distribute their rows across tasks.

    AQE detects skew from compressed sizes, so it misses large numbers of duplicate rows. Here, hot
    keys are detected from a sample and their rows in `other` are replicated once per salt. Sampling
    only affects partitioning; the result matches a plain inner, left, semi or anti join.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    samples_per_salt = ROWS_PER_SALT // SAMPLE_ONE_IN
    sampled_keys = sample() if sample else stage(sample_keys(rows, on))
    key_counts = sampled_keys.groupBy(F.expr(f"{key_hash} AS _hot")).count()
    key_counts = key_counts.filter(f"count >= {2 * samples_per_salt}")
    if not (hot_sample_count := key_counts.agg(F.sum("count")).first()[0]):
        return join_spread(rows, other, on, how, where, null_safe)
    samples_per_salt = max(samples_per_salt, math.ceil(hot_sample_count / TOTAL_SALTS))
    salt_counts = key_counts.selectExpr(
        "_hot", f"int(count DIV {samples_per_salt}) AS _salts"
    )
    hot_keys = salt_counts.filter("_salts > 1")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = df.join(
            F.broadcast(hot_keys), F.expr(f"_hot = {key_hash}"), "left"
        ).fillna({"_salts": 1})
        return with_counts.withColumn("_salt", F.expr(salt_expr)).drop("_hot", "_salts")

    # Salt by partition ID so that a retried task assigns the same salts regardless of row order.
    salted = add_salt(rows, "spark_partition_id() % _salts")
    replicated = prevent_broadcast(add_salt(other, "explode(sequence(0, _salts - 1))"))
    return join_spread(salted, replicated, [*on, "_salt"], how, where, null_safe).drop(
        "_salt"
    )


def join_to_stored(
    rows: DataFrame,
    stored: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sample: Sample | None = None,
    where: str = "true",
) -> DataFrame:
    """Use a broadcast join if `stored` is small on disk, and `join_salted` otherwise.

    Inner and semi joins apply a Bloom filter before the shuffle to drop rows that cannot match.
    """
    if has_small_files(stored):
        return join_spread(rows, F.broadcast(stored), on, how, where, null_safe)
    if how in ("inner", "semi"):
        rows = apply_bloom_filter(rows, stored, on)
    if how == "semi" and where == "true":
        # The optimizer would push a semi join below the Bloom filter and shuffle every row.
        stored = stored.select(*on).distinct()
        how = "inner"
    return join_salted(
        rows, prevent_broadcast(stored), on, how, null_safe, sample, where
    )


def join_by_group(
    rows: DataFrame,
    group_col: str,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    sample: Sample | None = None,
    where: str = "true",
) -> DataFrame:
    """Join each of `lookups` on its own keys, which must include `group_col`, shuffling `rows` once.

    A group's rows are colocated, so their shared values compress well in the shuffle. Groups too
    large for one task fall back to `join_salted`. Null keys never match.

    Shuffle hash joins avoid sorting `rows`. The `lookups` are the build side, so they should be
    narrow and have at most a few rows per row of the DataFrame the sample was drawn from.
    """
    sampled_keys = sample() if sample else stage(sample_keys(rows, [group_col]))
    is_hot = (
        f"{group_col} IS NOT NULL AND count >= {2 * ROWS_PER_SALT // SAMPLE_ONE_IN}"
    )
    group_counts = sampled_keys.groupBy(group_col).count()
    sample_count, num_hot_groups = group_counts.selectExpr(
        "coalesce(sum(count), 0)", f"count_if({is_hot})"
    ).first()
    spark = rows.sparkSession
    target_partitions = max(
        sample_count * SAMPLE_ONE_IN // ROWS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = max(
        num_partitions, math.ceil(sample_count * SAMPLE_ONE_IN / MAX_ROWS_PER_TASK)
    )
    hot_groups = broadcast_if_small(
        group_counts.filter(is_hot).selectExpr(f"{group_col} AS _hot_group")
    )

    def filter_by_skew(df: DataFrame, in_hot_group: bool) -> DataFrame:
        flagged = df.join(hot_groups, F.expr(f"{group_col} = _hot_group"), "left")
        return flagged.filter(F.col("_hot_group").isNotNull() == in_hot_group).drop(
            "_hot_group"
        )

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        partition_expr = (
            f"IF({group_col} IS NULL, spark_partition_id(), hash({group_col}))"
        )
        unskewed = filter_by_skew(df, False) if num_hot_groups else df
        with_partition_id = unskewed.withColumn(
            "_task", F.expr(f"pmod({partition_expr}, {num_partitions})")
        )
        return with_partition_id.repartitionById(num_partitions, "_task")

    def build_join_filter(on: Sequence[str]) -> str:
        # Reject null keys explicitly. Relying on the equi-join would add inferred filters to the
        # other side and prevent Spark from reusing shared subplans.
        return " AND ".join([*(f"{key} IS NOT NULL" for key in on), f"({where})"])

    joined = repartition_unskewed(rows)
    for other, on in lookups:
        key_aliases = {"_task": "_other_task"} | {key: f"_other_{key}" for key in on}
        key_conditions = [
            "_task = _other_task",
            *(f"{key} <=> {key_aliases[key]}" for key in on),
        ]
        right_df = (
            repartition_unskewed(other)
            .withColumnsRenamed(key_aliases)
            .hint("shuffle_hash")
        )
        join_condition = F.expr(" AND ".join([*key_conditions, build_join_filter(on)]))
        joined = joined.join(right_df, join_condition, how).drop(*key_aliases.values())
    if not num_hot_groups:
        return joined.drop("_task")
    skewed = filter_by_skew(rows, True)
    for other, on in lookups:
        right_df = prevent_broadcast(filter_by_skew(other, True))
        skewed = join_salted(
            skewed, right_df, on, how, True, sample, build_join_filter(on)
        )
    return joined.drop("_task").unionByName(skewed)


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], or_where: str = "false"
) -> DataFrame:
    """Keep rows that match a key or `or_where`, plus some false positives, without shuffling them.

    The keys are broadcast as a fixed-size blocked Bloom filter with three bits per key.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >>> {shift} & 63))" for shift in (40, 46, 52)
    )
    # Make it non-nullable, or Spark would infer a filter on the keys and break subplan reuse.
    non_null_index = F.expr(f"coalesce({word_index}, 0) AS _word")
    bloom_filter = keys_df.groupBy(non_null_index).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"_word = {word_index}"), "left"
    )
    return probed.filter(f"({bitmask}) & ~_bits = 0 OR ({or_where})").drop(
        "_word", "_bits"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
