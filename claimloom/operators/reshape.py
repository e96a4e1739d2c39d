"""Pivot and unpivot operators, each using a single pass over the input."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import identifier, quoted
from claimloom.operators.joins import broadcast_if_small
from claimloom.operators.lookups import create_literal_table


def explode_matching_labels(
    df: DataFrame, keep_cols: Sequence[str], rules: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return one row per input row and matching rule, with `keep_cols` and the rule name."""
    label_exprs = ", ".join(
        f"IF({rule}, {quoted(name)}, NULL)" for name, rule in rules.items()
    )
    exploded = df.selectExpr(
        *keep_cols, f"explode(array({label_exprs})) AS {label_col}"
    )
    return exploded.filter(f"{label_col} IS NOT NULL")


def count_matches(
    df: DataFrame, rules: Mapping[str, str], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per rule with its count of matching rows, including zero counts."""
    count_exprs = ", ".join(
        f"{quoted(name)}, count_if({rule})" for name, rule in rules.items()
    )
    totals = df.agg(F.expr(f"map({count_exprs}) AS totals"))
    return totals.selectExpr(f"explode(totals) AS ({label_col}, {count_col})")


class LabelBitmask:
    """A bitmask encoding of which labels from a fixed list occur in each group.

    Works like a pivot, but shuffles one bit per label instead of one column, and the aggregation
    stays within whole-stage codegen regardless of the number of labels.
    """

    def __init__(self, labels: Sequence[str]):
        self._places = {label: divmod(index, 64) for index, label in enumerate(labels)}

    def per_group(
        self, df: DataFrame, keys: Sequence[str], label_expr: str
    ) -> DataFrame:
        """Aggregate the SQL expression `label_expr` into one bitmask row per group, for `has`."""
        bit_positions = create_literal_table(
            df.sparkSession,
            "_label string, _word int, _bit int",
            ((name, *position) for name, position in self._places.items()),
        )
        word_aggs = (
            F.expr(
                f"bit_or(IF(_word = {word}, shiftleft(1L, _bit), 0L)) AS _word_{word}"
            )
            for word in range(len(self._places) // 64 + 1)
        )
        joined = df.join(
            broadcast_if_small(bit_positions), F.expr(f"_label = {label_expr}"), "left"
        )
        return joined.groupBy(*keys).agg(*word_aggs)

    def has(self, label: str) -> str:
        """Return a SQL predicate that tests whether a group has the label."""
        word, bit = self._places[label]
        return f"getbit(_word_{word}, {bit}) = 1"


def build_wide_table(
    df: DataFrame, keys: Sequence[str], named_exprs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Select the keys and one column per (name, SQL expression) pair in `named_exprs`.

    The names come from code tables. Parquet cannot hold names that differ only in case, so
    collisions are resolved by appending an underscore to the later name.
    """
    used_names = {key.lower() for key in keys}
    columns = []
    for name, expression in named_exprs:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(f"{expression} AS {identifier(name)}")
    return df.selectExpr(*keys, *columns)


def format_nonzero_cells(
    wide_df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    with_values: bool = False,
) -> Column:
    """Format the labels of a wide row's non-zero columns as a comma-separated string."""
    entries = []
    for label, name in zip(labels, wide_df.columns[len(keys) :], strict=True):
        column = identifier(name)
        entry = (
            f"concat({quoted(label + '=')}, {column})" if with_values else quoted(label)
        )
        entries.append(f"IF({column} <> 0, {entry}, NULL)")
    return F.expr(f"concat_ws({', '.join([quoted(','), *entries])})")
