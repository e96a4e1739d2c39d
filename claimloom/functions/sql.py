"""SQL expression builders for rule tables.

Rules are defined as SQL predicates because they read like the specification, can be declared
before a session exists, and need only one JVM call regardless of how many columns they reference.
"""

from collections.abc import Iterable, Mapping


def quoted(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def in_list_expr(expression: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate over a list of string values."""
    return f"{expression} IN ({', '.join(map(quoted, values))})"


def case_when_expr(
    expression: str, groups: Mapping[str, Iterable[str]], default: str | None = None
) -> str:
    """Build a CASE expression that maps a value to its group label, falling back to `default`."""
    branches = " ".join(
        f"WHEN {in_list_expr(expression, values)} THEN {quoted(label)}"
        for label, values in groups.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else quoted(default)} END"


def has_multiple_values(column: str) -> str:
    """Build an aggregate predicate testing for more than one distinct non-null value.

    Unlike COUNT(DISTINCT), this aggregates map-side and does not expand rows for each column.
    """
    return f"min({column}) <> max({column})"
