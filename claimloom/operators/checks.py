"""Declarative data quality checks on output tables: unique, not null and accepted values."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.functions.sql import in_list_expr, quoted
from claimloom.operators.joins import union_all

ERROR, WARN = "error", "warn"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality check on a table. `violations` returns one row per failure."""

    table_name: str
    columns: tuple[str, ...]
    check_name: str
    severity: str
    violations: Callable[[DataFrame], DataFrame]


def unique(table_name: str, *columns: str, severity: str = ERROR) -> Check:
    """Build a check that reports one failure per duplicate key, ignoring keys containing nulls."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.dropna(subset=columns).groupBy(*columns).count().filter("count > 1")

    return Check(table_name, columns, "unique", severity, find_duplicates)


def not_null(table_name: str, column: str, severity: str = ERROR) -> Check:
    """Build a check that reports one failure per row where the column is null."""

    def find_nulls(df: DataFrame) -> DataFrame:
        return df.filter(f"{column} IS NULL")

    return Check(table_name, (column,), "not_null", severity, find_nulls)


def accepted_values(
    table_name: str, column: str, values: Sequence[str], severity: str = ERROR
) -> Check:
    """Build a check that reports one failure per distinct non-null value not in `values`."""

    def find_invalid_values(df: DataFrame) -> DataFrame:
        return (
            df.filter(f"NOT {in_list_expr(column, values)}").select(column).distinct()
        )

    return Check(
        table_name, (column,), "accepted_values", severity, find_invalid_values
    )


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return one row per check with its failure count and status ('pass' or its severity)."""
    results = union_all(
        check.violations(read_table(check.table_name)).selectExpr(
            f"{quoted(check.table_name)} AS table_name",
            f"{quoted(','.join(check.columns))} AS column_name",
            f"{quoted(check.check_name)} AS check_name",
            f"{quoted(check.severity)} AS severity",
            "count(*) AS failures",
        )
        for check in checks
    )
    return results.selectExpr("*", "IF(failures = 0, 'pass', severity) AS status")


def with_checked_row_counts(
    results: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each checked table's row count to the results of `run_checks`."""
    row_counts = union_all(
        df.selectExpr(f"{quoted(name)} AS table_name", "count(*) AS checked_rows")
        for name, df in tables.items()
    )
    *check_cols, failures_col, status_col = results.columns
    return results.join(row_counts, "table_name").select(
        *check_cols, "checked_rows", failures_col, status_col
    )


def report_checks(results: DataFrame) -> bool:
    """Log the failed checks and return whether all error-severity checks passed."""
    failed_checks = results.filter("status <> 'pass'").collect()
    for row in failed_checks:
        logger.log(
            logging.ERROR if row.severity == ERROR else logging.WARNING,
            "check %s on %s (%s) has %d failures",
            row.check_name,
            row.table_name,
            row.column_name,
            row.failures,
        )
    return all(row.severity != ERROR for row in failed_checks)
