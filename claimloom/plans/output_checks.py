"""Data quality checks that built marts should pass before downstream use."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.chronic.rules import HIV, OCCASION, OPIOID_USE
from claimloom.operators.checks import (
    WARN,
    Check,
    accepted_values,
    not_null,
    report_checks,
    run_checks,
    unique,
    with_checked_row_counts,
)
from claimloom.operators.staging import stage
from claimloom.plans.build import Warehouse, select_tables
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.inputs import ParquetInputs

# Checks on the most widely used tables.
RELEASE_CHECKS = (
    unique("risk_score_mart", "patient_id"),
    unique("hcc_members", "patient_id"),
    unique("hcc_demographic_factors", "patient_id"),
    unique("member_month_spend_wide", "patient_id", "year_month"),
    unique("condition_families_mart", "patient_id", "condition_name"),
    unique("ccsr_principal_category", "claim_id", severity=WARN),
    not_null("chronic_conditions_mart", "patient_id"),
    not_null("chronic_conditions_mart", "encounter_id"),
    not_null("ccsr_mart", "ccsr_category", severity=WARN),
    not_null("ccsr_procedure_long", "ccsr_category", severity=WARN),
    not_null("ccsr_procedure_long", "encounter_id", severity=WARN),
    accepted_values("chronic_hiv_rule", "condition_name", [HIV]),
    accepted_values("chronic_opioid_rule", "condition_name", [OPIOID_USE]),
)

# Checks on the wide tables and on the intermediate tables that feed the published ones.
DETAIL_CHECKS = (
    *(
        check(table, "patient_id")
        for table in ("chronic_conditions_wide", "condition_families_wide")
        for check in (unique, not_null)
    ),
    *(
        not_null(table, column)
        for table in (
            "chronic_general_rules",
            "chronic_hiv_rule",
            "chronic_opioid_rule",
        )
        for column in ("patient_id", "encounter_id", "condition_name")
    ),
    unique("chronic_conditions_mart", *OCCASION, "condition_name"),
    not_null("chronic_conditions_mart", "condition_name"),
    unique("ccsr_mart", "encounter_id", severity=WARN),
    unique("ccsr_procedure_wide", "encounter_id"),
    not_null("ccsr_procedure_wide", "encounter_id", severity=WARN),
    unique("ccsr_principal_category", "encounter_id", severity=WARN),
    *(
        not_null("ccsr_principal_category", column, severity=WARN)
        for column in ("encounter_id", "claim_id", "ccsr_category")
    ),
    not_null("ccsr_code_categories", "ccsr_category", severity=WARN),
    not_null("hcc_eligible_conditions", "condition_code"),
    not_null("hcc_members", "patient_id"),
)


@dataclass(frozen=True)
class CheckReport:
    """Check results (one row per check) and whether all error-severity checks passed."""

    results: DataFrame
    passed: bool


class ChecksFailed(Exception):
    """Raised when an error-severity check fails. `results` holds the results of all checks."""

    def __init__(self, results: DataFrame):
        super().__init__("a check of severity error failed")
        self.results = results


def check_tables(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check] = RELEASE_CHECKS
) -> CheckReport:
    """Run all checks, even if some fail. Pass `Warehouse.read` to validate a build's output."""
    results_df = stage(run_checks(read_table, checks))
    return CheckReport(results_df, report_checks(results_df))


def mart_output_checks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    checks: Sequence[Check] = RELEASE_CHECKS,
    warehouse: Warehouse | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Run the release checks on `warehouse`, or build the tables from the inputs if it is None.

    Failed checks are logged, and error-severity failures get the status 'error'. If `must_pass` is
    set, such a failure raises `ChecksFailed`.
    """
    tables = _load_or_build_tables(spark, input_dir, settings, checks, warehouse)
    return _enforce_check_results(check_tables(tables.__getitem__, checks), must_pass)


def warehouse_checks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    checks: Sequence[Check] = DETAIL_CHECKS,
    warehouse: Warehouse | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Check a warehouse's wide and intermediate tables, and count the rows that were checked.

    If `warehouse` is given, it is checked as is and no inputs are read. In all other respects this
    behaves like `mart_output_checks`.
    """
    tables = _load_or_build_tables(spark, input_dir, settings, checks, warehouse)
    return with_checked_row_counts(
        _enforce_check_results(check_tables(tables.__getitem__, checks), must_pass),
        tables,
    )


def _load_or_build_tables(
    spark: SparkSession,
    input_dir: str,
    settings: Settings,
    checks: Sequence[Check],
    warehouse: Warehouse | None,
) -> dict[str, DataFrame]:
    table_names = list(dict.fromkeys(check.table_name for check in checks))
    if warehouse is None:
        warehouse = Warehouse(spark)
        warehouse.build(
            ParquetInputs(spark, input_dir), select_tables(table_names), settings
        )
    return {name: warehouse.read(name) for name in table_names}


def _enforce_check_results(report: CheckReport, must_pass: bool) -> DataFrame:
    if must_pass and not report.passed:
        raise ChecksFailed(report.results)
    return report.results
