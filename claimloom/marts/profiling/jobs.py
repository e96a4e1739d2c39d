"""The data profiling mart and the entry points for its tests and reports."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.profiling import catalog, failures, reports
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run


def uneven_headers(run: Run) -> DataFrame:
    return failures.find_inconsistent_headers(run.inputs["medical_claim"])


def uneven_lines(run: Run) -> DataFrame:
    headers = run.stored(uneven_headers)
    return failures.get_inconsistent_claim_lines(
        run.inputs["medical_claim"], headers, run.claim_keys
    )


def detail(run: Run) -> DataFrame:
    return reports.labelled_detail(
        [
            failures.find_row_failures(run.inputs, catalog.ROW_TESTS),
            failures.find_duplicates(run.inputs),
            failures.find_demographic_conflicts(run.inputs["eligibility"]),
            failures.find_header_conflicts(run.table(uneven_headers)),
        ]
    )


def populations(run: Run) -> DataFrame:
    return reports.population_sizes(run.inputs)


def by_test(run: Run) -> DataFrame:
    return reports.results_by_test(run.table(detail), run.table(populations))


def by_category(run: Run) -> DataFrame:
    return reports.results_by_category(run.table(detail))


def by_use_case(run: Run) -> DataFrame:
    return reports.results_by_use_case(run.table(detail), run.table(populations))


MART = Mart(
    name="data_profiling_mart",
    inputs=("medical_claim", "eligibility", "pharmacy_claim", "terminology"),
    tables={
        "profile_test_detail": detail,
        "header_conflict_lines": uneven_lines,
        "profile_denominators": populations,
        "data_profiling_mart": by_test,
        "profile_summary": by_category,
        "profile_use_cases": by_use_case,
    },
    shared=(uneven_headers,),
)


def data_profiling_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data-quality tests and write their reports; return the result of each test."""
    return MART.publish(Run.over(spark, input_dir), output_dir).read(
        "data_profiling_mart"
    )


def profile_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find claims with duplicate line numbers and patients with duplicate coverage spans."""
    return failures.find_duplicates(Run.over(spark, input_dir).inputs)


def profile_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find expected columns that are null, per claim or patient."""
    inputs = Run.over(spark, input_dir).inputs
    return failures.find_row_failures(inputs, catalog.MISSING_VALUE_TESTS).select(
        *failures.FAILURE_COLUMNS
    )


def profile_invalid_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find coded columns with values not in their terminology lists, per claim or patient."""
    return failures.find_row_failures(
        Run.over(spark, input_dir).inputs, catalog.INVALID_VALUE_TESTS
    )


def profile_plausibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find conflicting demographics, out-of-order dates, and missing or mismatched claim types."""
    inputs = Run.over(spark, input_dir).inputs
    row_failures = failures.find_row_failures(
        inputs, catalog.PLAUSIBILITY_TESTS
    ).select(*failures.FAILURE_COLUMNS)
    return row_failures.unionByName(
        failures.find_demographic_conflicts(inputs["eligibility"])
    )


def profile_header_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find header columns whose values differ across the lines of a claim."""
    return failures.find_header_conflicts(uneven_headers(Run.over(spark, input_dir)))


def header_conflict_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full lines of claims with inconsistent headers, to send back to the payer."""
    return uneven_lines(Run.over(spark, input_dir))


def profile_denominators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count claims or patients overall, by claim type and with each coded column populated."""
    return populations(Run.over(spark, input_dir))


def profile_test_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the failing claims and patients for every test in one labelled table."""
    return detail(Run.over(spark, input_dir))


def profile_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the failing claims or patients in each test category."""
    return by_category(Run.over(spark, input_dir))


def profile_use_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the failed tests affecting each analytic use case, running only the relevant tests."""
    run = Run.over(spark, input_dir)
    test_keys = {
        (table, name)
        for (_, table), names in catalog.USE_CASES.items()
        for name in names
    }
    tests = [
        test
        for test in catalog.ROW_TESTS
        if (test.source_table, test.test_name) in test_keys
    ]
    return reports.results_by_use_case(
        failures.find_row_failures(run.inputs, tests), populations(run)
    )
