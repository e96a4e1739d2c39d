"""Find the claims and patients that fail each test. All test results include `FAILURE_COLUMNS`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import in_list_expr, quoted, has_multiple_values
from claimloom.marts.profiling import catalog
from claimloom.marts.profiling.catalog import ALL, ELIGIBILITY, GRAINS, MEDICAL, RowTest
from claimloom.operators.joins import (
    Sample,
    join_spread,
    join_to_stored,
    apply_bloom_filter,
    union_all,
)
from claimloom.operators.lookups import with_code_checks

FAILURE_COLUMNS = (
    "source_table",
    "claim_type",
    "test_category",
    "test_name",
    "foreign_key",
)

_CLAIM_KEY = ["claim_id", "claim_type"]


def find_row_failures(
    inputs: Mapping[str, DataFrame], tests: Sequence[RowTest]
) -> DataFrame:
    """The keys with rows that fail each test, and their filled_row_count; one scan per input."""
    failures = []
    for source_table in dict.fromkeys(test.source_table for test in tests):
        table_tests = [test for test in tests if test.source_table == source_table]
        df = inputs[source_table]
        if lookups := dict(test.lookup for test in table_tests if test.lookup):
            df = with_code_checks(df, inputs["terminology"], lookups)
        failures.append(_find_failing_keys(df, table_tests))
    return union_all(failures)


def find_duplicates(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Find claims with duplicate line numbers and patients with duplicate coverage spans."""
    return union_all(
        _find_failing_keys(
            inputs[source_table].groupBy(*key_cols).count(),
            [RowTest(source_table, ALL, "duplicate_values", name, "count > 1")],
        ).select(*FAILURE_COLUMNS)
        for source_table, (name, key_cols) in catalog.DUPLICATE_TEST_KEYS.items()
    )


def find_demographic_conflicts(eligibility: DataFrame) -> DataFrame:
    """Find patients with conflicting demographics across their coverage spans."""
    test_columns = catalog.DEMOGRAPHIC_CONSISTENCY_TESTS
    patients = eligibility.groupBy("patient_id").agg(
        *(
            F.expr(f"{has_multiple_values(column)} AS {column}_varies")
            for column in test_columns.values()
        )
    )
    tests = [
        RowTest(ELIGIBILITY, ALL, "plausibility", name, f"{column}_varies")
        for name, column in test_columns.items()
    ]
    return _find_failing_keys(patients, tests).select(*FAILURE_COLUMNS)


def find_inconsistent_headers(lines: DataFrame) -> DataFrame:
    """Return the distinct headers of claims with more than one, treating null as a distinct value.

    `header` is an array of the exact header values, and `loose` holds the columns that may vary by
    line. Lines are deduplicated before the shuffle, and all later steps reuse its output. Only the
    headers of claims that still have multiple rows are shuffled again for comparison.
    """

    def build_array_expr(columns_by_type: Mapping[str, Sequence[str]]) -> str:
        when_clauses = (
            f"WHEN {quoted(claim_type)} THEN array({', '.join(f'string({name})' for name in names)})"
            for claim_type, names in columns_by_type.items()
        )
        return f"CASE claim_type {' '.join(when_clauses)} END"

    headers = (
        lines.filter(in_list_expr("claim_type", catalog.HEADER_COLUMNS))
        .filter("claim_id IS NOT NULL AND claim_type IS NOT NULL")
        .selectExpr(
            *_CLAIM_KEY,
            f"{build_array_expr(catalog.HEADER_COLUMNS)} AS header",
            f"{build_array_expr(catalog.LOOSE_HEADER_COLUMNS)} AS loose",
        )
        .distinct()
    )
    candidate_claims = headers.groupBy(*_CLAIM_KEY).count().filter("count > 1")
    headers = apply_bloom_filter(headers, candidate_claims, _CLAIM_KEY)
    # The count stops the optimizer from removing the shared distinct and rescanning the lines.
    is_inconsistent = F.expr(
        f"count(*) > 1 AND {has_multiple_values('header')} AS uneven"
    )
    claims = headers.groupBy(*_CLAIM_KEY).agg(is_inconsistent)
    return join_spread(headers, claims.filter("uneven").drop("uneven"), _CLAIM_KEY)


def get_inconsistent_claim_lines(
    lines: DataFrame, headers: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return the full lines of the claims in the stored output of `find_inconsistent_headers`."""
    claim_keys = headers.select(*_CLAIM_KEY).distinct()
    return join_to_stored(lines, claim_keys, _CLAIM_KEY, "semi", sample=sample)


def find_header_conflicts(headers: DataFrame) -> DataFrame:
    """Find the columns with multiple distinct non-null values per claim.

    `headers` is the output of `find_inconsistent_headers`.
    """

    def build_when_clause(claim_type: str) -> str:
        columns = (
            catalog.HEADER_COLUMNS[claim_type]
            + catalog.LOOSE_HEADER_COLUMNS[claim_type]
        )
        test_names = ", ".join(quoted(f"{column} duplicated") for column in columns)
        return f"WHEN {quoted(claim_type)} THEN array({test_names})[place]"

    test_name_expr = f"CASE claim_type {' '.join(map(build_when_clause, catalog.HEADER_COLUMNS))} END"
    column_checks = (
        headers.selectExpr(
            *_CLAIM_KEY, "posexplode(concat(header, loose)) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(*_CLAIM_KEY, "place")
        .agg(F.expr(f"{has_multiple_values('value')} AS conflicting"))
        .withColumn("test_name", F.expr(test_name_expr))
    )
    return column_checks.filter("conflicting").selectExpr(
        f"{quoted(MEDICAL)} AS source_table",
        "claim_type",
        "'header' AS test_category",
        "test_name",
        "claim_id AS foreign_key",
    )


def _find_failing_keys(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Run one input's tests in one pass, shuffling test indexes and adding labels afterwards."""
    source_table = tests[0].source_table

    def build_failure_expr(test: RowTest) -> str:
        scope = (
            "true"
            if test.claim_type == ALL
            else f"claim_type = {quoted(test.claim_type)}"
        )
        return f"({test.fails_if}) AND {scope}"

    def build_label_expr(test: RowTest) -> str:
        fields = (
            f"{quoted(getattr(test, name))} AS {name}" for name in FAILURE_COLUMNS[:-1]
        )
        return f"struct({', '.join(fields)})"

    test_results = df.selectExpr(
        f"{GRAINS[source_table]} AS foreign_key",
        f"posexplode(array({', '.join(map(build_failure_expr, tests))})) AS (test_number, failed)",
    )
    failure_counts = (
        test_results.filter("failed").groupBy("foreign_key", "test_number").count()
    )
    return failure_counts.selectExpr(
        "*", f"array({', '.join(map(build_label_expr, tests))})[test_number] AS test"
    ).selectExpr("test.*", "foreign_key", "count AS filled_row_count")
