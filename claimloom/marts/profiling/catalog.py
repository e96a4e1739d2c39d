"""Declarative catalog of data-quality tests, their scope and the use cases that depend on them."""

from dataclasses import dataclass

from claimloom.operators.lookups import is_unlisted
from claimloom.sources.schemas import INPUT_SCHEMAS, numbered_columns

MEDICAL = "medical_claim"
ELIGIBILITY = "eligibility"
PHARMACY = "pharmacy_claim"
INSTITUTIONAL = "institutional"
PROFESSIONAL = "professional"
ALL = "all"

# The key column by which each input's failures are reported.
GRAINS = {MEDICAL: "claim_id", ELIGIBILITY: "patient_id", PHARMACY: "claim_id"}

# Each input's test categories in report order. All but the first are numbered in reports.
CATEGORIES = {
    MEDICAL: (
        "duplicate_values",
        "claim_type",
        "header",
        "invalid_values",
        "missing_values",
        "plausibility",
    ),
    ELIGIBILITY: (
        "duplicate_values",
        "invalid_values",
        "missing_values",
        "plausibility",
    ),
    PHARMACY: ("duplicate_values", "missing_values"),
}


@dataclass(frozen=True)
class RowTest:
    """A row-level data-quality test.

    Attributes:
        claim_type: The claim type the test applies to, or 'all'.
        lookup: The (column, terminology list) lookup that `fails_if` depends on.
    """

    source_table: str
    claim_type: str
    test_category: str
    test_name: str
    fails_if: str
    lookup: tuple[str, str] | None = None


def _missing(source_table: str, claim_type: str, column: str) -> RowTest:
    return RowTest(
        source_table,
        claim_type,
        "missing_values",
        f"{column} missing",
        f"{column} IS NULL",
    )


def _invalid_code_test(
    source_table: str,
    claim_type: str,
    column: str,
    code_list: str = "",
    condition: str = "true",
) -> RowTest:
    category = "claim_type" if column == "claim_type" else "invalid_values"
    fails_if = f"{condition} AND {is_unlisted(column)}"
    lookup = column, code_list or column.removesuffix("_code")
    return RowTest(
        source_table, claim_type, category, f"{column} invalid", fails_if, lookup
    )


def _date_order_test(
    source_table: str, claim_type: str, start_col: str, end_col: str
) -> RowTest:
    name = f"{start_col} after {end_col}".replace("_", " ")
    return RowTest(
        source_table, claim_type, "plausibility", name, f"{start_col} > {end_col}"
    )


_REQUIRED_LINE_COLUMNS = (
    "claim_id",
    "claim_line_number",
    "patient_id",
    "member_id",
    "claim_start_date",
    "claim_end_date",
    "hcpcs_code",
    "rendering_npi",
    "billing_npi",
    "paid_date",
    "paid_amount",
    "diagnosis_code_type",
    "diagnosis_code_1",
    "data_source",
)
_EXPECTED_COLUMNS = {
    (MEDICAL, INSTITUTIONAL): (
        *_REQUIRED_LINE_COLUMNS,
        "bill_type_code",
        "revenue_center_code",
        "facility_npi",
    ),
    (MEDICAL, PROFESSIONAL): (*_REQUIRED_LINE_COLUMNS, "place_of_service_code"),
    (ELIGIBILITY, ALL): INPUT_SCHEMAS[ELIGIBILITY].names,
    (PHARMACY, ALL): INPUT_SCHEMAS[PHARMACY].names,
}
MISSING_VALUE_TESTS = tuple(
    _missing(*scope, column)
    for scope, columns in _EXPECTED_COLUMNS.items()
    for column in columns
)

INVALID_VALUE_TESTS = (
    _invalid_code_test(ELIGIBILITY, ALL, "gender"),
    _invalid_code_test(ELIGIBILITY, ALL, "race"),
    _invalid_code_test(ELIGIBILITY, ALL, "payer_type"),
    _invalid_code_test(ELIGIBILITY, ALL, "dual_status_code"),
    _invalid_code_test(ELIGIBILITY, ALL, "medicare_status_code"),
    _invalid_code_test(MEDICAL, ALL, "claim_type"),
    _invalid_code_test(MEDICAL, ALL, "diagnosis_code_type", "code_type"),
    _invalid_code_test(
        MEDICAL,
        ALL,
        "diagnosis_code_1",
        "icd_10_cm",
        "diagnosis_code_type = 'icd-10-cm'",
    ),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "bill_type_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "revenue_center_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "discharge_disposition_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "admit_source_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "admit_type_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "ms_drg_code"),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "apr_drg_code"),
    _invalid_code_test(
        MEDICAL, INSTITUTIONAL, "diagnosis_poa_1", "present_on_admission"
    ),
    _invalid_code_test(MEDICAL, INSTITUTIONAL, "procedure_code_type", "code_type"),
    _invalid_code_test(MEDICAL, PROFESSIONAL, "place_of_service_code"),
)

_CLAIM_TYPE_MISMATCH = (
    "IF(coalesce(bill_type_code, revenue_center_code) IS NOT NULL, claim_type <> 'institutional',"
    " place_of_service_code IS NOT NULL AND claim_type <> 'professional')"
)
PLAUSIBILITY_TESTS = (
    _date_order_test(ELIGIBILITY, ALL, "birth_date", "death_date"),
    _date_order_test(MEDICAL, ALL, "claim_start_date", "claim_end_date"),
    _date_order_test(MEDICAL, INSTITUTIONAL, "admission_date", "discharge_date"),
    RowTest(MEDICAL, ALL, "claim_type", "claim_type missing", "claim_type IS NULL"),
    RowTest(
        MEDICAL, ALL, "claim_type", "claim_type mapping incorrect", _CLAIM_TYPE_MISMATCH
    ),
)

ROW_TESTS = MISSING_VALUE_TESTS + INVALID_VALUE_TESTS + PLAUSIBILITY_TESTS

# The duplicate test name and expected unique key for each input.
DUPLICATE_TEST_KEYS = {
    MEDICAL: ("duplicate medical claims", ("claim_id", "claim_line_number")),
    PHARMACY: ("duplicate pharmacy claims", ("claim_id", "claim_line_number")),
    ELIGIBILITY: (
        "duplicate eligibility",
        (
            "patient_id",
            "member_id",
            "enrollment_start_date",
            "enrollment_end_date",
            "payer",
            "payer_type",
        ),
    ),
}

# Tests for demographic columns that should be consistent across a patient's coverage spans.
DEMOGRAPHIC_CONSISTENCY_TESTS = {
    "multiple genders": "gender",
    "multiple races": "race",
    "multiple birth dates": "birth_date",
    "multiple death dates": "death_date",
}

# Columns that should be consistent across all lines of a claim.
_COMMON_HEADER_COLUMNS = (
    "patient_id",
    "member_id",
    "claim_start_date",
    "claim_end_date",
    "diagnosis_code_type",
    *numbered_columns("diagnosis_code"),
    "data_source",
)
HEADER_COLUMNS = {
    INSTITUTIONAL: (
        *_COMMON_HEADER_COLUMNS,
        "admission_date",
        "discharge_date",
        "admit_source_code",
        "admit_type_code",
        "discharge_disposition_code",
        "bill_type_code",
        "ms_drg_code",
        "facility_npi",
        "billing_npi",
        "rendering_npi",
        "procedure_code_type",
        *numbered_columns("diagnosis_poa"),
        *numbered_columns("procedure_code"),
        *numbered_columns("procedure_date"),
    ),
    PROFESSIONAL: (*_COMMON_HEADER_COLUMNS, "paid_date"),
}

# Columns that may vary by line. They are reported only if the header is already inconsistent.
LOOSE_HEADER_COLUMNS = {
    INSTITUTIONAL: (),
    PROFESSIONAL: ("place_of_service_code", "billing_npi"),
}


def _column_test_names(*columns: str) -> tuple[str, ...]:
    return tuple(
        f"{column} {suffix}" for column in columns for suffix in ("missing", "invalid")
    )


_SERVICE_CATEGORY_TESTS = _column_test_names(
    "claim_id",
    "claim_type",
    "patient_id",
    "place_of_service_code",
    "bill_type_code",
    "revenue_center_code",
)
_ENCOUNTER_TESTS = _SERVICE_CATEGORY_TESTS + _column_test_names(
    "claim_start_date",
    "claim_end_date",
    "discharge_disposition_code",
    "ms_drg_code",
    "facility_npi",
)
_DIAGNOSIS_TESTS = _ENCOUNTER_TESTS + _column_test_names("diagnosis_code_1")

# The relevant test names for each (use case, input table) pair.
USE_CASES = {
    ("service_grouper", MEDICAL): _SERVICE_CATEGORY_TESTS
    + _column_test_names("hcpcs_code"),
    ("encounters", MEDICAL): _ENCOUNTER_TESTS,
    ("readmissions", MEDICAL): _DIAGNOSIS_TESTS,
    ("readmissions", PHARMACY): _column_test_names(
        "patient_id", "dispensing_date", "paid_amount"
    ),
    ("chronic_conditions", MEDICAL): (
        _DIAGNOSIS_TESTS
        + _column_test_names("diagnosis_code_type", "procedure_code_type")
    ),
    ("chronic_conditions", PHARMACY): _column_test_names(
        "patient_id", "ndc_code", "paid_date"
    ),
    ("pmpm", MEDICAL): _column_test_names(
        "patient_id", "claim_start_date", "claim_type"
    ),
    ("member_months", ELIGIBILITY): (
        *_column_test_names("patient_id", "enrollment_start_date", "payer"),
        "payer_type invalid",
    ),
}


def get_population_filters(source_table: str) -> dict[str, str]:
    """Return the SQL filter for each population used as a denominator for an input's failures."""
    filters = {ALL: "true"}
    if source_table == MEDICAL:
        filters |= {
            claim_type: f"claim_type = '{claim_type}'"
            for claim_type in (INSTITUTIONAL, PROFESSIONAL)
        }
    for test in INVALID_VALUE_TESTS:
        if test.source_table == source_table:
            column, _ = test.lookup
            filters[f"with {column}"] = f"{column} IS NOT NULL"
    return filters
