"""Scenario tests for data quality reports on a small set of invalid rows."""

from datetime import date

import pytest

from tests.worked.story import codes, day, stay, run_scenario, visit

PLACEHOLDER_DATE = date(1970, 1, 1)


def make_procedure_dates(*dates):
    return {
        f"procedure_date_{position}": value for position, value in enumerate(dates, 1)
    }


def span(patient_id, start_day, end_day, **overrides):
    dates = {
        "enrollment_start_date": day(start_day),
        "enrollment_end_date": day(end_day),
    }
    return {"patient_id": patient_id, "gender": "female"} | dates | overrides


SECOND_LINE = {"claim_line_number": 2}
TABLES = {
    "medical_claim": [
        visit("swapped", "P", None, claim_start_date=PLACEHOLDER_DATE),
        visit(
            "swapped",
            "P",
            None,
            claim_end_date=PLACEHOLDER_DATE,
            place_of_service_code="21",
        )
        | SECOND_LINE,
        stay(
            "shifted",
            "P",
            1,
            2,
            **make_procedure_dates(PLACEHOLDER_DATE, day(1), day(2)),
        ),
        stay(
            "shifted",
            "P",
            1,
            2,
            **make_procedure_dates(None, None, day(1), day(2), PLACEHOLDER_DATE),
        )
        | SECOND_LINE,
        visit("two places", "P", 3),
        visit("two places", "P", 3, place_of_service_code="21") | SECOND_LINE,
        visit("resent", "stranger", 4, place_of_service_code="1"),
        visit(
            "resent", "stranger", 40, place_of_service_code="1", claim_end_date=day(4)
        ),
        visit("untyped", "P", 5, claim_type=None),
    ],
    "pharmacy_claim": [{"claim_id": "rx", "dispensing_date": day(35)}],
    "eligibility": [
        span("P", 0, 30, city="Oldtown"),
        span("P", 0, 30, gender="male"),
        span("Q", 90, 10, gender="F", city="Oldtown"),
        span("Q", 0, None, gender=None, city="Newtown"),
    ],
    "terminology": codes(
        gender="female male",
        claim_type="professional institutional",
        place_of_service="11 21",
        bill_type="111",
        revenue_center="0120",
        discharge_disposition="01",
        admit_source="1",
        admit_type="1",
        ms_drg="470",
        code_type="icd-10-cm icd-10-pcs",
        icd_10_cm="PLAIN",
    ),
}


@pytest.fixture(scope="module")
def expect(spark, tmp_path_factory):
    jobs = """
        profile_header_conflicts header_conflict_lines profile_duplicates profile_missing_values
        profile_invalid_values profile_plausibility profile_test_detail profile_summary
        profile_denominators profile_use_cases data_profiling_mart date_profiling_mart
        enrollment_and_date_issues core_patient service_input_problems service_problem_counts
        stream_claim_quality
    """
    return run_scenario(spark, tmp_path_factory.mktemp("profiles"), TABLES, jobs)


def test_detects_header_conflicts_when_nulls_and_placeholder_dates_are_swapped(expect):
    conflicts = [
        ("swapped", "place_of_service_code duplicated"),
        ("shifted", "procedure_date_3 duplicated"),
        ("resent", "claim_start_date duplicated"),
    ]
    expect("profile_header_conflicts", "foreign_key test_name", conflicts)
    expect(
        "profile_test_detail",
        "foreign_key test_name",
        conflicts,
        test_category="3_header",
    )
    expect("header_conflict_lines", "claim_id", [row[:1] for row in conflicts] * 2)


def test_reports_failures_by_check_category(expect):
    columns = "foreign_key test_name"
    duplicates = [
        ("resent", "duplicate medical claims"),
        ("P", "duplicate eligibility"),
    ]
    expect("profile_duplicates", columns, duplicates)
    invalid = [
        ("resent", "place_of_service_code invalid", 2),
        ("Q", "gender invalid", 1),
    ]
    expect("profile_invalid_values", f"{columns} filled_row_count", invalid)
    implausible = [
        ("P", "multiple genders"),
        ("resent", "claim start date after claim end date"),
        ("untyped", "claim_type missing"),
    ]
    expect("profile_plausibility", columns, implausible)
    missing = [("pharmacy_claim", "rx")]
    columns = "source_table foreign_key"
    expect("profile_missing_values", columns, missing, test_name="patient_id missing")


def test_failure_counts_use_correct_denominators(expect):
    columns = "failures denominator"
    expect(
        "data_profiling_mart",
        columns,
        [(1, 4)],
        test_name="place_of_service_code invalid",
    )
    expect(
        "data_profiling_mart",
        columns,
        [(1, 3)],
        test_name="claim_start_date duplicated",
    )
    expect(
        "profile_use_cases",
        columns,
        [(1, 5)],
        use_case="pmpm",
        test_name="claim_type missing",
    )
    expect("profile_denominators", "denominator", [(1,)], population="institutional")
    counts = dict.fromkeys(
        ["duplicate_values", "2_invalid_values", "4_plausibility"], 1
    )
    counts["3_missing_values"] = 2
    expect(
        "profile_summary",
        "test_category counts",
        counts.items(),
        source_table="eligibility",
    )


def test_reports_missing_and_invalid_service_category_inputs(expect):
    counts = {
        "Missing hcpcs_code": 3,
        "Invalid place_of_service_code": 1,
        "Missing claim_type": 1,
    }
    expect("service_problem_counts", "dq_problem distinct_claims", counts.items())
    expect(
        "service_input_problems", "dq_problem", zip(list(counts)[:2]), claim_id="resent"
    )


def test_open_ended_span_ranks_latest_and_ties_resolve_to_one_source_row(expect):
    expect(
        "core_patient",
        "patient_id gender city",
        [("P", "male", None), ("Q", None, "Newtown")],
    )
