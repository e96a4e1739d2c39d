from datetime import date

from claimloom import Settings
from claimloom.marts.member_months.coverage import member_months
from claimloom.marts.service_categories.rules import categorize_professional_lines
from tests.support import make_input_df, collect_sorted_rows


def span(patient_id, start, end, payer="blue"):
    dates = {"enrollment_start_date": start, "enrollment_end_date": end}
    return {"patient_id": patient_id, "payer": payer} | dates


def visit(claim_id, place, hcpcs_code=None, **overrides):
    base_line = {
        "claim_id": claim_id,
        "claim_line_number": 1,
        "claim_type": "professional",
    }
    return (
        base_line
        | {"place_of_service_code": place, "hcpcs_code": hcpcs_code}
        | overrides
    )


def test_member_months_are_clipped_deduplicated_and_exclude_open_spans(spark):
    spans = [
        span("long", date(1990, 1, 1), date(2022, 2, 1)),
        span("long", date(2022, 2, 28), date(2022, 3, 1)),
        span("late", date(2022, 12, 31), date(9999, 12, 31)),
        span("open", date(2022, 1, 1), None),
        span("reversed in a month", date(2022, 6, 20), date(2022, 6, 10)),
        span("reversed across months", date(2022, 7, 1), date(2022, 6, 30)),
    ]
    settings = Settings(first_year=2022, last_year=2022)
    months_df = member_months(make_input_df(spark, "eligibility", spans), settings)
    assert collect_sorted_rows(months_df, "patient_id", "month") == [
        ("late", "12"),
        ("long", "01"),
        ("long", "02"),
        ("long", "03"),
        ("reversed in a month", "06"),
    ]


def test_dme_on_duplicate_line_overrides_home_health_but_not_office_visit(spark):
    lines = [
        visit("home", "12"),
        visit("home", None, "E0100"),
        visit("office", "11", "E0100"),
    ]
    result_df = categorize_professional_lines(
        make_input_df(spark, "medical_claim", lines)
    )
    assert collect_sorted_rows(result_df, "claim_id", "service_category_2") == [
        ("home", "Durable Medical Equipment"),
        ("office", "Durable Medical Equipment"),
        ("office", "Office Visit"),
    ]
