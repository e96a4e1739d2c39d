from datetime import date

import pytest

from claimloom import Run, Settings
from claimloom.marts.encounters import jobs, merge
from claimloom.operators.lookups import create_literal_table
from tests.support import make_input_df, collect_sorted_rows

# Each case holds one patient's claims as (id, facility, start day, end day, disposition) and the
# expected encounter IDs, one character per claim.
CASES = {
    "overlap": ([("a", "F", 1, 5, "01"), ("b", "F", 5, 9, "01")], "bb"),
    "overlap at another facility": (
        [("a", "F", 1, 5, "01"), ("b", "G", 4, 9, "01")],
        "ab",
    ),
    "same end without a start": (
        [("a", "F", None, 5, "01"), ("b", "F", 1, 5, "01")],
        "aa",
    ),
    "next day, still a patient": (
        [("a", "F", 1, 5, "30"), ("b", "F", 6, 9, "01")],
        "bb",
    ),
    "next day, discharged": ([("a", "F", 1, 5, "01"), ("b", "F", 6, 9, "01")], "ab"),
    "two days later": ([("a", "F", 1, 5, "30"), ("b", "F", 7, 9, "01")], "ab"),
    "continued without an end": (
        [("a", "F", 1, 5, "30"), ("b", "F", 6, None, "01")],
        "bb",
    ),
    "overlap without an end": (
        [("a", "F", 1, 5, "01"), ("b", "F", 3, None, "01")],
        "ab",
    ),
    "no facility": ([("a", None, 1, 5, "30"), ("b", None, 1, 5, "01")], "ab"),
    "no dates": ([("a", "F", None, None, "01"), ("b", "F", None, None, "01")], "ab"),
    "chain": (
        [("a", "F", 1, 3, "30"), ("b", "F", 4, 6, "01"), ("c", "F", 6, 9, "01")],
        "ccc",
    ),
    "other facility in between": (
        [("a", "F", 1, 3, "30"), ("b", "G", 5, 5, "01"), ("c", "F", 4, 9, "01")],
        "ccc",
    ),
    "link ends within a day": (
        [
            ("a", "F", 1, 3, "30"),
            ("b", "G", 2, 9, "01"),
            ("c", "F", 4, 9, "01"),
            ("d", "H", 5, 9, "01"),
        ],
        "cccd",
    ),
}


def march_date(day):
    return day and date(2022, 3, day)


@pytest.fixture(scope="module")
def encounter_ids(spark):
    claims_df = create_literal_table(
        spark,
        "patient_id string, claim_id string, facility_npi string, start_date date, end_date date,"
        " discharge_disposition_code string",
        (
            (case, claim_id, facility, march_date(start), march_date(end), disposition)
            for case, (rows, _) in CASES.items()
            for claim_id, facility, start, end, disposition in rows
        ),
    )
    return collect_sorted_rows(
        merge.assign_encounters(claims_df), "patient_id", "claim_id", "encounter_id"
    )


@pytest.mark.parametrize("case", CASES)
def test_claims_merge_into_expected_encounters(encounter_ids, case):
    actual = "".join(
        encounter for patient, _, encounter in encounter_ids if patient == case
    )
    assert actual == CASES[case][1]


@pytest.mark.parametrize(
    "include_professional, visit_encounter", [(False, None), (True, "stay")]
)
def test_professional_lines_get_encounter_id_when_enabled(
    spark, include_professional, visit_encounter
):
    line = {"patient_id": "P", "claim_line_number": 1}
    inpatient_codes = {
        "bill_type_code": "111",
        "ms_drg_code": "470",
        "revenue_center_code": "0120",
    }
    lines = [
        line
        | inpatient_codes
        | {
            "claim_id": "stay",
            "admission_date": march_date(1),
            "discharge_date": march_date(5),
        },
        line
        | {
            "claim_id": "visit",
            "place_of_service_code": "21",
            "claim_end_date": march_date(5),
        },
        line
        | {
            "claim_id": "orphan",
            "place_of_service_code": "21",
            "claim_end_date": march_date(6),
        },
    ]
    inputs = {
        "medical_claim": make_input_df(spark, "medical_claim", lines),
        "terminology": make_input_df(
            spark, "terminology", [{"code_system": "ms_drg", "code": "470"}]
        ),
    }
    run = Run(spark, inputs, Settings(include_professional=include_professional))
    assert collect_sorted_rows(
        jobs.labelled_lines(run), "claim_id", "encounter_id", "orphan_claim_flag"
    ) == [
        ("orphan", None, 1),
        ("stay", "stay", 0),
        ("visit", visit_encounter, 0 if include_professional else None),
    ]
