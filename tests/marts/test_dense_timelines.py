"""Tests on thousands of patients with a few claims each in three weeks, to cover every ordering."""

import random
from datetime import date, timedelta

import pytest

from claimloom import Run
from claimloom.analytics.hospitals import assign_episodes
from claimloom.definitions import load_definition
from claimloom.marts.encounters import jobs
from claimloom.marts.encounters.merge import ENCOUNTER_RANGES
from claimloom.marts.readmissions.stays import build_crude_summary
from claimloom.operators.intervals import find_overlap_pairs
from tests.support import add_input_files, assert_matches_sql

RESULTS = {
    "inpatient_encounters": lambda run: run.stored(jobs.stays),
    "encounter_claim_crosswalk": jobs.stay_claims,
    "professional_claim_attach": jobs.attached_claims,
    "encounter_overlap_pairs": lambda run: find_overlap_pairs(
        run.stored(jobs.stays), ENCOUNTER_RANGES
    ),
    "crude_readmissions": lambda run: build_crude_summary(run.stored(jobs.stays)),
    "transfer_episodes": lambda run: assign_episodes(run.stored(jobs.stays)),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rng = random.Random(9)

    def make_claim(index):
        start = date(2022, 1, 1) + timedelta(rng.randrange(21))
        end = start + timedelta(rng.choice([-2, -1, 0, 0, 1, 1, 2, 3, 9]))
        return {
            "claim_id": f"C{index}",
            "patient_id": f"P{rng.randrange(3000)}",
            "claim_start_date": rng.choice([start] * 9 + [None]),
            "claim_end_date": rng.choice([end] * 9 + [None]),
            "facility_npi": rng.choice(["F", "F", "G", "H", None]),
            "discharge_disposition_code": rng.choice(["01", "02", "30", None]),
            "place_of_service_code": rng.choice(["21", None]),
            "bill_type_code": rng.choice(["111"] * 5 + [None]),
            "ms_drg_code": "470",
            "revenue_center_code": "0120",
        }

    tables = {
        "medical_claim": map(make_claim, range(24_000)),
        "terminology": [{"code_system": "ms_drg", "code": "470"}],
    }
    return Run.over(spark, add_input_files(tmp_path_factory.mktemp("dense"), tables))


@pytest.mark.parametrize("name", RESULTS)
def test_result_matches_pairwise_sql_definition(run, name):
    assert_matches_sql(RESULTS[name](run), run.inputs.location, load_definition(name))
