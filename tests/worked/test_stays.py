"""Scenario tests for inpatient stays: data quality, cohorts, planned stays and readmissions."""

import pytest

from tests.worked.story import codes, day, stay, run_scenario, visit

INVALID_STAYS_BY_FLAG = {
    "missing_admit_date_flag": [stay("no start", "F1", None, 5)],
    "missing_discharge_date_flag": [stay("no end", "F2", 5, None)],
    "admit_after_discharge_flag": [stay("reversed", "F3", 6, 5)],
    "missing_discharge_disposition_code_flag": [
        stay("no exit", "F4", 1, 2, discharge_disposition_code=None)
    ],
    "invalid_discharge_disposition_code_flag": [
        stay("odd exit", "F5", 1, 2, discharge_disposition_code="1")
    ],
    "missing_primary_diagnosis_flag": [
        stay("old codes", "F6", 1, 2, diagnosis_code_type="icd-9-cm"),
        stay("dental", "F7", 1, 2, claim_type="dental"),
    ],
    "multiple_primary_diagnoses_flag": [
        stay("two codes", "F8", 1, 2),
        stay("two codes", "F8", 1, 2, diagnosis_code_1="HEART", facility_npi="H2"),
    ],
    "invalid_primary_diagnosis_code_flag": [
        stay("typo", "F9", 1, 2, diagnosis_code_1="plain")
    ],
    "no_diagnosis_ccs_flag": [stay("ungrouped", "F10", 1, 2, diagnosis_code_1="RARE")],
    "overlaps_with_another_encounter_flag": [
        stay("here", "F11", 1, 3),
        stay("there", "F11", 3, 6, facility_npi="H2"),
    ],
    "missing_ms_drg_flag": [
        stay("no drg", "F12", 1, 2, ms_drg_code=None, apr_drg_code="301")
    ],
    "invalid_ms_drg_flag": [
        stay("no drg", "F12", 1, 2, ms_drg_code=None, apr_drg_code="301"),
        stay("odd drg", "F13", 1, 2, ms_drg_code="000", apr_drg_code="301"),
    ],
}

# A is readmitted after 30 days, then 31. B has a transfer, a planned readmission, then an acute one.
VALID_STAYS = [
    stay("A1", "A", 0, 4, diagnosis_code_1="HEART", diagnosis_code_2="HEART2"),
    stay("A2", "A", 34, 36, diagnosis_code_1="NERVE")
    | {"diagnosis_code_3": "PLAIN", "diagnosis_poa_3": "Y"},
    stay("A3", "A", 67, 70, discharge_disposition_code="20"),
    stay("B1", "B", 0, 2, discharge_disposition_code="02"),
    stay("B2", "B", 3, 5, facility_npi="H2"),
    stay("B3", "B", 10, 11, procedure_code_2="MAYBE", procedure_date_2=day(10)),
    stay("B4", "B", 20, 21, procedure_code_1="MAYBE", diagnosis_code_1="HEART"),
    stay(
        "C1",
        "C",
        0,
        1,
        procedure_code_1="GRAFT",
        procedure_code_2="?",
        diagnosis_code_1="HEART",
    ),
    stay("D1", "D", 0, 1, diagnosis_code_1="REHAB"),
    stay("E1", "E", 169, 170),
    stay("G1", "G", 170, 171),
    stay("last", "Z", 199, 200, discharge_disposition_code="07"),
]
VISITS = [
    visit(
        "round",
        "A",
        2,
        place_of_service_code="21",
        rendering_npi="D1",
        billing_npi="H1",
    ),
    visit("round", "A", 3, -3, claim_line_number=None),
    visit("orphan", "A", 5, place_of_service_code="21"),
    visit("either", "F11", 3, place_of_service_code="21"),
]
VALUE_SETS = [
    ("cohort_dx_ccs", "heart", "Cardiovascular"),
    ("cohort_dx_ccs", "heart", "Cardiorespiratory"),
    ("cohort_dx_ccs", "nerve", "Neurology"),
    ("cohort_dx_ccs", "nerve", "Medicine"),
    ("cohort_px_ccs", "graft", "Surgery/Gynecology"),
    ("always_planned_px_ccs", "graft", None),
    ("always_planned_dx_ccs", "rehab", None),
    ("maybe_planned_px_code", "MAYBE", None),
    ("acute_dx_ccs", "heart", None),
    ("excluded_dx_ccs", "rehab", None),
]
DIAGNOSES = [
    ("PLAIN", "plain", "GEN001", None),
    ("HEART", "heart", "CIR001", "CIR002"),
    ("HEART2", "heart", "CIR002", None),
    ("NERVE", "nerve", "NVS001", None),
    ("REHAB", "rehab", "XXX000", None),
]
TABLES = {
    "medical_claim": [
        *VALID_STAYS,
        *VISITS,
        *(line for lines in INVALID_STAYS_BY_FLAG.values() for line in lines),
    ],
    "provider": [
        {"npi": npi, "provider_name": f"name {npi}"} for npi in ("H1", "D1", "idle")
    ],
    "terminology": codes(
        ms_drg="470",
        apr_drg="301",
        discharge_disposition="01 02 07 20",
        icd_10_cm="PLAIN HEART NERVE REHAB RARE",
        icd_10_pcs="MAYBE GRAFT",
        present_on_admission="Y",
    ),
    "value_set": [
        dict(zip(("set_name", "code", "mapped_code"), row)) for row in VALUE_SETS
    ],
    "dx_category_map": [
        {
            "icd_10_cm_code": code,
            "ccs_category": ccs_category,
            "ccsr_category_1": ccsr_1,
            "ccsr_category_2": ccsr_2,
            "default_ccsr_category_ip": ccsr_2 or ccsr_1,
        }
        for code, ccs_category, ccsr_1, ccsr_2 in DIAGNOSES
    ],
    "px_category_map": [
        {"icd_10_pcs": "GRAFT", "prccsr": "CAR003", "ccs_category": "graft"},
        {"icd_10_pcs": "IDLE", "prccsr": "EYE001"},
    ],
}


@pytest.fixture(scope="module")
def expect(spark, tmp_path_factory):
    jobs = """
        encounter_quality_flags encounter_specialty_cohort planned_encounters encounters_augmented
        index_admission_exclusions encounter_procedure_groups readmissions_mart crude_readmissions
        readmission_chains transfer_episodes encounter_overlap_pairs facility_readmission_rates
        risk_standardized_readmission_rates acute_inpatient_claims acute_claim_flags
        acute_claim_quality_summary inpatient_encounters professional_claim_attach
        claim_encounter_entries encounter_claim_crosswalk inpatient_stay_cost
        encounter_grouper_with_professional core_medical_claim core_condition core_procedure
        core_encounter core_provider core_model_mart ccsr_mart ccsr_principal_category
        ccsr_procedure_long ccsr_condition_wide ccsr_procedure_wide stream_readmission_alerts
    """
    return run_scenario(spark, tmp_path_factory.mktemp("stays"), TABLES, jobs)


def ids(lines):
    return {(line["claim_id"],) for line in lines}


@pytest.mark.parametrize("flag", INVALID_STAYS_BY_FLAG)
def test_quality_flag_is_set_only_on_affected_stays(expect, flag):
    """Discharge disposition comes from the last day, so a stay with no end date lacks it too."""
    implied_ids = (
        {("no end",)} if flag == "missing_discharge_disposition_code_flag" else set()
    )
    expect(
        "encounter_quality_flags",
        "encounter_id",
        ids(INVALID_STAYS_BY_FLAG[flag]) | implied_ids,
        **{flag: 1},
    )


def test_only_valid_stays_qualify(expect):
    expect(
        "encounter_quality_flags",
        "encounter_id",
        ids(VALID_STAYS),
        disqualified_encounter_flag=0,
    )
    expect("readmissions_mart", "encounter_id", ids(VALID_STAYS))


def test_readmission_window_includes_day_30_and_excludes_day_31(expect):
    columns = "encounter_id had_readmission_flag days_to_readmit readmit_30_flag"
    for job in ("readmissions_mart", "crude_readmissions"):
        readmissions = [("A1", 1, 30, 1), ("A2", 1, 31, 0), ("A3", 0, None, 0)]
        expect(job, columns, readmissions, patient_id="A")


def test_acute_diagnosis_overrides_only_potentially_planned_procedures(expect):
    expect("planned_encounters", "encounter_id", zip(["B3", "C1", "D1"]))
    readmissions = [("A1", "A2"), ("B1", "B2"), ("B3", "B4")]
    columns = "encounter_id readmission_encounter_id"
    expect("readmissions_mart", columns, readmissions, unplanned_readmit_30_flag=1)


@pytest.mark.parametrize(
    "cohort, encounters",
    [
        ("Surgery/Gynecology", ["C1"]),
        ("Cardiorespiratory", ["A1", "B4"]),
        ("Cardiovascular", []),
        ("Neurology", ["A2"]),
    ],
)
def test_cohorts_are_assigned_by_priority(expect, cohort, encounters):
    expect(
        "encounter_specialty_cohort",
        "encounter_id",
        zip(encounters),
        specialty_cohort=cohort,
    )


@pytest.mark.parametrize(
    "reason, encounters",
    [
        ("short_follow_up_flag", ["G1", "last", "no end"]),
        ("irregular_discharge_flag", ["A3", "B1", "last"]),
        ("excluded_diagnosis_flag", ["D1"]),
    ],
)
def test_index_admission_exclusion_reasons(expect, reason, encounters):
    expect("index_admission_exclusions", "encounter_id", zip(encounters), **{reason: 1})


def test_augmented_stays(expect):
    non_index_stays = [
        ("A3", 3, 1),
        ("B1", 2, 0),
        ("D1", 1, 0),
        ("G1", 1, 0),
        ("last", 1, 0),
    ]
    columns = "encounter_id length_of_stay died_flag"
    expect(
        "encounters_augmented",
        columns,
        [*non_index_stays, ("no end", None, 0)],
        index_admission_flag=0,
    )


def test_readmission_chains_and_transfer_episodes(expect):
    chains = [("A1", "A2", 2, day(36), 6, 200), ("B1", "B4", 4, day(21), 6, 400)]
    columns = (
        "first_encounter_id last_encounter_id stays chain_end inpatient_days total_paid"
    )
    expect("readmission_chains", columns, chains)
    episodes = [("B1", "B1"), ("B2", "B1"), ("here", "here"), ("there", "here")]
    expect(
        "transfer_episodes", "encounter_id episode_id", episodes, episode_encounters=2
    )
    expect(
        "encounter_overlap_pairs", "encounter_id_a encounter_id_b", [("here", "there")]
    )


def test_facility_readmission_rates_are_adjusted_for_cohort_mix(expect):
    """One of the three medical index admissions B2, B3 and E1 is followed by a readmission."""
    rates = [("name H1", 6, 2, 1 + 2 / 3, 1.2), (None, 1, 0, 1 / 3, 0.0)]
    columns = "provider_name index_admissions readmissions expected_readmissions"
    expect("facility_readmission_rates", f"{columns} observed_to_expected", rates)
    standardized = [
        ("H1", 2 / 6, 2 / 7, "no different", True),
        ("H2", 0.0, 2 / 7, "no different", True),
    ]
    columns = "facility_npi observed_rate overall_rate performance spread_is_floor"
    expect("risk_standardized_readmission_rates", columns, standardized)


def test_acute_claims_and_data_quality_flags(expect):
    flagged_ids = ["no start", "no end", "reversed", "no exit", "two codes"]
    expect("acute_claim_flags", "claim_id", zip(flagged_ids), dq_problem=1)
    expect(
        "acute_claim_flags", "claim_id", zip([*flagged_ids[:3], "dental"]), dq_insight=1
    )
    expect("acute_claim_flags", "claim_id", [("two codes",)], facility_npi_not_unique=1)
    header = [("H2", day(2))]
    expect(
        "acute_inpatient_claims", "facility_npi end_date", header, claim_id="two codes"
    )
    total_label = "01 Total acute inpatient institutional claims"
    expect("acute_claim_quality_summary", "total_count", [(26,)], field=total_label)
    columns = "claim_count encounter_end_date encounter_discharge_disposition_code"
    expect("inpatient_encounters", columns, [(1, day(2), "02")], encounter_id="B1")


def test_professional_claims_attach_only_when_exactly_one_stay_matches(expect):
    assignments = [
        ("round", "A1", 0, 1),
        ("orphan", None, 1, 0),
        ("either", None, 0, 2),
    ]
    columns = "claim_id encounter_id orphan_claim_flag encounter_count"
    expect("professional_claim_attach", columns, assignments)
    expect("claim_encounter_entries", columns, assignments[1:], encounter_id=None)
    lines = [assignments[0], *assignments]
    expect(
        "encounter_grouper_with_professional", columns, lines, claim_type="professional"
    )
    roles = [("A1", "facility"), ("round", "professional")]
    expect("encounter_claim_crosswalk", "claim_id claim_role", roles, encounter_id="A1")
    columns = "facility_paid professional_paid total_paid"
    expect("inpatient_stay_cost", columns, [(100, 7, 107)], professional_claims=1)


def test_core_tables(expect):
    lines = [(1, "Acute Inpatient", None), (None, None, None)]
    columns = "claim_line_number service_category_2 encounter_id"
    expect("core_medical_claim", columns, lines, claim_id="round")
    conditions = [
        (day(34), 1, "about NERVE", None),
        (day(34), 3, "about PLAIN", "about Y"),
    ]
    columns = "condition_date diagnosis_rank description present_on_admit_description"
    expect("core_condition", columns, conditions, encounter_id="A2")
    procedures = [("B3", day(10)), ("B4", None)]
    expect(
        "core_procedure",
        "encounter_id procedure_date",
        procedures,
        description="about MAYBE",
    )
    columns = "paid_amount facility_npi ms_drg_description"
    expect(
        "core_encounter", columns, [(200, "H2", "about 470")], encounter_id="two codes"
    )
    roles = [("H1", "facility"), ("H1", "billing"), ("D1", "rendering")]
    expect("core_provider", "npi npi_role", roles)
    columns = "row_count patient_count paid_amount"
    expect("core_model_mart", columns, [(26, 20, 2800)], table_name="encounter")
