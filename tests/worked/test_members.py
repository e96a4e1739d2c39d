"""Scenario tests for two members' visits, costs, conditions and risk adjustment."""

from decimal import Decimal

import pytest

from tests.worked.story import codes, day, run_scenario, visit

MODEL = {"model_version": "CMS-HCC-V24"}


def make_diagnosed_visit(
    claim_id, patient_id, service_day, paid, npi, *diagnoses, paid_on=None
):
    dx_columns = {
        f"diagnosis_code_{position}": code for position, code in enumerate(diagnoses, 1)
    }
    details = {
        "rendering_npi": npi,
        "hcpcs_code": "99213",
        "diagnosis_code_type": "icd-10-cm",
    }
    return visit(
        claim_id,
        patient_id,
        service_day,
        paid,
        paid_date=day(paid_on),
        **details,
        **dx_columns,
    )


def make_eligibility_row(patient_id, start_day, end_day, member_id):
    return {
        "patient_id": patient_id,
        "member_id": member_id,
        "payer": "plan",
        "enrollment_start_date": day(start_day),
        "enrollment_end_date": day(end_day),
        "gender": "female",
        "birth_date": day(-71 * 365),
        "medicare_status_code": "10",
    }


def make_factor_row(factor_type, coefficient, **overrides):
    return {
        "factor_type": factor_type,
        "coefficient": Decimal(coefficient),
        **MODEL,
        **overrides,
    }


HCC_BY_DIAGNOSIS = {
    "SEVERE": "17",
    "MILD": "19",
    "HEART": "85",
    "HEART2": "85",
    "LUNG": "111",
}
TABLES = {
    "medical_claim": [
        make_diagnosed_visit(
            "p0", "P", -320, 5, "early", "SEVERE", "MILD", "HEART", "HEART2", "LUNG"
        ),
        make_diagnosed_visit("p1", "P", -310, 5, "early"),
        make_diagnosed_visit("p2", "P", 10, 30, "late", "MILD", "HEART", paid_on=20),
        make_diagnosed_visit("q0", "Q", -200, 5, "late", "MILD"),
        make_diagnosed_visit("q1", "Q", 10, 10, "early", "SEVERE", paid_on=70),
        make_diagnosed_visit("q2", "Q", 370, 80, None),
        make_diagnosed_visit("gone", "left", -100, 5, None, "LUNG"),
    ],
    "eligibility": [
        make_eligibility_row("P", 0, 58, "m1"),
        make_eligibility_row("Q", 0, 30, "m2"),
        make_eligibility_row("Q", 365, 395, "m3"),
        {"patient_id": "O", "member_id": "m2"},
        {"patient_id": "R", "member_id": "m3"},
    ],
    "terminology": codes(ms_drg="470"),
    "condition_hierarchy": [
        {
            "condition_family": "all",
            "condition_name": name,
            "condition_column_name": name.lower(),
            "icd_10_cm_code": code,
        }
        for code, name in (("SEVERE", "Sugar"), ("MILD", "Sugar"), ("LUNG", "Lung"))
    ],
    "value_set": [
        {"set_name": "hcc_hierarchy", "code": "17", "mapped_code": "19", **MODEL},
        {"set_name": "risk_hcpcs", "code": "99213", "payment_year": 2022},
        {"set_name": "risk_hcpcs", "code": "99213", "payment_year": 2023},
        *(
            {"set_name": "diagnosis_hcc", "code": code, "mapped_code": category}
            | {"payment_year": year, "payment_flag": "Yes", **MODEL}
            for code, category in HCC_BY_DIAGNOSIS.items()
            for year in (2022, 2023)
        ),
    ],
    "hcc_factor": [
        make_factor_row("normalization", "1.25", payment_year=2023),
        make_factor_row("coding_adjustment", "0.5", payment_year=2023),
        make_factor_row(
            "demographic",
            "0.5",
            enrollment_status="New",
            gender="Female",
            age_group="70-74",
        )
        | {"medicaid_status": "No", "orec": "Aged"},
    ],
}


@pytest.fixture(scope="module")
def expect(spark, tmp_path_factory):
    jobs = """
        provider_attribution hcc_recapture_gaps hcc_after_strict_hierarchy hcc_eligible_conditions
        hcc_diagnosis_mapping hcc_demographic_factors risk_adjusted_pmpm payment_lag_triangle
        high_cost_patients utilization_per_thousand condition_prevalence_cost comorbidity_pairs
        condition_families_mart condition_families_wide continuous_enrollment
        patient_identity_clusters provider_referral_rank stream_condition_registry
        stream_monthly_paid build_closing_audit build_finance_marts
    """
    return run_scenario(spark, tmp_path_factory.mktemp("members"), TABLES, jobs)


def test_attribution_uses_twelve_month_lookback_and_breaks_ties_by_latest_visit(expect):
    attributions = [
        ("P", "202201", "early", 2, 3, day(-310)),
        ("P", "202202", "late", 1, 1, day(10)),
        ("Q", "202201", "early", 1, 2, day(10)),
        ("Q", "202301", None, 0, 0, None),
    ]
    columns = "patient_id year_month npi provider_visits all_visits last_visit_date"
    expect("provider_attribution", columns, attributions)


def test_prior_year_hccs_get_recapture_status(expect):
    gaps = [
        ("P", "17", "milder", "SEVERE"),
        ("P", "85", "recaptured", "HEART,HEART2"),
        ("P", "111", "open", "LUNG"),
        ("Q", "19", "superseded", "MILD"),
    ]
    expect("hcc_recapture_gaps", "patient_id hcc_code status prior_diagnoses", gaps)


def test_risk_adjustment_uses_only_collection_year(expect):
    mappings = [("MILD", "P", "19"), ("HEART", "P", "85"), ("SEVERE", "Q", "17")]
    expect("hcc_diagnosis_mapping", "condition_code patient_id hcc_code", mappings)
    expect(
        "hcc_eligible_conditions",
        "condition_code patient_id",
        [row[:2] for row in mappings],
    )
    expect(
        "hcc_after_strict_hierarchy",
        "patient_id hcc_code",
        [row[1:] for row in mappings],
    )
    expect(
        "hcc_demographic_factors", "patient_id", zip("PQ"), coefficient=Decimal("0.5")
    )
    columns = "year_month paid_pmpm average_risk adjusted_pmpm"
    expect("risk_adjusted_pmpm", columns, [("202301", 80.0, 0.2, 400.0)])


def test_cost_and_utilization(expect):
    lags = [(0, 30, 0.75), (2, 40, 1.0)]
    expect("payment_lag_triangle", "lag_months cumulative_paid completion", lags)
    high_cost_patients = [(2021, "P", 0.5), (2022, "P", 0.75), (2023, "Q", 1.0)]
    expect(
        "high_cost_patients",
        "calendar_year patient_id cumulative_share",
        high_cost_patients,
    )
    utilization = [("202201", 2, 2, 12000.0), ("202301", 1, 1, 12000.0)]
    expect(
        "utilization_per_thousand",
        "year_month claims members annual_claims_per_thousand",
        utilization,
    )
    monthly_totals = [("202102", 10), ("202201", 40)]
    expect("stream_monthly_paid", "year_month total_paid", monthly_totals, line_count=2)


def test_condition_prevalence_comorbidities_and_families(expect):
    costs = [("Sugar", 1.0, 3, 40 / 3), ("Lung", 0.5, 2, 15.0)]
    columns = "condition_name prevalence covered_months paid_pmpm"
    expect("condition_prevalence_cost", columns, costs, calendar_year=2022)
    columns = "condition_a condition_b patients_both lift"
    expect("comorbidity_pairs", columns, [("Lung", "Sugar", 1, 0.75)])
    dates = [("P", day(-320), day(10)), ("Q", day(-200), day(10))]
    columns = "patient_id first_diagnosis_date last_diagnosis_date"
    for job in ("condition_families_mart", "stream_condition_registry"):
        expect(job, columns, dates, condition_name="Sugar")
    condition_flags = [("O", ""), ("P", "lung,sugar"), ("Q", "sugar"), ("R", "")]
    expect("condition_families_wide", "patient_id flagged", condition_flags)
