"""Scenario tests for care settings, duplicate and reversed claim lines, and pharmacy refills."""

from decimal import Decimal

from claimloom import TableStore
from claimloom.marts.care.jobs import care_setting_encounters
from claimloom.marts.final_action.jobs import final_action_claims
from claimloom.sources.schemas import MEDICAL_CLAIM
from tests.support import add_input_files, collect_sorted_rows
from tests.worked.story import codes, day, stay, run_scenario, visit


def test_institutional_service_category_rules(spark, tmp_path):
    clinic = "Outpatient Hospital or Clinic"
    categories_by_claim = {
        "721 0001": ["Dialysis"],
        "321 0001": ["Home Health"],
        "821 0001": ["Hospice"],
        "141 0001": ["Lab"],
        "521 0001": ["Outpatient Psychiatric"],
        "221 0120": ["Skilled Nursing"],
        "711 0001": [clinic],
        "131 0981, 131 0001": ["Emergency Department"],
        "731 0456, 731 0450": ["Emergency Department", "Urgent Care"],
        "131 0001, 999 0450": [clinic],
        "121 0001, 999 1002": ["Acute Inpatient"],
        "111 0125": [],
    }
    lines = [
        stay(claim, "P", 1, 2, bill_type_code=line[:3], revenue_center_code=line[4:])
        for claim in categories_by_claim
        for line in claim.split(", ")
    ]
    tables = {"medical_claim": lines, "terminology": codes(ms_drg="470")}
    jobs = (
        "institutional_service_rules service_category_mart service_category_conflicts"
    )
    expect = run_scenario(spark, tmp_path, tables, jobs)
    pairs = [
        (claim, category)
        for claim, categories in categories_by_claim.items()
        for category in categories
    ]
    expect("institutional_service_rules", "claim_id service_category_2", pairs)
    expect(
        "service_category_mart",
        "claim_id service_category_2",
        [*pairs, ("111 0125", "Other")],
    )
    conflicts = [("731 0456, 731 0450", None)]
    expect("service_category_conflicts", "claim_id claim_line_number", conflicts)


def test_overlapping_claims_merge_into_one_encounter_but_adjacent_claims_do_not(
    spark, tmp_path
):
    lines = [
        visit("b", "P", 1, claim_end_date=day(3)),
        visit("a", "P", 3, claim_end_date=day(9)),
        visit("a", "P", 3, -4, claim_end_date=None),
        visit("c", "P", None, None, claim_end_date=day(9)),
        visit("next day", "P", 10, None),
        visit("elsewhere", "P", 2, place_of_service_code="23"),
        visit("acute", "P", 2, place_of_service_code="21"),
        visit("reversed", "P", 10, claim_end_date=day(9)),
        visit("nobody", None, 2),
    ]
    input_dir = add_input_files(tmp_path, {"medical_claim": lines, "terminology": []})
    assert collect_sorted_rows(
        care_setting_encounters(spark, input_dir, f"{tmp_path}/out")
    ) == [
        ("P", "Emergency Department", day(2), day(2), "elsewhere", 1, 1, 10),
        ("P", "Office Visit", day(1), day(9), "a", 3, 4, 16),
        ("P", "Office Visit", day(10), day(10), "next day", 1, 1, None),
    ]
    claims_df = TableStore(spark, f"{tmp_path}/out").read("care_setting_claims")
    assert collect_sorted_rows(claims_df, "claim_id", "encounter_start_date")[:3] == [
        (c, day(1)) for c in "abc"
    ]


def test_final_action_deduplicates_lines_and_nets_reversals(spark, tmp_path):
    def make_paid_line(claim_id, amount, paid_on, **overrides):
        return visit(claim_id, "P", 1, amount, paid_date=day(paid_on), **overrides)

    lines = [
        *[make_paid_line("resent", 10, 5)] * 3,
        make_paid_line("reversed", 10, 5),
        make_paid_line("reversed", -10, 6),
        make_paid_line("adjusted", 10, 5, hcpcs_code="first"),
        make_paid_line("adjusted", 7, 6, hcpcs_code="corrected"),
        make_paid_line("adjusted", -10, 7, hcpcs_code="first"),
        make_paid_line("stray", 0, 5, allowed_amount=Decimal(-1)),
        make_paid_line("free", 0, None),
        make_paid_line(None, 10, 5),
    ]
    input_dir = add_input_files(
        tmp_path, {"medical_claim": lines, "pharmacy_claim": []}
    )
    actions = final_action_claims(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        actions, "claim_id", "lines_received", "transactions", "net_paid", "status"
    ) == [
        ("adjusted", 3, 3, 7, "adjusted"),
        ("free", 1, 1, 0, "original"),
        ("resent", 3, 1, 10, "original"),
        ("reversed", 2, 2, 0, "reversed"),
        ("stray", 1, 1, 0, "unmatched_reversal"),
    ]
    store = TableStore(spark, f"{tmp_path}/out")
    assert store.read("medical_claim").schema == MEDICAL_CLAIM
    assert collect_sorted_rows(
        store.read("medical_claim"), "claim_id", "paid_amount", "hcpcs_code"
    ) == [
        ("adjusted", 7, "corrected"),
        ("free", 0, None),
        ("resent", 10, None),
        ("stray", 0, None),
    ]
    assert store.read("quarantined_medical_claim").count() == 1


def test_early_refills_carry_forward_across_year_boundary(spark, tmp_path):
    fills = [
        ("1.1", -20, 30, 1),
        ("11", -10, 30, 1),
        ("11", 5, 10, 1),
        ("11", 5, 20, 1),
        ("11", 100, 90, 1),
        ("11", 100, 90, -1),
        ("11", 200, 0, 1),
        ("11", 360, 30, None),
        ("22", 0, 30, 1),
    ]
    lines = [
        {"patient_id": "P", "ndc_code": ndc_code, "dispensing_date": day(fill_day)}
        | {"days_supply": days_supply, "quantity": quantity}
        for ndc_code, fill_day, days_supply, quantity in fills
    ]
    expect = run_scenario(
        spark, tmp_path, {"pharmacy_claim": lines}, "medication_adherence"
    )
    columns = (
        "drug_code calendar_year fills period_days covered_days proportion_covered"
    )
    yearly_adherence = [
        ("11", 2021, 2, 20, 20, 1.0),
        ("11", 2022, 2, 360, 35 + 20 + 5, 60 / 360),
    ]
    expect("medication_adherence", columns, yearly_adherence)
