"""Hospital claim lines are pre-aggregated before any shuffle or write."""

from datetime import date
from decimal import Decimal

from claimloom.marts.encounters import hospital
from claimloom.operators.lookups import create_literal_table
from tests.support import make_input_df, collect_sorted_rows


def test_aggregates_only_lines_with_matching_attributes(spark):
    # The claims are synthetic.
    start, later = date(2022, 1, 1), date(2022, 1, 9)
    base_line = {"claim_id": "stay", "bill_type_code": "111", "claim_start_date": start}
    base_line |= {"diagnosis_code_1": "A", "paid_amount": Decimal(2)}
    lines = [
        base_line
        | {"claim_line_number": day, "claim_line_start_date": start.replace(day=day)}
        for day in range(1, 21)
    ]
    lines += [
        base_line | {"claim_line_number": 21, "bill_type_code": None},
        base_line | {"claim_line_number": 22, "diagnosis_code_1": "B"},
        base_line
        | {
            "claim_line_number": 23,
            "claim_start_date": None,
            "claim_line_start_date": later,
        },
        base_line,
        base_line | {"claim_id": "other", "claim_line_number": 1},
    ]
    claims_schema = "claim_id string, acute boolean, in_hospital boolean, mixed boolean"
    claims_df = create_literal_table(
        spark, claims_schema, [("stay", True, False, True)]
    )
    result_df = hospital.build_hospital_lines(
        make_input_df(spark, "medical_claim", lines), claims_df
    )
    columns = (
        "claim_line_number",
        "diagnosis_code_1",
        "claim_line_start_date",
        "paid_amount",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        (None, "A", None, 2),
        (1, "A", None, 42),
        (22, "B", None, 2),
        (23, "A", later, 2),
    ]
