from datetime import date

import pytest

from claimloom import Settings
from claimloom.marts.risk import diagnoses, members
from claimloom.operators.lookups import create_literal_table
from tests.support import make_input_df, collect_sorted_rows

MODEL = {"model_version": "CMS-HCC-V24"}


@pytest.mark.parametrize("strict, expected", [(False, ["10", "8"]), (True, ["8"])])
def test_superseded_hcc_is_retained_unless_hierarchy_is_strict(spark, strict, expected):
    hierarchy = [
        MODEL | {"set_name": "hcc_hierarchy", "code": higher, "mapped_code": lower}
        for higher, lower in (("8", "10"), ("8", "12"), ("10", "12"))
    ]
    hccs_df = create_literal_table(
        spark, "patient_id string, hcc_code string", zip("PPP", ["8", "10", "12"])
    )
    result_df = diagnoses.get_patient_hccs(
        hccs_df,
        make_input_df(spark, "value_set", hierarchy),
        Settings(strict_hierarchy=strict),
    )
    assert sorted(result_df.first().hcc_codes) == expected


def test_member_can_be_new_and_continuing_with_different_age_groups(spark):
    spans = [
        {
            "patient_id": "P",
            "birth_date": date(1956, 6, 1),
            "enrollment_start_date": date(2022, 1, 31),
            "enrollment_end_date": end,
        }
        for end in (date(2022, 11, 30), date(2022, 12, 1))
    ]
    result_df = members.members(make_input_df(spark, "eligibility", spans), Settings())
    assert collect_sorted_rows(result_df, "enrollment_status", "age_group") == [
        ("Continuing", "65-69"),
        ("New", "66"),
    ]
