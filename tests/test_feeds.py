"""Feed parsing tests, using synthetic malformed lines to exercise each rejection reason."""

import gzip
from datetime import date
from decimal import Decimal

import pytest
from claimloom.feeds import records
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.staging import stage
from tests.support import collect_sorted_rows

HEADER = '\ufeffCLAIM_ID,"claim_line_number",paid_date,paid_amount,note,claim_id'
EXPECTED_REJECT_REASONS = {
    'R1,+01,0001-01-01,-0.123456,"a ""b"", c",other': None,
    'R2,1,"","",' + '"' + '""x' * 50_000 + '",': None,
    'R3,1,,,a"b,': "stray quote",
    'R4,1,,,"a" ,': "stray quote",
    "R5,1,,,": "wrong number of fields",
    '"",1,,,,R6': "missing claim_id",
    "R7,1.0,,,,": "invalid claim_line_number",
    "R8,2147483648,,,,": "invalid claim_line_number",
    "R9,1\n,,,,": "invalid claim_line_number",
    "R10,1,2023-02-29,,,": "invalid paid_date",
    "R11,1,0000-01-01,,,": "invalid paid_date",
    "R12,1,,0.1234567,,": "invalid paid_amount",
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [
        ("a.csv", number, text)
        for number, text in enumerate([HEADER, *EXPECTED_REJECT_REASONS, ""], 1)
    ]
    lines.append(("headless.csv", 2, "R1,1,,,,"))
    lines_df = create_literal_table(
        spark, "file_name string, line_number bigint, line_text string", lines
    )
    return stage(records.parse_pharmacy_claims(lines_df))


def test_rejected_records_include_raw_text_and_reason(parsed):
    expected = {
        text: reason for text, reason in EXPECTED_REJECT_REASONS.items() if reason
    }
    actual = dict(
        collect_sorted_rows(records.get_rejected_records(parsed), "line_text", "reason")
    )
    assert actual == expected | {"R1,1,,,,": "missing header"}


def test_accepted_records_are_cast_from_first_matching_header_column(parsed):
    columns = ("claim_id", "claim_line_number", "paid_date", "paid_amount", "ndc_code")
    assert collect_sorted_rows(records.accepted(parsed), *columns) == [
        ("R1", 1, date(1, 1, 1), Decimal("-0.123456"), None),
        ("R2", 1, None, None, None),
    ]
