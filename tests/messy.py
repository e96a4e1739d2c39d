"""A small synthetic dataset that exercises edge cases in all input tables.

Columns have low cardinality so that ties, collisions and rare rule combinations are common.
Nullable columns are frequently null.
"""

import itertools
import random

PATIENTS = [f"P{number}" for number in range(150)] + [
    "p1",
    "P1 ",
    "",
    "Pé",
    "P\U0001f600",
    "P\uffee",
]
NPIS = ["N1", "N2", "N3", "N4", "n1", "N10"]
DIAGNOSES = [f"D{number}" for number in range(24)] + ["R75", "R7.5", "D.1", "d1", ""]
PROCEDURES = [f"X{number}" for number in range(10)] + ["X.1"]
DRUGS = ["001", "002", "003", "0.01", "0.03", "3"]
GROUPS = [str(number) for number in range(8)]
HCCS = [
    str(number)
    for number in (8, 9, 10, 12, 18, 19, 21, 22, 23, 70, 85, 98, 99, 100, 103, 111)
]
CATEGORIES = [
    "CIR001",
    "CIR002",
    "RSP001",
    "XXX000",
    "XXX111",
    "cir003",
    "it's.odd",
    "AB",
]

# Maps each claim line column to (valid codes, invalid codes).
CODES = {
    "claim_type": (
        ["institutional"] * 6 + ["professional"] * 5 + ["dental"],
        ["Professional"],
    ),
    "bill_type_code": (
        ["111"] * 6 + ["121", "131", "711", "721", "211", "141", "321"],
        ["41", "1"],
    ),
    "revenue_center_code": (
        ["0120", "0100", "1002", "0450", "0456", "0115"],
        ["120", "0161", "012A"],
    ),
    "place_of_service_code": (
        ["21", "21", "11", "12", "24", "31", "41", "02", "57"],
        ["2", "99"],
    ),
    "hcpcs_code": (
        ["99213", "E0100", "E8002", "A0425", "A0436"],
        ["E80021", "E5", "a0430"],
    ),
    "ms_drg_code": (["470", "291", "871"], ["9X9", "R75"]),
    "apr_drg_code": (["140"], ["999", "470"]),
    "discharge_disposition_code": (
        ["01", "01", "30", "30", "02", "02", "07", "20", "06"],
        ["3"],
    ),
    "admit_source_code": (["1", "2"], ["Z"]),
    "admit_type_code": (["1", "3"], ["z"]),
}
MEMBER_CODES = {
    "gender": (["female", "male"], ["Male"]),
    "race": (["a", "b"], ["B"]),
    "payer_type": (["medicare"], ["other"]),
    "dual_status_code": (["00", "01", "02", "08"], ["2"]),
    "medicare_status_code": (["10", "11", "20", "21", "31"], ["40"]),
}


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())
