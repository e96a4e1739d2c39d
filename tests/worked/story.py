"""Helpers for scenario tests. All patients, providers and clinical codes are synthetic."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from claimloom.plans.directory import discover_entry_points
from claimloom.sources.schemas import INPUT_SCHEMAS
from tests.support import add_input_files, assert_same_rows

Expect = Callable[..., None]


def day(offset: int | None) -> date | None:
    """Return the date `offset` days from 1 January 2022, or None if `offset` is None."""
    return None if offset is None else date(2022, 1, 1) + timedelta(offset)


def codes(**codes_by_system: str) -> list[dict]:
    return [
        {"code_system": code_system, "code": code, "description": f"about {code}"}
        for code_system, code_list in codes_by_system.items()
        for code in code_list.split()
    ]


def visit(
    claim_id: str | None,
    patient_id: str | None,
    service_day: int | None,
    paid=10,
    **overrides,
) -> dict:
    """Build a professional claim line for an office visit."""
    return {
        "claim_id": claim_id,
        "claim_line_number": 1,
        "claim_type": "professional",
        "patient_id": patient_id,
        "place_of_service_code": "11",
        "claim_start_date": day(service_day),
        "claim_end_date": day(service_day),
        "paid_amount": None if paid is None else Decimal(paid),
    } | overrides


def stay(
    claim_id: str,
    patient_id: str,
    admit_day: int | None,
    discharge_day: int | None,
    **overrides,
) -> dict:
    """Build an institutional claim line for an acute inpatient stay, with valid defaults."""
    return (
        visit(claim_id, patient_id, admit_day, 100)
        | {
            "claim_type": "institutional",
            "place_of_service_code": None,
            "claim_end_date": day(discharge_day),
            "admission_date": day(admit_day),
            "discharge_date": day(discharge_day),
            "admit_source_code": "1",
            "admit_type_code": "1",
            "discharge_disposition_code": "01",
            "bill_type_code": "111",
            "revenue_center_code": "0120",
            "ms_drg_code": "470",
            "facility_npi": "H1",
            "diagnosis_code_type": "icd-10-cm",
            "diagnosis_code_1": "PLAIN",
            "procedure_code_type": "icd-10-pcs",
        }
        | overrides
    )


def run_scenario(
    spark: SparkSession, folder: Path, tables: Mapping[str, list], jobs: str
) -> Expect:
    """Run the named jobs concurrently on the tables and return an output assertion helper."""
    input_dir = add_input_files(folder, dict.fromkeys(INPUT_SCHEMAS, ()) | dict(tables))

    def collect_job_rows(name: str) -> list:
        return discover_entry_points()[name](spark, input_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(collect_job_rows, name) for name in jobs.split()}

    def expect(
        job: str, columns: str, expected: Iterable[tuple], **filters: object
    ) -> None:
        rows = (
            row
            for row in futures[job].result()
            if all(row[k] == v for k, v in filters.items())
        )
        assert_same_rows(
            ([row[name] for name in columns.split()] for row in rows), expected
        )

    return expect
