"""Column expressions for medical claim lines: dates, bill class and numbered code columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.sources.schemas import CODE_SLOTS, numbered_columns

# The first two digits of a bill type code identify the facility type and the type of care.
BILL_CLASS = "left(bill_type_code, 2)"

# All three keys are required to link a line to a patient's claim.
HAS_REQUIRED_KEYS = (
    "claim_id IS NOT NULL AND claim_line_number IS NOT NULL AND patient_id IS NOT NULL"
)

AMOUNT_COLUMNS = ("paid_amount", "allowed_amount", "charge_amount", "total_cost_amount")


def service_date() -> Column:
    """Return the date used to report a claim line's spend."""
    return F.expr("coalesce(claim_start_date, claim_end_date)")


def diagnosis_date() -> Column:
    """Return a claim line's diagnosis date: the start of care, falling back to the end of care."""
    return F.expr(
        "coalesce(admission_date, claim_start_date, claim_line_start_date,"
        " discharge_date, claim_end_date, claim_line_end_date)"
    )


def numbered_columns_array(prefix: str, count: int = CODE_SLOTS) -> Column:
    """Combine the numbered columns for `prefix` (e.g. diagnosis_code) into an array, with nulls."""
    return F.expr(f"array({', '.join(numbered_columns(prefix, count))})")
