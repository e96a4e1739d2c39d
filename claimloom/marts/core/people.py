"""Core patient and provider tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import prevent_broadcast

DEMOGRAPHIC_COLUMNS = (
    "gender",
    "race",
    "birth_date",
    "death_date",
    "death_flag",
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zip_code",
    "phone",
    "data_source",
)

# Sentinel end date for open-ended coverage spans.
OPEN_END_DATE = "2050-01-01"

PROVIDER_ROLES = ("facility", "rendering", "billing")


def patients(eligibility: DataFrame) -> DataFrame:
    """Return demographics from each patient's latest coverage span, breaking ties by value."""
    ranking_struct = (
        f"struct(coalesce(enrollment_end_date, DATE'{OPEN_END_DATE}'), enrollment_start_date,"
        f" {', '.join(DEMOGRAPHIC_COLUMNS)})"
    )
    latest_spans = eligibility.groupBy("patient_id").agg(
        F.expr(f"max({ranking_struct}) AS span")
    )
    return latest_spans.selectExpr(
        "patient_id", *(f"span.{name}" for name in DEMOGRAPHIC_COLUMNS)
    )


def build_providers(provider_directory: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the directory rows of providers referenced by claims, once per role."""
    role_npi_pairs = ", ".join(f"'{role}', {role}_npi" for role in PROVIDER_ROLES)
    claim_npis = lines.selectExpr(
        f"stack({len(PROVIDER_ROLES)}, {role_npi_pairs}) AS (npi_role, npi)"
    )
    return provider_directory.join(prevent_broadcast(claim_npis.distinct()), "npi")
