"""Match professional claims to inpatient encounters, then enrich all claim lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import HAS_REQUIRED_KEYS
from claimloom.functions.sql import quoted
from claimloom.marts.encounters.merge import ENCOUNTER_TYPE, ENCOUNTER_RANGES
from claimloom.marts.service_categories.rules import LINE_KEY
from claimloom.operators.intervals import with_containing_interval
from claimloom.operators.joins import Sample, join_by_group, join_spread, union_all

PATIENT_CLAIM_KEY = ["claim_id", "patient_id"]

ENCOUNTER_LOOKUP_COLUMNS = (
    "encounter_type",
    "encounter_id",
    "encounter_start_date",
    "encounter_end_date",
    "encounter_admit_source_code",
    "encounter_admit_type_code",
    "encounter_discharge_disposition_code",
    "orphan_claim_flag",
    "encounter_count",
)


def attach_professional_claims(lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match each in-hospital claim to the encounter that contains its date range.

    A claim with no match is an orphan. One with several is ambiguous and gets no encounter_id.
    `lines` is the output of `build_hospital_lines`.
    """
    start_columns = "claim_start_date, claim_line_start_date"
    end_columns = "claim_end_date, claim_line_end_date"
    claims = (
        lines.filter("in_hospital")
        .groupBy(*PATIENT_CLAIM_KEY)
        .agg(
            F.expr(f"min(coalesce({start_columns}, {end_columns})) AS start_date"),
            F.expr(f"max(coalesce({end_columns}, {start_columns})) AS end_date"),
        )
    )
    claims_with_encounter = with_containing_interval(
        claims,
        "start_date",
        "end_date",
        encounters,
        ENCOUNTER_RANGES,
        "encounter_count",
    )
    return claims_with_encounter.selectExpr(
        *claims.columns,
        "encounter_id",
        "IF(encounter_count = 0, 1, 0) AS orphan_claim_flag",
        "encounter_count",
    )


def build_encounter_claims(
    merged_claims: DataFrame, professional_claims: DataFrame
) -> DataFrame:
    """Return each encounter's claims, with a claim_role of 'facility' or 'professional'."""
    all_claims = union_all(
        claims.selectExpr(
            "encounter_id", *PATIENT_CLAIM_KEY, f"{is_facility} AS is_facility"
        )
        for claims, is_facility in ((merged_claims, True), (professional_claims, False))
    )
    return (
        all_claims.filter("encounter_id IS NOT NULL")
        .groupBy("encounter_id", *PATIENT_CLAIM_KEY)
        .agg(
            F.expr("IF(bool_or(is_facility), 'facility', 'professional') AS claim_role")
        )
    )


def build_encounter_lookup(
    merged_claims: DataFrame,
    encounters: DataFrame,
    professional_claims: DataFrame,
    include_professional: bool = False,
) -> DataFrame:
    """Build a lookup of encounter attributes for each facility, orphan or ambiguous claim.

    Professional claims that match exactly one encounter are excluded unless `include_professional`
    is set, so that an encounter's line amounts sum to the facility bill.
    """
    encounter_claims = (
        build_encounter_claims(merged_claims, professional_claims)
        if include_professional
        else merged_claims
    )
    claims_with_encounter = join_spread(
        encounter_claims.selectExpr(
            *PATIENT_CLAIM_KEY,
            "encounter_id",
            "0 AS orphan_claim_flag",
            "1L AS encounter_count",
        ),
        encounters.drop("patient_id"),
        ["encounter_id"],
        "left",
    )
    lookup = union_all(
        [claims_with_encounter, professional_claims.filter("encounter_count <> 1")]
    )
    lookup_with_type = lookup.selectExpr(
        "*", f"{quoted(ENCOUNTER_TYPE)} AS encounter_type"
    )
    return lookup_with_type.selectExpr(*PATIENT_CLAIM_KEY, *ENCOUNTER_LOOKUP_COLUMNS)


def enrich_claim_lines(
    lines: DataFrame,
    encounter_lookup: DataFrame,
    categories: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Add service categories and `ENCOUNTER_LOOKUP_COLUMNS` to claim lines, null if unmatched.

    A line missing a required key also gets one unenriched copy, flagged as `bare`.
    """
    explode_expr = (
        f"explode(IF({HAS_REQUIRED_KEYS}, array(false), array(false, true))) AS bare"
    )
    lookups = [
        (categories.drop("claim_type"), LINE_KEY),
        (encounter_lookup, PATIENT_CLAIM_KEY),
    ]
    exploded = lines.selectExpr("*", explode_expr)
    return join_by_group(exploded, "claim_id", lookups, "left", sample, "NOT bare")
