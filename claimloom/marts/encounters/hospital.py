"""Filter claim lines to the small subset related to hospital stays.

All encounter logic uses this subset, so the full table is scanned only twice: once, reading six
columns, to identify the claims, and once to fetch and aggregate their lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import AMOUNT_COLUMNS
from claimloom.functions.flags import FlagSet
from claimloom.functions.sql import in_list_expr
from claimloom.marts.encounters.acute import HEADER_AGGREGATIONS
from claimloom.marts.service_categories.codes import ACUTE_INPATIENT, PLACES_OF_SERVICE
from claimloom.marts.service_categories.rules import ACUTE_INDICATORS, with_drg_checks
from claimloom.operators.joins import join_spread, prevent_broadcast, apply_bloom_filter
from claimloom.sources.schemas import numbered_columns

_IN_HOSPITAL = in_list_expr("place_of_service_code", PLACES_OF_SERVICE[ACUTE_INPATIENT])

# This row-level predicate matches nearly all lines of hospital claims, without needing a join.
_HAS_INPATIENT_INDICATOR = (
    f"coalesce({ACUTE_INDICATORS['inpatient bill']} OR {_IN_HOSPITAL}, false)"
)
_CODE_TYPES = ("bill_type", "revenue_center", "ms_drg", "apr_drg", "place_of_service")

_DETAIL_COLUMNS = (
    "claim_id",
    *HEADER_AGGREGATIONS,
    "rendering_npi",
    "billing_npi",
    "ms_drg_code",
    "apr_drg_code",
)

DIAGNOSIS_COLUMNS = ("diagnosis_code_type", *numbered_columns("diagnosis_code"))
FIRST_DIAGNOSIS_COLUMNS = DIAGNOSIS_COLUMNS[:2]
PROCEDURE_COLUMNS = ("procedure_code_type", *numbered_columns("procedure_code"))


def identify_hospital_claims(lines: DataFrame, terminology: DataFrame) -> DataFrame:
    """Return claims for acute inpatient stays (`acute`) or in-hospital care (`in_hospital`).

    A claim is flagged as `mixed` if it also has lines with no inpatient indicator.
    """
    extra_indicators = {
        "in hospital": _IN_HOSPITAL,
        "mixed": f"NOT {_HAS_INPATIENT_INDICATOR}",
    }
    indicators = FlagSet("signs", ACUTE_INDICATORS | extra_indicators)
    line_codes = lines.select(
        "claim_id", *(f"{code_type}_code" for code_type in _CODE_TYPES)
    ).dropna(subset="claim_id")
    return (
        with_drg_checks(line_codes, terminology)
        .groupBy("claim_id")
        .agg(indicators.on_any_row())
        .selectExpr(
            "claim_id",
            f"{indicators.has(*ACUTE_INDICATORS)} AS acute",
            f"{indicators.has('in hospital')} AS in_hospital",
            f"{indicators.has('mixed')} AS mixed",
        )
        .filter("acute OR in_hospital")
    )


def build_hospital_lines(
    lines: DataFrame,
    claims: DataFrame,
    codes: Sequence[str] = DIAGNOSIS_COLUMNS + PROCEDURE_COLUMNS,
) -> DataFrame:
    """Return the aggregated lines of hospital claims, with their acute and in_hospital flags.

    `claims` is the materialized output of `identify_hospital_claims`. Lines with identical
    encounter attributes collapse into one row with summed amounts, the lowest line number and the
    latest paid date. Line-level dates are kept only where the claim-level dates are null. `codes`
    lists the diagnosis and procedure columns to retain.
    """
    # Build the Bloom filter from mixed claims only; using all claims would saturate it much sooner.
    lines = apply_bloom_filter(
        lines, claims.filter("mixed"), ["claim_id"], or_where=_HAS_INPATIENT_INDICATOR
    )
    group_exprs = (
        *_DETAIL_COLUMNS,
        *codes,
        "data_source",
        "IF(claim_start_date IS NULL, claim_line_start_date, NULL) AS claim_line_start_date",
        "IF(claim_end_date IS NULL, claim_line_end_date, NULL) AS claim_line_end_date",
        "claim_line_number IS NULL AS unnumbered",
    )
    aggregated = lines.groupBy(*map(F.expr, group_exprs)).agg(
        F.min("claim_line_number").alias("claim_line_number"),
        F.max("paid_date").alias("paid_date"),
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    claim_flags = prevent_broadcast(claims.drop("mixed"))
    return join_spread(aggregated.drop("unnumbered"), claim_flags, ["claim_id"])
