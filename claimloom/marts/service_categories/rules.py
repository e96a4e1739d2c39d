"""Rules that assign service categories to claims and claim lines.

All rules are evaluated in a single pass over the lines. Each line's indicators are packed into a
bitmask and aggregated per claim or line key, so duplicate lines are combined before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.claims import BILL_CLASS
from claimloom.functions.flags import FlagSet
from claimloom.functions.sql import case_when_expr, in_list_expr, quoted
from claimloom.marts.service_categories import codes
from claimloom.operators.joins import (
    Sample,
    join_by_group,
    join_spread,
    prevent_broadcast,
)
from claimloom.operators.lookups import is_listed, with_code_checks
from claimloom.operators.reshape import explode_matching_labels

LINE_KEY = ["claim_id", "claim_line_number"]

# A claim is an acute inpatient stay if it has all three indicators, each on any of its lines.
ACUTE_INDICATORS = {
    "inpatient bill": in_list_expr(BILL_CLASS, codes.INPATIENT_BILL_CLASSES),
    "known DRG": f"{is_listed('ms_drg_code')} OR {is_listed('apr_drg_code')}",
    "room and board": in_list_expr("revenue_center_code", codes.ROOM_AND_BOARD_CODES),
}

_INSTITUTIONAL = "claim_type = 'institutional'"
_PROFESSIONAL = "claim_type = 'professional'"
_HAS_CLAIM_ID = "claim_id IS NOT NULL"
_HAS_LINE_KEY = f"{_HAS_CLAIM_ID} AND claim_line_number IS NOT NULL"
_INPUT_COLUMNS = (
    *LINE_KEY,
    "claim_type",
    "bill_type_code",
    "revenue_center_code",
    "ms_drg_code",
    "apr_drg_code",
    "place_of_service_code",
    "hcpcs_code",
)

_IS_CLINIC_BILL = in_list_expr(BILL_CLASS, codes.CLINIC_BILL_CLASSES)
_INSTITUTIONAL_INDICATORS = {
    **ACUTE_INDICATORS,
    "clinic bill": _IS_CLINIC_BILL,
    **{
        f"billed {name}": in_list_expr(BILL_CLASS, classes)
        for name, classes in codes.BILL_CLASSES.items()
    },
    **{
        f"billed {name}": f"{_IS_CLINIC_BILL} AND {in_list_expr('revenue_center_code', rev_codes)}"
        for name, rev_codes in codes.CLINIC_REVENUE_CODES.items()
    },
}
_PLACE_OF_SERVICE_RULES = {
    name: in_list_expr("place_of_service_code", pos_codes)
    for name, pos_codes in codes.PLACES_OF_SERVICE.items()
}
_PROFESSIONAL_INDICATORS = _PLACE_OF_SERVICE_RULES | {
    name: f"{_PLACE_OF_SERVICE_RULES.get(name, 'false')} OR hcpcs_code BETWEEN {quoted(start)} AND {quoted(end)}"
    for name, (start, end) in codes.SERVICE_CODE_RANGES.items()
}


def with_drg_checks(lines: DataFrame, terminology: DataFrame) -> DataFrame:
    """Add the DRG code checks required by `ACUTE_INDICATORS`."""
    return with_code_checks(
        lines, terminology, {"ms_drg_code": "ms_drg", "apr_drg_code": "apr_drg"}
    )


def categorize_institutional_claims(
    lines: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Return one row per institutional claim and second-level category that its lines match."""
    flags = FlagSet("signs", _INSTITUTIONAL_INDICATORS)
    institutional = lines.filter(f"{_INSTITUTIONAL} AND claim_id IS NOT NULL").select(
        *_INPUT_COLUMNS
    )
    claim_flags = (
        with_drg_checks(institutional, terminology)
        .groupBy("claim_id")
        .agg(flags.on_any_row())
    )
    return explode_matching_labels(
        claim_flags,
        ["claim_id"],
        _build_claim_category_rules(flags),
        "service_category_2",
    )


def categorize_professional_lines(lines: DataFrame) -> DataFrame:
    """Return one row per professional claim line and second-level category that it matches."""
    flags = FlagSet("signs", _PROFESSIONAL_INDICATORS)
    line_flags = (
        lines.filter(f"{_PROFESSIONAL} AND {_HAS_LINE_KEY}")
        .groupBy(*LINE_KEY)
        .agg(flags.on_any_row())
    )
    return explode_matching_labels(
        line_flags, LINE_KEY, _build_line_category_rules(flags), "service_category_2"
    )


def categorize_lines(lines: DataFrame, terminology: DataFrame) -> DataFrame:
    """Assign both category levels per distinct line key and claim type, defaulting to 'Other'.

    The lines are read and shuffled once, as one bitmask per key holding the indicators for both
    claim types. Lines with an incomplete key are categorized only as 'Other'.
    """
    claim_types = {"institutional": _INSTITUTIONAL, "professional": _PROFESSIONAL}
    flags = FlagSet(
        "signs", claim_types | _INSTITUTIONAL_INDICATORS | _PROFESSIONAL_INDICATORS
    )
    # A single aggregate over all rules would generate a method too large for the JVM to compile.
    bitmask = (
        flags.on_any_row(among=claim_types)
        .bitwiseOR(
            flags.on_any_row(
                f"{_INSTITUTIONAL} AND {_HAS_CLAIM_ID}", _INSTITUTIONAL_INDICATORS
            )
        )
        .bitwiseOR(
            flags.on_any_row(
                f"{_PROFESSIONAL} AND {_HAS_LINE_KEY}", _PROFESSIONAL_INDICATORS
            )
        )
    )
    eligible_lines = lines.filter(f"{_INSTITUTIONAL} OR {_PROFESSIONAL}").select(
        *_INPUT_COLUMNS
    )
    line_flags = (
        with_drg_checks(eligible_lines, terminology)
        .groupBy(*LINE_KEY)
        .agg(bitmask.alias("signs"))
    )

    institutional_lines = line_flags.filter(flags.has("institutional"))
    claim_flags = institutional_lines.groupBy("claim_id").agg(
        F.bit_or("signs").alias("signs")
    )
    # Use a null-safe join; otherwise Spark adds a not-null filter to one side and can no longer
    # reuse the `line_flags` exchange for both.
    institutional_keys = institutional_lines.drop("signs")
    institutional_flags = join_spread(
        institutional_keys, prevent_broadcast(claim_flags), ["claim_id"], null_safe=True
    )

    def categorize(df: DataFrame, claim_type: str, rules: dict[str, str]) -> DataFrame:
        rules[codes.OTHER] = f"NOT ({' OR '.join(rules.values())})"
        first_level = case_when_expr(
            "service_category_2", codes.CATEGORY_TREE, codes.OTHER
        )
        return explode_matching_labels(
            df, LINE_KEY, rules, "service_category_2"
        ).selectExpr(
            *LINE_KEY,
            f"{quoted(claim_type)} AS claim_type",
            f"{first_level} AS service_category_1",
            "service_category_2",
        )

    professional_flags = line_flags.filter(flags.has("professional"))
    professional = categorize(
        professional_flags, "professional", _build_line_category_rules(flags)
    )
    return professional.unionByName(
        categorize(
            institutional_flags, "institutional", _build_claim_category_rules(flags)
        )
    )


def with_categories(
    lines: DataFrame,
    categories: DataFrame,
    how: str = "inner",
    sample: Sample | None = None,
    where: str = "true",
) -> DataFrame:
    """Join lines to the output of `categorize_lines` on `LINE_KEY`, returning one row per match."""
    lookups = [(categories.drop("claim_type"), LINE_KEY)]
    return join_by_group(lines, "claim_id", lookups, how, sample, where)


def _build_claim_category_rules(flags: FlagSet) -> dict[str, str]:
    direct_categories = (*codes.BILL_CLASSES, *codes.CLINIC_REVENUE_CODES)
    clinic_exclusions = (f"billed {name}" for name in codes.CLINIC_REVENUE_CODES)
    return {
        **{name: flags.has(f"billed {name}") for name in direct_categories},
        codes.ACUTE_INPATIENT: flags.has(*ACUTE_INDICATORS),
        codes.CLINIC: f"{flags.has('clinic bill')} AND {flags.lacks(*clinic_exclusions)}",
    }


def _build_line_category_rules(flags: FlagSet) -> dict[str, str]:
    rules = {name: flags.has(name) for name in _PROFESSIONAL_INDICATORS}
    for name in codes.EQUIPMENT_DELIVERY_SETTINGS:
        rules[name] += f" AND {flags.lacks(codes.EQUIPMENT)}"
    return rules
