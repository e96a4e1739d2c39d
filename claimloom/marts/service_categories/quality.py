"""Data quality checks for service categorization: input code problems and category conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.flags import FlagSet
from claimloom.functions.sql import quoted, has_multiple_values
from claimloom.marts.service_categories.codes import OTHER
from claimloom.operators.lookups import is_unlisted, with_code_checks
from claimloom.operators.reshape import explode_matching_labels

_PROFESSIONAL = "claim_type = 'professional'"
_INSTITUTIONAL = "claim_type = 'institutional'"

# Columns used by the rules, each mapped to the condition under which it must be non-null.
REQUIRED_CODES = {
    "claim_type": "true",
    "place_of_service_code": _PROFESSIONAL,
    "hcpcs_code": _PROFESSIONAL,
    "bill_type_code": _INSTITUTIONAL,
    "revenue_center_code": _INSTITUTIONAL,
}
VALIDATED_CODES = {
    **REQUIRED_CODES,
    "ms_drg_code": _INSTITUTIONAL,
    "apr_drg_code": _INSTITUTIONAL,
}
CLAIM_LEVEL_CODES = ("claim_type", "bill_type_code")


def find_input_problems(lines: DataFrame, terminology: DataFrame) -> DataFrame:
    """One row per claim and missing, invalid or conflicting code, such as 'Missing claim_type'."""
    line_checks = {
        f"Missing {column}": f"{condition} AND {column} IS NULL"
        for column, condition in REQUIRED_CODES.items()
    } | {
        f"Invalid {column}": f"{condition} AND {is_unlisted(column)}"
        for column, condition in VALIDATED_CODES.items()
    }
    dq_flags = FlagSet("faults", line_checks)
    checked = with_code_checks(
        lines.filter("claim_id IS NOT NULL").select("claim_id", *VALIDATED_CODES),
        terminology,
        {column: column.removesuffix("_code") for column in VALIDATED_CODES},
    )
    claims = checked.groupBy("claim_id").agg(
        dq_flags.on_any_row(),
        *(
            F.expr(f"{has_multiple_values(column)} AS {column}_varies")
            for column in CLAIM_LEVEL_CODES
        ),
    )
    problem_rules = {name: dq_flags.has(name) for name in line_checks} | {
        f"Multiple {column}": f"{column}_varies" for column in CLAIM_LEVEL_CODES
    }
    return explode_matching_labels(claims, ["claim_id"], problem_rules, "dq_problem")


def count_claims_by_problem(problems: DataFrame) -> DataFrame:
    """Count the claims per problem in the output of `find_input_problems`."""
    return problems.groupBy("dq_problem").agg(F.count("*").alias("distinct_claims"))


def find_category_conflicts(categories: DataFrame) -> DataFrame:
    """The institutional claims and professional lines that earn more than one category."""
    count_col = "distinct_service_category_count"
    line_number = F.expr(
        f"IF({_PROFESSIONAL}, claim_line_number, NULL) AS claim_line_number"
    )
    return (
        categories.filter(f"service_category_2 <> {quoted(OTHER)}")
        .groupBy("claim_type", "claim_id", line_number)
        .agg(
            F.size(F.collect_set("service_category_2")).cast("bigint").alias(count_col)
        )
        .filter(f"{count_col} > 1")
    )
