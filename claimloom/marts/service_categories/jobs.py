"""The service category mart and its reports."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.service_categories import quality, rules
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run


def categories(run: Run) -> DataFrame:
    return rules.categorize_lines(
        run.inputs["medical_claim"], run.inputs["terminology"]
    )


def institutional(run: Run) -> DataFrame:
    return rules.categorize_institutional_claims(
        run.inputs["medical_claim"], run.inputs["terminology"]
    )


def professional(run: Run) -> DataFrame:
    return rules.categorize_professional_lines(run.inputs["medical_claim"])


def problems(run: Run) -> DataFrame:
    return quality.find_input_problems(
        run.inputs["medical_claim"], run.inputs["terminology"]
    )


def problem_counts(run: Run) -> DataFrame:
    return quality.count_claims_by_problem(run.table(problems))


def conflicts(run: Run) -> DataFrame:
    return quality.find_category_conflicts(run.table(categories))


MART = Mart(
    name="service_category_mart",
    inputs=("medical_claim", "terminology"),
    tables={"service_category_mart": categories},
    audit_tables={
        "service_input_problems": problems,
        "service_problem_counts": problem_counts,
        "service_category_conflicts": conflicts,
    },
)

PROBLEM_REPORT = Mart(
    name="service_input_problems",
    inputs=("medical_claim", "terminology"),
    tables={
        "service_input_problems": problems,
        "service_problem_counts": problem_counts,
    },
)


def service_category_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both service category levels for every professional and institutional line."""
    return MART.publish(Run.over(spark, input_dir), output_dir).read(
        "service_category_mart"
    )


def institutional_service_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """The categories that institutional claims earn from bill type, revenue codes and DRG."""
    return institutional(Run.over(spark, input_dir))


def professional_service_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Categorize professional lines by place of service and HCPCS code."""
    return professional(Run.over(spark, input_dir))


def service_input_problems(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the claims whose codes could cause miscategorization, and the count per problem."""
    store = PROBLEM_REPORT.publish(Run.over(spark, input_dir), output_dir)
    return store.read("service_input_problems")


def service_problem_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the claims with each type of missing, invalid or conflicting code."""
    return problem_counts(Run.over(spark, input_dir))


def service_category_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return claims and lines in multiple categories, whose amounts are double-counted in spend."""
    return conflicts(Run.over(spark, input_dir))
