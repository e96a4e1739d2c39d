"""Member demographic and enrollment attributes used by the risk model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import calendar_month_diff
from claimloom.functions.sql import case_when_expr, quoted
from claimloom.settings import Settings

# Lower bound of each age band. New enrollees aged 65 to 69 use single-year bands.
AGE_BAND_STARTS = (0, 35, 45, 55, 60, 65, 70, 75, 80, 85, 90, 95)
ENTITLEMENT_AGE = 65
AGE_BANDS = {
    **{
        low: f"{low}-{high - 1}"
        for low, high in zip(AGE_BAND_STARTS, AGE_BAND_STARTS[1:])
    },
    AGE_BAND_STARTS[-1]: f">={AGE_BAND_STARTS[-1]}",
}

# Eligibility values keyed by their factor table label. Medicare status is a proxy for the original
# reason for entitlement (OREC), which the eligibility table does not include.
GENDERS = {"Female": ("female",), "Male": ("male",)}
DUAL_STATUSES = {"Full": ("02", "04", "08"), "Partial": ("01", "03", "05", "06")}
ENTITLEMENT_REASONS = {"Aged": ("10", "11"), "Disabled": ("20", "21"), "ESRD": ("31",)}

ATTRIBUTES = (
    "enrollment_status",
    "gender",
    "age_group",
    "medicaid_status",
    "dual_status",
    "orec",
    "institutional_status",
)

# True where an attribute was set to a default because of missing data.
DEFAULT_FLAGS = (
    "enrollment_status_default",
    "medicaid_dual_status_default",
    "institutional_status_default",
)


def members(eligibility: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per patient and enrollment status, with attributes from their latest span.

    A coverage span starting in the collection year has status 'New' if it overlaps fewer than
    twelve calendar months and 'Continuing' otherwise, so a patient can have both statuses.
    """
    latest_span = (
        "max(struct(enrollment_end_date IS NULL, enrollment_end_date, enrollment_start_date,"
        " birth_date, gender, dual_status_code, medicare_status_code))"
    )
    months_enrolled = (
        calendar_month_diff("enrollment_start_date", "enrollment_end_date") + 1
    )
    status = F.when(
        F.year("enrollment_start_date") == settings.collection_year,
        F.when(months_enrolled < 12, "New").otherwise("Continuing"),
    )
    patients = (
        eligibility.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.expr(f"{latest_span} AS span"), F.collect_set(status).alias("statuses"))
    )
    age_as_of_date = f"make_date({settings.payment_year}, 2, 1)"
    enrollments = patients.selectExpr(
        "patient_id",
        "span.*",
        f"floor(datediff({age_as_of_date}, span.birth_date) / 365.25) AS age",
        f"{case_when_expr('span.dual_status_code', DUAL_STATUSES, 'Non')} AS dual_status",
        "size(statuses) = 0 AS enrollment_status_default",
        "explode(IF(size(statuses) = 0, array('New'), statuses)) AS enrollment_status",
    )
    return enrollments.selectExpr(
        "patient_id",
        "enrollment_status",
        f"{case_when_expr('gender', GENDERS)} AS gender",
        f"{_age_group_expr()} AS age_group",
        "IF(dual_status = 'Non', 'No', 'Yes') AS medicaid_status",
        "dual_status",
        f"{case_when_expr('medicare_status_code', ENTITLEMENT_REASONS)} AS orec",
        "'No' AS institutional_status",
        "enrollment_status_default",
        "dual_status_code IS NULL AS medicaid_dual_status_default",
        "true AS institutional_status_default",
    )


def _age_group_expr() -> str:
    is_single_year_band = (
        f"enrollment_status = 'New' AND age - {ENTITLEMENT_AGE} BETWEEN 0 AND 4"
    )
    when_clauses = " ".join(
        f"WHEN age >= {low} THEN {quoted(AGE_BANDS[low])}"
        for low in reversed(AGE_BANDS)
    )
    return (
        f"CASE WHEN {is_single_year_band} THEN CAST(age AS STRING) {when_clauses} END"
    )
