"""Job entry points for the analytics reports."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import cost, estimates, hospitals, networks, population
from claimloom.marts.chronic import jobs as chronic
from claimloom.marts.encounters import jobs as grouper
from claimloom.marts.member_months.coverage import covered_months
from claimloom.marts.pmpm import jobs as pmpm
from claimloom.marts.pmpm.spend import aggregate_member_month_paid
from claimloom.marts.readmissions import jobs as readmissions
from claimloom.marts.risk import jobs as risk
from claimloom.marts.service_categories import jobs as services
from claimloom.plans.run import Run
from claimloom.settings import DEFAULT_SETTINGS, Settings


def patient_months(run: Run) -> DataFrame:
    """Return one row per non-null patient ID and covered month, deduplicated across payers."""
    valid_eligibility = run.inputs["eligibility"].filter("patient_id IS NOT NULL")
    return covered_months(valid_eligibility, ["patient_id"], run.settings)


def patient_years(run: Run) -> DataFrame:
    monthly_paid = aggregate_member_month_paid(
        run.table(patient_months), run.table(pmpm.patient_spend)
    )
    return cost.aggregate_member_years(monthly_paid)


def inpatient_stay_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total cost of each inpatient stay from its facility and professional claims."""
    run = Run.over(spark, input_dir)
    return cost.aggregate_encounter_costs(
        run.table(grouper.stay_claims), grouper.get_hospital_lines(run)
    )


def high_cost_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each year's top one percent of patients by spend and their share of total spend."""
    return cost.get_high_cost_patients(pmpm.patient_spend(Run.over(spark, input_dir)))


def risk_adjusted_pmpm(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute risk-adjusted per-member-per-month (PMPM) spend by payer for the payment year."""
    run = Run.over(spark, input_dir, settings)
    return cost.compute_risk_adjusted_spend(
        run.table(pmpm.payment_year_paid), run.table(risk.scores)
    )


def condition_prevalence_cost(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each chronic condition's annual prevalence and its members' PMPM spend."""
    run = Run.over(spark, input_dir, settings)
    return cost.aggregate_condition_costs(
        run.stored(patient_years), run.table(chronic.family_conditions)
    )


def payment_lag_triangle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a payment lag triangle by service month to assess the completeness of recent spend."""
    inputs = Run.over(spark, input_dir).inputs
    return cost.build_lag_triangle(inputs["medical_claim"], inputs["pharmacy_claim"])


def utilization_per_thousand(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute annualized claims per thousand covered members, by month and service category."""
    run = Run.over(spark, input_dir, settings)
    return population.compute_utilization_rates(
        run.inputs["medical_claim"],
        run.table(services.categories),
        run.table(patient_months),
    )


def comorbidity_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of chronic conditions."""
    return population.compute_comorbidity_lift(
        Run.over(spark, input_dir).stored(chronic.condition_sets)
    )


def facility_readmission_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each facility's unplanned readmissions with those expected from its cohort mix."""
    run = Run.over(spark, input_dir)
    return hospitals.compute_facility_readmission_rates(
        run.stored(readmissions.summary), run.inputs["provider"]
    )


def readmission_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find chains of 30-day readmissions to identify frequently readmitted patients."""
    return hospitals.find_readmission_chains(
        readmissions.summary(Run.over(spark, input_dir))
    )


def transfer_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group encounters linked by overlapping dates or transfers into episodes of care."""
    return hospitals.assign_episodes(Run.over(spark, input_dir).stored(grouper.stays))


def patient_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person, based on shared member IDs."""
    return networks.resolve_patient_identities(
        Run.over(spark, input_dir).inputs["eligibility"]
    )


def provider_referral_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each provider's PageRank centrality in the inferred referral network."""
    return networks.compute_referral_page_rank(
        Run.over(spark, input_dir).inputs["medical_claim"]
    )


def approx_patients_served(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct patients per billing provider and year, with subtotals and grand total."""
    return estimates.estimate_distinct_patients(
        Run.over(spark, input_dir).inputs["medical_claim"]
    )


def approx_spend_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly patient spend, by year and category."""
    return estimates.estimate_spend_percentiles(
        pmpm.patient_spend(Run.over(spark, input_dir))
    )


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile null and approximate distinct counts for each claims and eligibility column."""
    inputs = Run.over(spark, input_dir).inputs
    table_names = ("medical_claim", "eligibility", "pharmacy_claim")
    return estimates.profile_columns({name: inputs[name] for name in table_names})
