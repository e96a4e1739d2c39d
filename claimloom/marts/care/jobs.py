"""Entry points for care-setting encounters, provider attribution and medication adherence."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.care import adherence, attribution, encounters
from claimloom.marts.member_months.coverage import covered_months
from claimloom.marts.service_categories import jobs as services
from claimloom.plans.mart import Mart
from claimloom.plans.run import Run
from claimloom.settings import DEFAULT_SETTINGS, Settings


def claim_spans(run: Run) -> DataFrame:
    categories = run.table(services.categories)
    return encounters.build_claim_spans(
        run.inputs["medical_claim"], categories, run.claim_keys
    )


def encounter_claims(run: Run) -> DataFrame:
    return encounters.build_encounter_claims(run.stored(claim_spans))


def setting_encounters(run: Run) -> DataFrame:
    return encounters.encounters(run.table(encounter_claims))


def attributed_months(run: Run) -> DataFrame:
    eligibility = run.inputs["eligibility"].filter("patient_id IS NOT NULL")
    professional_categories = run.table(services.professional)
    return attribution.attribute_members(
        covered_months(eligibility, ["patient_id"], run.settings),
        attribution.get_office_visits(
            run.inputs["medical_claim"], professional_categories, run.claim_keys
        ),
        run.inputs["provider"],
    )


def panels(run: Run) -> DataFrame:
    return attribution.compute_panel_sizes(run.table(attributed_months))


def drug_supply(run: Run) -> DataFrame:
    return adherence.compute_yearly_adherence(run.inputs["pharmacy_claim"])


ENCOUNTERS_MART = Mart(
    name="care_setting_encounters",
    inputs=("medical_claim", "terminology"),
    tables={
        "care_setting_encounters": setting_encounters,
        "care_setting_claims": encounter_claims,
    },
)

ATTRIBUTION_MART = Mart(
    name="provider_attribution",
    inputs=("medical_claim", "eligibility", "provider"),
    tables={"provider_attribution": attributed_months, "provider_panels": panels},
)

ADHERENCE_MART = Mart(
    name="medication_adherence",
    inputs=("pharmacy_claim",),
    tables={"medication_adherence": drug_supply},
)


def care_setting_encounters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write encounters and their claims for all care settings except acute inpatient."""
    store = ENCOUNTERS_MART.publish(Run.over(spark, input_dir), output_dir)
    return store.read("care_setting_encounters")


def provider_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each member month's most visited provider, and every provider's monthly panel size."""
    store = ATTRIBUTION_MART.publish(Run.over(spark, input_dir, settings), output_dir)
    return store.read("provider_attribution")


def medication_adherence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly proportion of days covered (PDC) for each patient and drug."""
    run = Run.over(spark, input_dir)
    return ADHERENCE_MART.publish_table("medication_adherence", run, output_dir)
