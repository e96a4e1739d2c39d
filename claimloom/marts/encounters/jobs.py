"""Table definitions and entry points for the encounter mart."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimloom.marts.encounters import acute, attach, hospital, merge
from claimloom.marts.service_categories import jobs as services
from claimloom.plans.mart import Mart
from claimloom.plans.run import TableDefinition, Run, claim_key_sample
from claimloom.settings import DEFAULT_SETTINGS, Settings
from claimloom.sources.schemas import LINE_DETAIL_COLUMNS


def hospital_claims(run: Run) -> DataFrame:
    return hospital.identify_hospital_claims(
        run.inputs["medical_claim"], run.inputs["terminology"]
    )


def hospital_lines(run: Run) -> DataFrame:
    return hospital.build_hospital_lines(
        run.inputs["medical_claim"], run.stored(hospital_claims)
    )


def treated_hospital_lines(run: Run) -> DataFrame:
    codes = hospital.FIRST_DIAGNOSIS_COLUMNS + hospital.PROCEDURE_COLUMNS
    return hospital.build_hospital_lines(
        run.inputs["medical_claim"], run.stored(hospital_claims), codes
    )


def diagnosed_hospital_lines(run: Run) -> DataFrame:
    claims = run.stored(hospital_claims)
    return hospital.build_hospital_lines(
        run.inputs["medical_claim"], claims, hospital.FIRST_DIAGNOSIS_COLUMNS
    )


def uncoded_hospital_lines(run: Run) -> DataFrame:
    claims = run.stored(hospital_claims)
    return hospital.build_hospital_lines(run.inputs["medical_claim"], claims, codes=())


# Ordered widest to narrowest: each table's code columns are a superset of the next table's.
LINE_TABLES = (
    hospital_lines,
    treated_hospital_lines,
    diagnosed_hospital_lines,
    uncoded_hospital_lines,
)


def get_hospital_lines(
    run: Run, line_table: TableDefinition = uncoded_hospital_lines
) -> DataFrame:
    """Return the materialized `line_table`, or a wider line table if the run already needs one."""
    wider_tables = LINE_TABLES[: LINE_TABLES.index(line_table)]
    return run.stored(next(filter(run.keeps, wider_tables), line_table))


def header_ranges(run: Run) -> DataFrame:
    """Aggregate header ranges from the smallest set of claim lines available in the run."""
    if any(map(run.keeps, LINE_TABLES)):
        return acute.aggregate_prefiltered_header_ranges(
            get_hospital_lines(run).filter("acute")
        )
    if run.keeps(hospital_claims):
        return acute.aggregate_prefiltered_header_ranges(
            uncoded_hospital_lines(run).filter("acute")
        )
    return acute.aggregate_header_ranges(
        run.inputs["medical_claim"], run.inputs["terminology"]
    )


def acute_claims(run: Run) -> DataFrame:
    return acute.build_claim_headers(run.table(header_ranges))


def acute_flags(run: Run) -> DataFrame:
    return acute.build_claim_dq_flags(run.table(header_ranges))


def acute_summary(run: Run) -> DataFrame:
    return acute.build_dq_summary(run.table(acute_flags))


def merged_claims(run: Run) -> DataFrame:
    run.share(hospital_claims)
    return merge.assign_encounters(acute.build_claim_headers(run.stored(header_ranges)))


def stays(run: Run) -> DataFrame:
    return merge.aggregate_encounters(run.stored(merged_claims))


def attached_claims(run: Run) -> DataFrame:
    return attach.attach_professional_claims(get_hospital_lines(run), run.table(stays))


def stay_claims(run: Run) -> DataFrame:
    run.share(uncoded_hospital_lines)
    return attach.build_encounter_claims(
        run.stored(merged_claims), run.table(attached_claims)
    )


def claim_entries(run: Run) -> DataFrame:
    run.share(uncoded_hospital_lines)
    return attach.build_encounter_lookup(
        run.stored(merged_claims),
        run.table(stays),
        run.table(attached_claims),
        run.settings.include_professional,
    )


def line_labels(run: Run) -> DataFrame:
    """Enrich all claim lines in a single join shared by this mart and the core claim table."""
    encounter_lookup, _ = run.store_all(claim_entries, claim_key_sample)
    return attach.enrich_claim_lines(
        run.inputs["medical_claim"].select(*LINE_DETAIL_COLUMNS),
        encounter_lookup,
        run.table(services.categories),
        run.claim_keys,
    )


def labelled_lines(run: Run) -> DataFrame:
    line_columns = ["claim_id", "claim_line_number", "claim_type", "patient_id"]
    return (
        run.table(line_labels)
        .filter("NOT bare")
        .selectExpr(
            *line_columns,
            "service_category_1",
            "service_category_2",
            *attach.ENCOUNTER_LOOKUP_COLUMNS,
            "data_source"
        )
    )


MART = Mart(
    name="encounter_grouper_mart",
    inputs=("medical_claim", "terminology"),
    needs=(services.MART,),
    tables={
        "encounter_grouper_mart": labelled_lines,
        "acute_claim_quality_summary": acute_summary,
    },
    shared=(uncoded_hospital_lines, header_ranges),
)


def encounter_grouper_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all claim lines with encounter and service category, plus a data quality summary."""
    store = MART.publish(Run.over(spark, input_dir, settings), output_dir)
    return store.read("encounter_grouper_mart")


def encounter_grouper_with_professional(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart, also assigning professional claims that fall within exactly one encounter."""
    settings = replace(DEFAULT_SETTINGS, include_professional=True)
    return encounter_grouper_mart(spark, input_dir, output_dir, settings)


def acute_inpatient_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one header per claim with an inpatient bill type, a valid DRG and room and board."""
    return acute_claims(Run.over(spark, input_dir))


def acute_claim_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag conflicting values, missing values and out-of-order dates in acute claim headers."""
    return acute_flags(Run.over(spark, input_dir))


def acute_claim_quality_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count acute inpatient claims, in total and per failed data quality check."""
    return acute_summary(Run.over(spark, input_dir))


def inpatient_claim_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each acute claim's encounter ID after merging overlapping and continuation claims."""
    return merged_claims(Run.over(spark, input_dir)).select(
        "claim_id", "patient_id", "encounter_id"
    )


def inpatient_encounters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each merged encounter with its dates, admission codes and discharge code."""
    return stays(Run.over(spark, input_dir))


def professional_claim_attach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match in-hospital professional claims to encounters, flagging orphan and ambiguous claims."""
    return attached_claims(Run.over(spark, input_dir))


def claim_encounter_entries(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each facility, orphan or ambiguous claim with its encounter dates and codes."""
    return claim_entries(Run.over(spark, input_dir, settings))


def encounter_claim_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the facility and professional claims that belong to each encounter."""
    return stay_claims(Run.over(spark, input_dir))
