"""Schemas for all input tables. Codes and IDs are always strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CODE_SLOTS = 25
CATEGORY_SLOTS = 6

TEXT = StringType()
DATE = DateType()
INTEGER = IntegerType()
AMOUNT = DecimalType(28, 6)


def numbered_columns(prefix: str, count: int = CODE_SLOTS) -> list[str]:
    """Return the column names `{prefix}_1` through `{prefix}_{count}`."""
    return [f"{prefix}_{index}" for index in range(1, count + 1)]


def _build_schema(*groups: tuple[DataType, str | list[str]]) -> StructType:
    """Build a schema from (type, names) pairs, where names is a list or space-separated string."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in groups
            for name in (names.split() if isinstance(names, str) else names)
        ]
    )


MEDICAL_CLAIM = _build_schema(
    (TEXT, "claim_id"),
    (INTEGER, "claim_line_number"),
    (TEXT, "claim_type patient_id member_id"),
    (DATE, "claim_start_date claim_end_date claim_line_start_date claim_line_end_date"),
    (DATE, "admission_date discharge_date"),
    (
        TEXT,
        "admit_source_code admit_type_code discharge_disposition_code place_of_service_code",
    ),
    (TEXT, "bill_type_code ms_drg_code apr_drg_code revenue_center_code"),
    (INTEGER, "service_unit_quantity"),
    (TEXT, ["hcpcs_code", *numbered_columns("hcpcs_modifier", 5)]),
    (TEXT, "rendering_npi billing_npi facility_npi"),
    (DATE, "paid_date"),
    (AMOUNT, "paid_amount total_cost_amount allowed_amount charge_amount"),
    (
        TEXT,
        [
            "diagnosis_code_type",
            *numbered_columns("diagnosis_code"),
            *numbered_columns("diagnosis_poa"),
        ],
    ),
    (TEXT, ["procedure_code_type", *numbered_columns("procedure_code")]),
    (DATE, numbered_columns("procedure_date")),
    (TEXT, "data_source"),
)

# Claim line columns, excluding the diagnosis and procedure columns.
LINE_DETAIL_COLUMNS = [
    name
    for name in MEDICAL_CLAIM.names
    if not name.startswith(("diagnosis_", "procedure_"))
]

ELIGIBILITY = _build_schema(
    (TEXT, "patient_id member_id gender race"),
    (DATE, "birth_date death_date"),
    (INTEGER, "death_flag"),
    (DATE, "enrollment_start_date enrollment_end_date"),
    (TEXT, "payer payer_type dual_status_code medicare_status_code"),
    (TEXT, "first_name last_name address city state zip_code phone data_source"),
)

PHARMACY_CLAIM = _build_schema(
    (TEXT, "claim_id"),
    (INTEGER, "claim_line_number"),
    (TEXT, "patient_id member_id prescribing_provider_npi dispensing_provider_npi"),
    (DATE, "dispensing_date"),
    (TEXT, "ndc_code"),
    (INTEGER, "quantity days_supply refills"),
    (DATE, "paid_date"),
    (AMOUNT, "paid_amount allowed_amount"),
    (TEXT, "data_source"),
)

PROVIDER = _build_schema(
    (TEXT, "npi entity_type_code entity_type_description"),
    (TEXT, "primary_taxonomy_code primary_specialty_description"),
    (TEXT, "provider_name parent_organization_name"),
    (TEXT, "practice_address_line_1 practice_address_line_2"),
    (TEXT, "practice_city practice_state practice_zip_code"),
    (DATE, "last_updated deactivation_date"),
    (TEXT, "deactivation_flag"),
)

LANDING_LINE = _build_schema(
    (TEXT, "file_name"),
    (LongType(), "line_number"),
    (TEXT, "feed"),
    (TimestampNTZType(), "delivered_at"),
    (TEXT, "line_text"),
)

CODE_LIST = _build_schema(
    (TEXT, "code description"), (INTEGER, "deprecated"), (DATE, "deprecated_date")
)

TERMINOLOGY = _build_schema((TEXT, "code_system code description"))

VALUE_SET = _build_schema(
    (TEXT, "set_name code mapped_code model_version"),
    (INTEGER, "payment_year"),
    (TEXT, "payment_flag description"),
)

DX_CATEGORY_MAP = _build_schema(
    (TEXT, "icd_10_cm_code icd_10_cm_code_description"),
    *(
        (TEXT, f"{name} {name}_description")
        for name in numbered_columns("ccsr_category", CATEGORY_SLOTS)
    ),
    (TEXT, "default_ccsr_category_ip default_ccsr_category_op ccs_category"),
)

PX_CATEGORY_MAP = _build_schema(
    (TEXT, "icd_10_pcs icd_10_pcs_description prccsr prccsr_description"),
    (TEXT, "clinical_domain ccs_category"),
)

CHRONIC_RULE = _build_schema(
    (
        TEXT,
        "chronic_condition_type condition_category condition_name condition_column_name",
    ),
    (TEXT, "inclusion_type code_system code additional_logic"),
)

CONDITION_HIERARCHY = _build_schema(
    (TEXT, "condition_family condition_name icd_10_cm_code icd_10_cm_description"),
    (TEXT, "condition_column_name"),
)

HCC_FACTOR = _build_schema(
    (TEXT, "factor_type model_version"),
    (INTEGER, "payment_year"),
    (
        TEXT,
        "enrollment_status plan_segment gender age_group medicaid_status dual_status orec",
    ),
    (TEXT, "institutional_status hcc_code hcc_code_2 payment_hcc_count description"),
    (AMOUNT, "coefficient"),
)

INPUT_SCHEMAS = {
    "medical_claim": MEDICAL_CLAIM,
    "eligibility": ELIGIBILITY,
    "pharmacy_claim": PHARMACY_CLAIM,
    "provider": PROVIDER,
    "landing_line": LANDING_LINE,
    "terminology": TERMINOLOGY,
    "value_set": VALUE_SET,
    "dx_category_map": DX_CATEGORY_MAP,
    "px_category_map": PX_CATEGORY_MAP,
    "chronic_rule": CHRONIC_RULE,
    "condition_hierarchy": CONDITION_HIERARCHY,
    "hcc_factor": HCC_FACTOR,
}

# Lookup table join keys. They must be unique, or the join would duplicate every matching claim.
LOOKUP_KEYS = {
    "provider": ("npi",),
    "terminology": ("code_system", "code"),
    "dx_category_map": ("icd_10_cm_code",),
    "px_category_map": ("icd_10_pcs",),
}
