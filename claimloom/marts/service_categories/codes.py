"""The service category hierarchy and the billing codes that map to each category."""

OTHER = "Other"
ACUTE_INPATIENT = "Acute Inpatient"
AMBULANCE = "Ambulance"
CLINIC = "Outpatient Hospital or Clinic"
EMERGENCY = "Emergency Department"
EQUIPMENT = "Durable Medical Equipment"
URGENT_CARE = "Urgent Care"

# First-level categories and the second-level categories within them.
CATEGORY_TREE = {
    "Inpatient": (
        ACUTE_INPATIENT,
        "Inpatient Psychiatric",
        "Inpatient Rehabilitation",
        "Skilled Nursing",
    ),
    "Outpatient": (
        "Ambulatory Surgery",
        "Dialysis",
        EMERGENCY,
        "Home Health",
        "Hospice",
        CLINIC,
        "Outpatient Psychiatric",
        "Outpatient Rehabilitation",
        URGENT_CARE,
    ),
    "Office Visit": ("Office Visit",),
    "Ancillary": (AMBULANCE, EQUIPMENT, "Lab"),
}

# Place-of-service codes for professional lines.
PLACES_OF_SERVICE = {
    ACUTE_INPATIENT: ("21",),
    AMBULANCE: ("41", "42"),
    "Ambulatory Surgery": ("24",),
    "Dialysis": ("65",),
    EMERGENCY: ("23",),
    "Home Health": ("12",),
    "Hospice": ("34",),
    "Inpatient Psychiatric": ("51", "55", "56"),
    "Inpatient Rehabilitation": ("61",),
    "Lab": ("81",),
    "Office Visit": ("02", "11"),
    CLINIC: ("15", "17", "19", "22", "49", "50", "60", "71", "72"),
    "Outpatient Psychiatric": ("52", "53", "57", "58"),
    "Outpatient Rehabilitation": ("62",),
    "Skilled Nursing": ("31", "32"),
    URGENT_CARE: ("20",),
}

# Care settings that equipment is delivered to. The equipment category takes precedence over these.
EQUIPMENT_DELIVERY_SETTINGS = ("Ambulatory Surgery", "Home Health", "Skilled Nursing")

# Inclusive ranges of HCPCS service codes for professional lines.
SERVICE_CODE_RANGES = {AMBULANCE: ("A0425", "A0436"), EQUIPMENT: ("E0100", "E8002")}

# Bill classes (the first two digits of the bill type) that determine an institutional claim's
# category on their own.
BILL_CLASSES = {
    "Dialysis": ("72",),
    "Home Health": ("31", "32", "33"),
    "Hospice": ("81", "82"),
    "Lab": ("14",),
    "Outpatient Psychiatric": ("52",),
    "Skilled Nursing": ("21", "22"),
}

# Bill classes for hospital outpatient units and clinics, and the revenue codes that refine them.
CLINIC_BILL_CLASSES = ("13", "71", "73")
CLINIC_REVENUE_CODES = {
    EMERGENCY: ("0450", "0451", "0452", "0459", "0981"),
    URGENT_CARE: ("0456",),
}

# Bill classes for inpatient hospital stays.
INPATIENT_BILL_CLASSES = ("11", "12")

# Inclusive ranges of room-and-board revenue codes. Codes ending in 5 (hospice beds) are excluded.
ROOM_AND_BOARD_RANGES = (
    (100, 101),
    (110, 160),
    (164, 164),
    (167, 167),
    (169, 174),
    (179, 179),
    (190, 194),
    (199, 214),
    (219, 219),
    (1000, 1002),
)
ROOM_AND_BOARD_CODES = tuple(
    f"{code:04d}"
    for start, end in ROOM_AND_BOARD_RANGES
    for code in range(start, end + 1)
    if code % 10 != 5
)
