"""Clinical names and codes that define the columns of the panel, the cohorts and the models."""

STAY_KEY = "hadm_id"
STAY_DAY_KEYS = (STAY_KEY, "chartdate")

# Chart concepts that become columns of the daily panel.
PANEL_CONCEPTS = (
    "creatinine",
    "hco3",
    "hr",
    "haemoglobin",
    "platelet_count",
    "potassium",
    "rr",
    "sodium",
    "weight_kg",
    "sao2",
    "height_inches",
    "pao2",
    "fio2",
    "tidal_ml",
    "plateau_pressure_cmh2o",
    "total_peep_cmh2o",
    "body_temp",
    "cuff_systolic",
    "cuff_diastolic",
    "venous_pressure",
    "lactate",
    "ferritin",
    "tobacco",
    "smoker",
)

# Chart items that map to a concept even if the dictionary does not list them.
BUILT_IN_ITEMS = {227687: "tobacco", 225108: "tobacco"}

# Item ID of each procedure whose first occurrence is recorded in the panel.
PROCEDURE_ITEMS = {
    "intubation": 224385,
    "invasive_ventilation": 225792,
    "noninvasive_ventilation": 225794,
    "ecmo": 224660,
}

# ICD-9 codes for each comorbidity, without the decimal point.
COMORBIDITY_CODES = {
    "chronic_kidney_disease": ("5851", "5852", "5853", "5854", "5855", "5859"),
    "obesity": ("27800", "27801"),
    "rheumatologic_disorder": ("7290",),
    "heart_disease": ("4292", "4299"),
    "asthma": (
        "49300",
        "49301",
        "49302",
        "49310",
        "49311",
        "49312",
        "49320",
        "49321",
        "49322",
        "49381",
        "49382",
        "49390",
        "49391",
        "49392",
    ),
}

# Measured once or twice per stay, but treated as constant throughout it.
BODY_MEASUREMENTS = ("weight_kg", "height_inches", "bmi")

# Comorbidity flags used as model features.
MODEL_FLAGS = ("chronic_kidney_disease", "obesity", "heart_disease", "asthma")

# Measurements required for a day to be included in the hospital cohort.
COHORT_MEASUREMENTS = (
    "creatinine",
    "hco3",
    "hr",
    "haemoglobin",
    "platelet_count",
    "potassium",
    "rr",
    "sodium",
    "weight_kg",
    "sao2",
)

# Input features of the hospital models, in vector order.
HOSPITAL_FEATURES = (
    "creatinine",
    "hco3",
    "hr",
    "haemoglobin",
    "platelet_count",
    "potassium",
    "rr",
    "sodium",
    "age",
    "gender",
    "chronic_kidney_disease",
    "obesity",
    "heart_disease",
    "asthma",
    "weight_kg",
    "sao2",
)

# Input features of the registry models, in vector order.
REGISTRY_FEATURES = (
    "creatinine",
    "haemoglobin",
    "platelet_count",
    "age",
    "gender",
    "chronic_kidney_disease",
    "obesity",
    "heart_disease",
    "asthma",
    "weight_kg",
    "sao2",
    "ph",
    "glucose",
    "systolic_pressure",
    "diastolic_pressure",
    "blood_urea_nitrogen",
)

# Features of the addition task: a digit, and a constant that distinguishes a real 0 from padding.
ADDITION_FEATURES = ("digit", "one")
