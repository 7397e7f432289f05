"""Clinical constants of the readmission study.

The operators are generic (they take column names); the values below are what
make them a study of emergency ICU readmissions.
"""

from __future__ import annotations

# Admission types that count as emergency admissions, matched exactly (case and
# spacing significant).
EMERGENCY_ADMISSION_TYPES = (
    "AMBULATORY OBSERVATION",
    "DIRECT EMER.",
    "URGENT",
    "EW EMER.",
    "DIRECT OBSERVATION",
    "EU OBSERVATION",
    "OBSERVATION ADMIT",
)

# Readmission horizon in days: a next stay starting fewer than this many days
# after discharge is a readmission; a death this close after the last stay
# censors that stay's label.
HORIZON_DAYS = 30

# The eleven charted vital signs, in feature-table order.
VITALS = (
    "heart_rate", "sbp", "dbp", "mbp", "sbp_ni", "dbp_ni", "mbp_ni",
    "resp_rate", "temperature", "spo2", "glucose",
)

# The 25 first-day laboratory analytes, each stored as <name>_min and
# <name>_max, in feature-table order.
LABS = (
    "hemoglobin", "platelets", "wbc", "albumin", "aniongap", "bicarbonate",
    "bun", "calcium", "chloride", "creatinine", "glucose", "sodium",
    "potassium", "d_dimer", "inr", "alt", "alp", "ast", "amylase",
    "bilirubin_total", "bilirubin_direct", "bilirubin_indirect", "ck_cpk",
    "ck_mb", "ggt",
)

# Timed and first-day severity scores kept in the long score_events table:
# output column -> score_name value.
EVENT_SCORES = {
    "sofa": "sofa_24hours",
    "gcs": "gcs",
    "aki_stage": "aki_stage_smoothed",
    "apsiii": "apsiii",
    "lods": "lods",
}

# Severity columns of the feature table, in feature-table order.
FEATURE_SCORES = ("oasis", "sofa", "gcs", "apsiii", "lods", "aki_stage")

# Race text -> ethnicity group, 33 entries. Values outside the table (and case
# or spacing variants) have no group.
RACE_TO_ETHNICITY = {
    "BLACK/AFRICAN AMERICAN": "BLACK",
    "HISPANIC OR LATINO": "HISPANIC",
    "WHITE": "WHITE",
    "UNKNOWN": "OTHER",
    "WHITE - BRAZILIAN": "WHITE",
    "OTHER": "OTHER",
    "HISPANIC/LATINO - PUERTO RICAN": "HISPANIC",
    "ASIAN - SOUTH EAST ASIAN": "ASIAN",
    "BLACK/CAPE VERDEAN": "BLACK",
    "WHITE - EASTERN EUROPEAN": "WHITE",
    "WHITE - OTHER EUROPEAN": "WHITE",
    "HISPANIC/LATINO - CUBAN": "HISPANIC",
    "UNABLE TO OBTAIN": "OTHER",
    "BLACK/CARIBBEAN ISLAND": "BLACK",
    "WHITE - RUSSIAN": "WHITE",
    "ASIAN": "ASIAN",
    "ASIAN - ASIAN INDIAN": "ASIAN",
    "PATIENT DECLINED TO ANSWER": "OTHER",
    "BLACK/AFRICAN": "BLACK",
    "ASIAN - CHINESE": "ASIAN",
    "MULTIPLE RACE/ETHNICITY": "OTHER",
    "HISPANIC/LATINO - SALVADORAN": "HISPANIC",
    "HISPANIC/LATINO - HONDURAN": "HISPANIC",
    "NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER": "OTHER",
    "HISPANIC/LATINO - DOMINICAN": "HISPANIC",
    "HISPANIC/LATINO - COLUMBIAN": "HISPANIC",
    "AMERICAN INDIAN/ALASKA NATIVE": "OTHER",
    "PORTUGUESE": "WHITE",
    "HISPANIC/LATINO - GUATEMALAN": "HISPANIC",
    "SOUTH AMERICAN": "HISPANIC",
    "HISPANIC/LATINO - CENTRAL AMERICAN": "HISPANIC",
    "HISPANIC/LATINO - MEXICAN": "HISPANIC",
    "ASIAN - KOREAN": "ASIAN",
}

# Care unit used by the unit-restricted cohort by default.
DEFAULT_CARE_UNIT = "Medical Intensive Care Unit (MICU)"

# Readmission-rate breakdowns of the feature table: (feature, column, grouping).
# Grouping is "value" (each distinct value), "ceiling" (each rounded-up value)
# or a list of right-closed bin edges applied to rounded-up values.
RATE_BREAKDOWNS = (
    ("age", "age", "value"),
    ("sofa", "sofa", "ceiling"),
    ("gcs", "gcs", [4, 8, 12, 15]),
    ("avg_heart_rate", "avg_heart_rate", [60, 100, 140]),
    ("avg_sbp", "avg_sbp", [40, 80, 140, 160]),
    ("los", "los", [1, 3, 5, 7, 10, 15]),
    ("charlson", "charlson", [1, 3, 5, 7, 10, 15]),
    ("bmi", "bmi", [18.5, 25, 30, 35, 40]),
    ("ethnicity", "ethnicity", "value"),
    ("insurance", "insurance", "value"),
    ("gender", "gender", "value"),
    ("age_group", "age", list(range(5, 90, 5))),
)

# Fixed bin count of the age histogram.
AGE_HISTOGRAM_BINS = 73

# Number of grid points of every kernel density curve.
DENSITY_GRID_POINTS = 200
