"""Column definitions for raw student records, derived features and predicted outcomes."""

# Raw column names in file order, mapped to their headers in delimited files.
RAW_HEADERS = {
    "marital_status": "Marital status",
    "application_mode": "Application mode",
    "application_order": "Application order",
    "course": "Course",
    "daytime": "Daytime/evening attendance",
    "prev_qualification": "Previous qualification",
    "prev_grade": "Previous qualification (grade)",
    "nationality": "Nacionality",
    "mother_qualification": "Mother's qualification",
    "father_qualification": "Father's qualification",
    "mother_occupation": "Mother's occupation",
    "father_occupation": "Father's occupation",
    "admission_grade": "Admission grade",
    "displaced": "Displaced",
    "special_needs": "Educational special needs",
    "debtor": "Debtor",
    "tuition_paid": "Tuition fees up to date",
    "gender": "Gender",
    "scholarship": "Scholarship holder",
    "age": "Age at enrollment",
    "international": "International",
    "s1_credited": "Curricular units 1st sem (credited)",
    "s1_enrolled": "Curricular units 1st sem (enrolled)",
    "s1_evaluations": "Curricular units 1st sem (evaluations)",
    "s1_approved": "Curricular units 1st sem (approved)",
    "s1_grade": "Curricular units 1st sem (grade)",
    "s1_unevaluated": "Curricular units 1st sem (without evaluations)",
    "s2_credited": "Curricular units 2nd sem (credited)",
    "s2_enrolled": "Curricular units 2nd sem (enrolled)",
    "s2_evaluations": "Curricular units 2nd sem (evaluations)",
    "s2_approved": "Curricular units 2nd sem (approved)",
    "s2_grade": "Curricular units 2nd sem (grade)",
    "s2_unevaluated": "Curricular units 2nd sem (without evaluations)",
    "unemployment_rate": "Unemployment rate",
    "inflation_rate": "Inflation rate",
    "gdp": "GDP",
}
RAW_COLUMNS = tuple(RAW_HEADERS)

GRADE_COLUMNS = ("prev_grade", "admission_grade", "s1_grade", "s2_grade")
RATE_COLUMNS = ("unemployment_rate", "inflation_rate", "gdp")
INTEGER_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in GRADE_COLUMNS + RATE_COLUMNS
)

# Required flags: a raw record missing any of these cannot be used for scoring or training.
FLAG_COLUMNS = ("debtor", "tuition_paid", "scholarship")

# These counts are replaced by the derived ratio and trend features.
UNIT_COUNT_COLUMNS = (
    "s1_enrolled",
    "s1_evaluations",
    "s1_approved",
    "s2_enrolled",
    "s2_evaluations",
    "s2_approved",
)
TREND_FEATURES = ("approval_trend", "enrollment_trend")
DERIVED_FEATURES = (
    "approval_ratio_1st",
    "approval_ratio_2nd",
    *TREND_FEATURES,
    "evaluation_ratio_1st",
    "evaluation_ratio_2nd",
)
FEATURES = (
    tuple(name for name in RAW_COLUMNS if name not in UNIT_COUNT_COLUMNS)
    + DERIVED_FEATURES
)
INTEGER_FEATURES = tuple(
    name for name in FEATURES if name in INTEGER_COLUMNS + TREND_FEATURES
)

# File headers for all known columns. Derived features use their column name as the header.
HEADERS = {
    **RAW_HEADERS,
    **{name: name for name in DERIVED_FEATURES},
    "target": "Target",
}

# Class labels ordered by code, the at-risk class, and the probability threshold for flagging it.
CLASSES = ("Dropout", "Enrolled", "Graduate")
RISK_CLASS = "Dropout"
RISK_THRESHOLD = 0.60

PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)
PREDICTION_COLUMNS = ("predicted_outcome", *PROBABILITY_COLUMNS, "risk_flag")

# Headers for the prediction columns in delimited files.
PREDICTION_HEADERS = (
    "PredictedOutcome",
    *(f"P({name})" for name in CLASSES),
    "DropoutRiskFlag",
)
