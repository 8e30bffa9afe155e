"""Column names and year constants shared across jobs."""

RESULT_COLUMNS = (
    "school_code",
    "school_name",
    "grade_span",
    "subject",
    "grade",
    "test_type",
    "subgroup",
    "num_tested",
    "pct_notprof",
    "pct_l1",
    "pct_l2",
    "pct_l3",
    "pct_l4",
    "pct_l5",
    "pct_ccr",
    "pct_glp",
    "avg_score",
)

CRIME_COLUMNS = (
    "violent_crime_total",
    "murder",
    "rape",
    "robbery",
    "aggravated_assault",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "motor_vehicle_theft",
    "arson",
)

# Columns joined onto each result: three from the school directory, then the matching crime report.
MERGED_COLUMNS = ("county", "ratio", "city", "area_name", "area_type", *CRIME_COLUMNS)

# The directory's student-teacher ratio columns, keyed by the start of the academic year.
RATIO_COLUMNS = {
    year: f"ratio_{year}_{(year + 1) % 100:02d}" for year in range(2017, 2025)
}

# Marks a rollup row in the subject, grade, test_type and subgroup columns.
TOTAL_LABEL = "ALL"
MUNICIPALITY = "Municipality"

# Measures used in the correlation analyses.
CRIME_MEASURES = ("violent_crime_total", "larceny_theft", "motor_vehicle_theft")
EDUCATION_MEASURES = ("pct_ccr", "pct_l3", "pct_l4", "pct_l5", "ratio")
MEASURES = CRIME_MEASURES + EDUCATION_MEASURES

# Model features, in feature vector order, and the target:
# the percentage of students who are college and career ready.
MEASURED_FEATURES = (
    "ratio",
    "violent_crime_total",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "pct_notprof",
    "motor_vehicle_theft",
)
NUMERIC_FEATURES = ("school_year", *MEASURED_FEATURES)
CATEGORICAL_FEATURES = ("grade", "subgroup", "county", "city", "subject")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "pct_ccr"

# Predictions are made at the cohort grain.
COHORT_KEY = ("school_code", "grade", "subgroup")

TRAINING_YEARS = (2021, 2022, 2023)
LATEST_YEAR = 2024
MODEL_YEARS = (*TRAINING_YEARS, LATEST_YEAR)
