"""DuckDB reference queries that compute the expected output of the streaming jobs in tests."""

from chalkline.functions.sql import ERROR_METRICS
from chalkline.plans.dashboard.sql import USABLE_PREDICTIONS
from chalkline.plans.ingest.sql import MERGED_WITH_DUPLICATES

MERGED_STREAM_RESULTS = f"""
    SELECT DISTINCT row_id, report_id, school_year, school_code, school_name, subject, grade,
           test_type, subgroup, pct_ccr, county, ratio, city, area_type, violent_crime_total,
           larceny_theft, motor_vehicle_theft
    FROM ({MERGED_WITH_DUPLICATES})"""

SUBGROUP_ERRORS = f"""
    SELECT subgroup, {ERROR_METRICS} FROM (SELECT DISTINCT * FROM ({USABLE_PREDICTIONS}))
    GROUP BY subgroup"""

LATEST_PREDICTIONS = f"""
    SELECT school_code, grade, subgroup, actual_pct_ccr, predicted_pct_ccr, residual,
           prediction_id, scored_at
    FROM ({USABLE_PREDICTIONS})
    WHERE school_code IS NOT NULL AND grade IS NOT NULL AND subgroup IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_code, grade, subgroup
                               ORDER BY scored_at DESC, prediction_id DESC) = 1"""
