"""DuckDB reference queries that define the expected output of the dashboard jobs in tests."""

from chalkline.columns import CRIME_MEASURES, MEASURED_FEATURES
from chalkline.functions.sql import (
    ERROR_METRICS,
    parse_digits,
    expand_template,
    finite_or_null,
    number,
    pearson,
)

USABLE_PREDICTIONS = """
    SELECT *, actual_pct_ccr - predicted_pct_ccr AS residual FROM published_predictions
    WHERE isfinite(actual_pct_ccr) AND isfinite(predicted_pct_ccr)"""

_SCHOOLS = """
    SELECT * FROM cohort_years WHERE school_year = 2024 AND school_code IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY school_code)"""

FILTERED_PREDICTIONS = f"""
    SELECT * EXCLUDE (scored_at) FROM ({USABLE_PREDICTIONS})
    WHERE regexp_matches(school_code, 'a', 'i') AND grade IN ('ALL', '03', '04', '05', 'HS')
      AND residual BETWEEN -15 AND 15"""

FILTERED_ERRORS = f"""
    SELECT {ERROR_METRICS} FROM ({USABLE_PREDICTIONS})
    WHERE subgroup IN ('LOWINC', 'LANG', 'DISAB') HAVING n > 0"""

_CHOICES = "coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL), []) AS @s"

FILTER_OPTIONS = f"""
    SELECT count(*) AS prediction_rows, {expand_template(_CHOICES, ("grade", "subgroup"))},
           (SELECT floor(min(residual)) FROM ({USABLE_PREDICTIONS})) AS residual_low,
           (SELECT ceil(max(residual)) FROM ({USABLE_PREDICTIONS})) AS residual_high
    FROM published_predictions"""

SORTED_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY school_code NULLS LAST, grade NULLS LAST,
                                       subgroup NULLS LAST, prediction_id) AS place,
           *, actual_pct_ccr - predicted_pct_ccr AS residual
    FROM (SELECT DISTINCT prediction_id, school_code, grade, subgroup,
                 {expand_template(f"{finite_or_null('@')} AS @", ("actual_pct_ccr", "predicted_pct_ccr"))}
          FROM published_predictions)"""

LOWEST_RESIDUAL_SCHOOLS = f"""
    SELECT (row_number() OVER (ORDER BY avg(residual), school_name))::INTEGER AS place,
           school_name, avg(residual) AS mean_residual, count(*) AS n
    FROM ({USABLE_PREDICTIONS}) JOIN ({_SCHOOLS}) USING (school_code)
    WHERE school_name IS NOT NULL GROUP BY school_name QUALIFY place <= 5"""

HIGHEST_RESIDUAL_GROUPS = f"""
    SELECT variable,
           (row_number() OVER (PARTITION BY variable ORDER BY avg(residual) DESC, label))::INTEGER
               AS place,
           label, avg(residual) AS mean_residual, count(*) AS n
    FROM (SELECT residual, p.grade, p.subgroup, county, city
          FROM ({USABLE_PREDICTIONS}) p LEFT JOIN ({_SCHOOLS}) USING (school_code))
         UNPIVOT (label FOR variable IN (grade, subgroup, county, city))
    GROUP BY variable, label QUALIFY place <= 5"""

ERROR_BREAKDOWNS = f"""
    WITH usable AS ({USABLE_PREDICTIONS})
    SELECT 'cohort' AS breakdown, grade, subgroup, {ERROR_METRICS} FROM usable
        GROUP BY grade, subgroup
    UNION ALL SELECT 'grade', grade, NULL, {ERROR_METRICS} FROM usable GROUP BY grade
    UNION ALL SELECT 'subgroup', NULL, subgroup, {ERROR_METRICS} FROM usable GROUP BY subgroup
    UNION ALL SELECT 'overall', NULL, NULL, {ERROR_METRICS} FROM usable HAVING n > 0"""

RESIDUAL_CRIME_CORRELATIONS = f"""
    WITH crimes AS (
        SELECT school_code, {expand_template(f"{parse_digits('@')} AS @", CRIME_MEASURES)} FROM ({_SCHOOLS}))
    SELECT subgroup, crime, count(*) AS n, {pearson("residual", "level")} AS r
    FROM (FROM ({USABLE_PREDICTIONS}) JOIN crimes USING (school_code)
          WHERE subgroup IS NOT NULL AND {expand_template("@ IS NOT NULL", CRIME_MEASURES, " AND ")})
         UNPIVOT (level FOR crime IN ({expand_template("@", CRIME_MEASURES)}))
    GROUP BY subgroup, crime HAVING n >= 3"""

SCHOOL_PICKER = rf"""
    SELECT *,
           CASE WHEN regexp_matches(school_name, '[^ \t\r\n]')
                THEN school_code || ' — ' || school_name ELSE school_code END AS display_label,
           row_number() OVER (ORDER BY school_code) AS place
    FROM (SELECT school_code, school_name FROM ({_SCHOOLS})
          UNION
          SELECT school_code, '' FROM published_predictions
          WHERE school_code IS NOT NULL
            AND NOT EXISTS (FROM cohort_years WHERE school_year = 2024))"""

_FIELD = (
    f"coalesce({finite_or_null('r.@')}, {number('s.@')}, if('@' = 'ratio', 15, 0)) AS @"
)

COMPLETED_REQUESTS = f"""
    SELECT DISTINCT request_id, s.row_id IS NOT NULL AS school_found,
           coalesce(r.school_year, 2024) AS school_year, coalesce(r.county, s.county) AS county,
           coalesce(r.city, s.city) AS city, {expand_template(_FIELD, MEASURED_FEATURES)}
    FROM score_requests r LEFT JOIN ({_SCHOOLS}) s USING (school_code)"""
