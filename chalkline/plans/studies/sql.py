"""DuckDB reference queries used to test the study jobs."""

from collections.abc import Iterable
from itertools import product

from chalkline.columns import CRIME_MEASURES, EDUCATION_MEASURES, MEASURES
from chalkline.functions.sql import parse_digits, expand_template, pearson

_ALL_PAIRS = list(product(MEASURES, MEASURES))
_EDUCATION_CRIME = list(product(EDUCATION_MEASURES, CRIME_MEASURES))
_KEY_PAIRS = [
    ("ratio", "pct_ccr"),
    ("ratio", "pct_l3"),
    ("ratio", "motor_vehicle_theft"),
    ("pct_l3", "larceny_theft"),
    ("pct_l3", "violent_crime_total"),
]


def _filtered_rows_sql(condition: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT row_id, school_year, school_name, grade_span, subject, area_type,
                   {expand_template(f"{parse_digits('@')} AS @", MEASURES)}
            FROM cohort_years WHERE test_type = 'ALL' AND {condition})
        WHERE {expand_template("@ IS NOT NULL", MEASURES, " AND ")}"""


def _correlations_sql(
    source_sql: str, group_by: str, pairs: Iterable[tuple[str, str]], min_rows: int = 3
) -> str:
    corr_structs = ", ".join(
        f"{{measure_x: '{x}', measure_y: '{y}', n: count(*), r: {pearson(x, y)}}}"
        for x, y in pairs
    )
    return f"""
        SELECT {group_by}, unnest([{corr_structs}], recursive := true) FROM ({source_sql})
        WHERE {expand_template("@ IS NOT NULL", group_by.split(", "), " AND ")}
        GROUP BY {group_by} HAVING count(*) >= {min_rows}"""


def _pair_correlations_sql(
    source_sql: str, group_by: str, pairs: Iterable[tuple[str, str]], min_rows: int = 3
) -> str:
    return f"""
        SELECT {group_by}, measure_x || ' vs ' || measure_y AS pair, n, r
        FROM ({_correlations_sql(source_sql, group_by, pairs, min_rows)})"""


def _impact_sql(source_sql: str, group_by: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {group_by}, measure_y AS crime, avg(abs(r)) AS avg_abs_correlation {extra_columns}
        FROM ({_correlations_sql(source_sql, group_by, _EDUCATION_CRIME)}) GROUP BY ALL"""


ANALYSIS_ROWS = _filtered_rows_sql("subgroup = 'ALL' AND grade = 'ALL'")

_YEARLY_ROWS = f"{ANALYSIS_ROWS} AND area_type = 'Municipality'"

YEARLY_MATRICES = _correlations_sql(_YEARLY_ROWS, "school_year", _ALL_PAIRS, min_rows=1)

YEARLY_KEY_PAIRS = _pair_correlations_sql(
    _YEARLY_ROWS, "school_year", _KEY_PAIRS, min_rows=1
)

KEY_PAIR_TREND = f"""
    SELECT school_year, {", ".join(f"{pearson(x, y)} AS {x}_vs_{y}" for x, y in _KEY_PAIRS)}
    FROM ({_YEARLY_ROWS}) GROUP BY school_year"""

_MUNICIPAL_ROWS = _filtered_rows_sql("area_type = 'Municipality'")

SPAN_CORRELATIONS = f"""
    SELECT subject, grade_span, measure_y AS crime, measure_x AS edu_metric, n, r
    FROM ({_correlations_sql(_MUNICIPAL_ROWS, "subject, grade_span", _EDUCATION_CRIME)})"""

SPAN_MATRICES = _correlations_sql(_MUNICIPAL_ROWS, "grade_span", _ALL_PAIRS)

SPAN_IMPACT = f"""
    SELECT subject, grade_span,
           {expand_template("max(avg_abs_correlation) FILTER (crime = '@') AS @", CRIME_MEASURES)}
    FROM ({_impact_sql(_MUNICIPAL_ROWS, "subject, grade_span")})
    GROUP BY ALL HAVING count(avg_abs_correlation) > 0"""

_ROWS_WITH_AREA_TYPE = _filtered_rows_sql("area_type IS NOT NULL")

AREA_TYPE_PAIRS = _pair_correlations_sql(
    _ROWS_WITH_AREA_TYPE, "area_type, grade_span, subject", _EDUCATION_CRIME
)

AREA_TYPE_MATRICES = _correlations_sql(
    _ROWS_WITH_AREA_TYPE, "area_type, grade_span", _ALL_PAIRS
)

AREA_TYPE_IMPACT = _impact_sql(
    _ROWS_WITH_AREA_TYPE,
    "area_type, subject, grade_span",
    ", count(r)::INTEGER AS defined_pairs",
)

RATE_AND_IMPACT = f"""
    WITH rates AS (
        SELECT area_type, grade_span, crime, avg(level) AS avg_crime_rate
        FROM ({_ROWS_WITH_AREA_TYPE}) UNPIVOT (level FOR crime IN ({expand_template("@", CRIME_MEASURES)})) GROUP BY ALL)
    SELECT area_type, grade_span, crime, avg_crime_rate, avg_abs_correlation
    FROM rates NATURAL JOIN ({_impact_sql(_ROWS_WITH_AREA_TYPE, "area_type, grade_span")})"""

HIGHEST_CRIME_SCHOOLS = f"""
    SELECT area_type, crime,
           (row_number() OVER (PARTITION BY area_type, crime
                               ORDER BY avg(level) DESC, school_name))::INTEGER AS place,
           school_name, avg(level) AS avg_crime_rate, count(*) AS n
    FROM ({_ROWS_WITH_AREA_TYPE}) UNPIVOT (level FOR crime IN ({expand_template("@", CRIME_MEASURES)}))
    WHERE school_name IS NOT NULL
    GROUP BY area_type, crime, school_name HAVING n >= 3 QUALIFY place <= 20"""

HIGHEST_CRIME_OVERLAY = f"""
    WITH listed AS (SELECT area_type, crime, school_name FROM ({HIGHEST_CRIME_SCHOOLS})),
    cells AS (FROM listed NATURAL JOIN ({_impact_sql(_ROWS_WITH_AREA_TYPE, "area_type, school_name, grade_span")}))
    SELECT area_type, crime, school_name, grade_span, avg_abs_correlation
    FROM listed NATURAL JOIN (SELECT DISTINCT area_type, crime, grade_span FROM cells)
    NATURAL LEFT JOIN cells"""

CRIME_SCORES = f"""
    SELECT *, row_number() OVER (PARTITION BY area_type ORDER BY total_crime, school_name) AS place
    FROM (SELECT area_type, school_name, count(*) AS n, {expand_template("avg(k.@) AS @", CRIME_MEASURES)},
                 {expand_template("avg(k.@)", CRIME_MEASURES, " + ")} AS total_crime
          FROM ({ANALYSIS_ROWS}) k WHERE area_type IS NOT NULL AND school_name IS NOT NULL
          GROUP BY area_type, school_name)"""

_COHORTS = f"""
    WITH scores AS ({CRIME_SCORES})
    SELECT *, 'Safest' AS cohort FROM scores WHERE place <= 10
    UNION ALL
    SELECT *, 'Most Dangerous' FROM scores
    QUALIFY place > count(*) OVER (PARTITION BY area_type) - 10"""

_COHORT_MEMBERS = f"""
    SELECT k.*, cohort FROM ({ANALYSIS_ROWS}) k JOIN ({_COHORTS}) USING (area_type, school_name)"""

COHORT_CRIME_LEVELS = f"""
    SELECT area_type, cohort, school_name, crime, avg_rate, total_crime
    FROM ({_COHORTS}) UNPIVOT (avg_rate FOR crime IN ({expand_template("@", CRIME_MEASURES)}))"""

COHORT_EDUCATION_MEANS = f"""
    SELECT area_type, edu_metric, avg(level) FILTER (cohort = 'Safest') AS safest,
           avg(level) FILTER (cohort = 'Most Dangerous') AS most_dangerous
    FROM ({_COHORT_MEMBERS}) UNPIVOT (level FOR edu_metric IN ({expand_template("@", EDUCATION_MEASURES)}))
    GROUP BY ALL"""

COHORT_IMPACT = _impact_sql(_COHORT_MEMBERS, "area_type, cohort, grade_span")

COHORT_PAIRS = _pair_correlations_sql(
    _COHORT_MEMBERS, "area_type, cohort, grade_span", _EDUCATION_CRIME
)

COHORT_MATRICES = _correlations_sql(_COHORT_MEMBERS, "area_type, cohort", _ALL_PAIRS)

_WITH_AREA_CLASS = f"""
    WITH kept AS ({ANALYSIS_ROWS}),
    classed AS (
        SELECT *, 'Counties' AS class FROM kept WHERE regexp_matches(area_type, '[Cc]ounty')
        UNION ALL
        SELECT *, 'Cities' FROM kept WHERE regexp_matches(area_type, '[Mm]unicipality|[Cc]ity'))
    SELECT * FROM classed WHERE (SELECT count(DISTINCT class) FROM classed) = 2"""

COUNTY_CITY_MEANS = f"""
    SELECT measure, avg(level) FILTER (class = 'Counties') AS counties_avg,
           avg(level) FILTER (class = 'Cities') AS cities_avg
    FROM ({_WITH_AREA_CLASS}) UNPIVOT (level FOR measure IN ({expand_template("@", MEASURES)})) GROUP BY measure"""

COUNTY_CITY_IMPACT = f"""
    SELECT crime, grade_span, max(avg_abs_correlation) FILTER (class = 'Counties') AS counties,
           max(avg_abs_correlation) FILTER (class = 'Cities') AS cities
    FROM ({_impact_sql(_WITH_AREA_CLASS, "class, grade_span")})
    GROUP BY ALL HAVING count(avg_abs_correlation) > 0"""
