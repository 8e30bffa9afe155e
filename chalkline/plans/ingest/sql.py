"""DuckDB reference queries that define the expected output of the ingest jobs in tests."""

from chalkline.columns import (
    CRIME_COLUMNS,
    MEASURED_FEATURES,
    MEASURES,
    MERGED_COLUMNS,
    RATIO_COLUMNS,
    RESULT_COLUMNS,
)
from chalkline.functions.sql import (
    parse_digits,
    expand_template,
    number,
    trim_whitespace,
    parse_censored_number,
)
from chalkline.sources.headers import CRIME_HEADERS, DIRECTORY_HEADERS, RESULT_HEADERS

_YEAR = "TRY_CAST(regexp_extract(file_name, '[0-9]{4}') AS INTEGER)"
_RESULT_HEADER_NAMES = (
    rf"regexp_split_to_array({trim_whitespace('line')}, '[ \t\r\n]+')[1:15]"
)
_CSV_FIELD = """("([^"]|"")*"|[^",][^,]*|)"""
_CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD},)+') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)
    ] END"""
_RATIO = f"""CASE school_year
    {" ".join(f"WHEN {year} THEN {column}" for year, column in RATIO_COLUMNS.items())} END"""


def _parse_lines_sql(
    table: str,
    headers: dict[str, str],
    header_expr: str,
    fields_expr: str,
    predicate: str,
) -> str:
    select_exprs = []
    for column in dict.fromkeys(headers.values()):
        header_aliases = expand_template(
            "'@'", (name for name in headers if headers[name] == column)
        )
        index_expr = f"list_max([i FOR i IN range(1, len(names) + 1) IF names[i] IN ({header_aliases})])"
        select_exprs.append(f"nullif(fields[{index_expr}], '') AS {column}")
    return rf"""
        WITH lines AS (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM {table}),
        heads AS (SELECT file_name, {header_expr} AS names FROM lines WHERE line_no = 1),
        body AS (SELECT *, {fields_expr} AS fields FROM lines WHERE line_no > 1 AND line != '')
        SELECT file_name, line_no, {", ".join(select_exprs)}
        FROM body JOIN heads USING (file_name) WHERE {predicate}"""


def _latest_entries_sql(directory: str, order_by: str = "entry_id DESC") -> str:
    return f"""
        SELECT *, lower(school_name) AS name FROM {directory} WHERE school_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lower(school_name) ORDER BY {order_by}) = 1"""


def _merge_sql(
    id_cols: str, results_sql: str, entries_sql: str, reports_sql: str
) -> str:
    return f"""
        WITH located AS (
            SELECT r.* REPLACE (lower(r.school_name) AS school_name),
                   if(e.name IS NULL, 'Not Found', county_name) AS county,
                   if(e.name IS NULL, 'Not Found', {_RATIO}) AS ratio,
                   if(e.name IS NULL, 'not found', lower(e.city)) AS city
            FROM ({results_sql}) r LEFT JOIN ({entries_sql}) e ON lower(r.school_name) = e.name)
        SELECT {id_cols}, school_year, {expand_template("@", RESULT_COLUMNS)}, county, ratio, city,
               lower(area_name) AS area_name, area_type, {expand_template("@", CRIME_COLUMNS)}
        FROM located LEFT JOIN ({reports_sql}) c ON crime_year = school_year
             AND lower(c.area_name) = if(city = 'port averly', 'averly-tressick', city)"""


CONVERTED_RESULTS = f"""
    SELECT file_name, line_no, {_YEAR} AS school_year, {expand_template("@", RESULT_COLUMNS)}
    FROM ({_parse_lines_sql("result_lines", RESULT_HEADERS, _RESULT_HEADER_NAMES, "string_split(line, chr(9))",
                   "len(fields) >= 13")})
    WHERE school_year IS NOT NULL"""

DIRECTORY_ENTRIES = _parse_lines_sql(
    "directory_lines",
    DIRECTORY_HEADERS,
    _CSV_FIELDS,
    _CSV_FIELDS,
    "len(fields) <= len(names)",
)

_CRIME_HEADER_NAMES = f"[{trim_whitespace('n')} FOR n IN string_split(line, ';')]"

CONVERTED_REPORTS = f"""
    SELECT * REPLACE (CASE WHEN regexp_full_match(crime_year, '[0-9]{{4}}')
                           THEN TRY_CAST(crime_year AS INTEGER) END AS crime_year)
    FROM ({_parse_lines_sql("crime_lines", CRIME_HEADERS, _CRIME_HEADER_NAMES, "string_split(line, ';')",
                   "len(fields) = len(names)")})"""

HEADER_CHECKS = f"""
    WITH files AS (
        SELECT file_name, {_YEAR} AS school_year,
               coalesce(max(raw_line) FILTER (line_no = 1), '') AS line,
               count(*) FILTER (line_no > 1) AS data_lines,
               count(*) FILTER (line_no > 1 AND len(string_split(raw_line, chr(9))) < 13)
                   AS short_lines
        FROM result_lines GROUP BY file_name)
    SELECT file_name, school_year,
           coalesce(array_to_string([
               name FOR name IN ['grade', 'grade_span', 'name', 'pct_ccr', 'pct_l3', 'pct_l4',
                                 'pct_l5', 'subgroup', 'subject', 'type']
               IF NOT list_contains({_RESULT_HEADER_NAMES}, name)], ','), '') AS missing_columns,
           school_year IS NOT NULL AND missing_columns = '' AS accepted, data_lines, short_lines
    FROM files"""

_RESULTS_WITH_YEAR = f"""
    SELECT *, {_YEAR} AS school_year FROM school_results
    WHERE file_name LIKE '%.csv' AND school_year IS NOT NULL"""

MERGED_WITH_DUPLICATES = _merge_sql(
    "row_id, report_id",
    _RESULTS_WITH_YEAR,
    _latest_entries_sql("school_directory"),
    "FROM crime_reports",
)

MERGED_RESULTS = f"""
    SELECT * EXCLUDE (copies)
    FROM (SELECT *, count(*) AS copies FROM ({MERGED_WITH_DUPLICATES}) GROUP BY ALL) WHERE copies = 1"""

MERGED_SOURCE_FILES = _merge_sql(
    "file_name, line_no, crime_file, crime_line",
    CONVERTED_RESULTS,
    _latest_entries_sql(f"({DIRECTORY_ENTRIES})", "file_name DESC, line_no DESC"),
    f"SELECT * RENAME (file_name AS crime_file, line_no AS crime_line) FROM ({CONVERTED_REPORTS})",
)

COHORT_HISTORY = f"""
    SELECT row_number() OVER (ORDER BY school_year, file_name, line_no, crime_file, crime_line)
               AS row_id,
           school_year, {expand_template("@", RESULT_COLUMNS)}, county, ratio, city, area_name, area_type,
           if(crime_line IS NULL, NULL, school_year) AS crime_year, {expand_template("@", CRIME_COLUMNS)}
    FROM ({MERGED_SOURCE_FILES})"""

FULL_HISTORY = "SELECT * FROM cohort_years"

COUNTY_SNAPSHOT = f"""
    SELECT row_id, file_name, school_code, lower(r.school_name) AS school_name, pct_ccr,
           if(e.name IS NULL, 'Not Found', county_name) AS county,
           if(e.name IS NULL, 'Not Found', ratio_2024_25) AS ratio,
           if(e.name IS NULL, 'Not Found', e.city) AS city, e.name IS NOT NULL AS matched
    FROM school_results r
    LEFT JOIN ({_latest_entries_sql("school_directory")}) e ON lower(r.school_name) = e.name"""

YEARLY_PUPIL_RATIOS = f"""
    SELECT name AS school_name, school_year,
           school_year || '-' || right((school_year + 1)::VARCHAR, 2) AS academic_year,
           {_RATIO} AS ratio_text, {number("ratio_text")} AS ratio
    FROM (SELECT *, unnest(range(2017, 2025))::INTEGER AS school_year
          FROM ({_latest_entries_sql("school_directory")}))"""

_STRING_COLUMNS = [
    name for name in RESULT_COLUMNS + MERGED_COLUMNS if name not in MEASURED_FEATURES
]

TYPED_HISTORY = f"""
    SELECT * EXCLUDE (crime_year) REPLACE (
        {expand_template(f"{number('@')} AS @", MEASURED_FEATURES)}, {expand_template("nullif(@, '') AS @", _STRING_COLUMNS)})
    FROM cohort_years WHERE school_year BETWEEN 2021 AND 2024"""

MUNICIPAL_COUNTS = f"""
    SELECT school_year, count(*) AS total_rows,
           count(*) FILTER (trim(area_type, ' ') = 'Municipality') AS municipal_rows,
           count(*) FILTER (area_type = 'Municipality'
               AND {expand_template(f"{number('@')} IS NOT NULL", MEASURED_FEATURES, " AND ")}
               AND {expand_template("@ != ''", (n for n in _STRING_COLUMNS if n not in ("pct_l1", "pct_l2")), " AND ")}
           ) AS complete_rows
    FROM cohort_years WHERE school_year BETWEEN 2021 AND 2024 GROUP BY school_year"""

YEARLY_AREA_TYPES = """
    SELECT school_year, area_type, count(*) AS row_count FROM cohort_years GROUP BY ALL"""

_MEASURE_PROFILE = f"""
    SELECT school_year, '@' AS measure, count(*) AS cells, count(*) - count(@) AS null_cells,
           count({number("@")}) AS plain_numbers, count({parse_censored_number("@")}) AS unmarked_numbers,
           count({parse_digits("@")}) AS digit_numbers,
           count(*) FILTER ({number("@")} != {parse_digits("@")}) AS distorted
    FROM cohort_years GROUP BY school_year"""

NUMERIC_CELL_PROFILE = expand_template(_MEASURE_PROFILE, MEASURES, " UNION ALL ")

_MATCH_STATUS = "CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'duplicate' END AS status"

CRIME_MATCHES = f"""
    SELECT *, {_MATCH_STATUS} FROM (
        SELECT city, entries, count(report_id) AS matches
        FROM (SELECT lower(city) AS city, count(*) AS entries FROM school_directory
              WHERE city IS NOT NULL GROUP BY 1)
        LEFT JOIN (FROM crime_reports WHERE crime_year = 2024)
             ON lower(area_name) = if(city = 'port averly', 'averly-tressick', city)
        GROUP BY ALL)"""

DIRECTORY_MATCHES = f"""
    SELECT *, {_MATCH_STATUS} FROM (
        SELECT name AS school_name, result_rows, school_codes, count(entry_id) AS matches,
               count(DISTINCT county_name) AS counties
        FROM (SELECT lower(school_name) AS name, count(*) AS result_rows,
                     count(DISTINCT school_code) AS school_codes
              FROM school_results WHERE school_name IS NOT NULL GROUP BY 1)
        LEFT JOIN school_directory d ON lower(d.school_name) = name
        GROUP BY ALL)"""

COUNTY_PROMPTS = """
    SELECT DISTINCT school_name,
           school_name || ' belongs to what county in North Carolina?' AS prompt,
           array_to_string(list_reverse(regexp_extract_all(prompt, '(?s).')), '') AS reply
    FROM school_results WHERE school_name IS NOT NULL"""

_BEFORE_COLON = "regexp_extract(reply, '(?s)^(.*):([^:]*)$', 1)"
_AFTER_COLON = "regexp_extract(reply, '(?s)^(.*):([^:]*)$', 2)"

PARSED_REPLIES = f"""
    SELECT reply_id, school_name, nullif({trim_whitespace(_BEFORE_COLON)}, '') AS parsed_name,
           nullif({trim_whitespace(_AFTER_COLON)}, '') AS county,
           coalesce(lower(parsed_name) = lower({trim_whitespace("school_name")}), false) AS name_matches
    FROM county_replies"""

SCHOOL_COUNTIES = f"""
    WITH replied AS (
        SELECT lower(school_name) AS name, arg_max(county, reply_id) AS reply_county
        FROM ({PARSED_REPLIES}) WHERE name_matches AND county IS NOT NULL GROUP BY 1)
    SELECT name AS school_name, coalesce(county_name, reply_county) AS county,
           CASE WHEN county_name IS NOT NULL THEN 'directory'
                WHEN reply_county IS NOT NULL THEN 'reply' ELSE 'none' END AS origin
    FROM (SELECT DISTINCT lower(school_name) AS name FROM school_results WHERE name IS NOT NULL)
    LEFT JOIN ({_latest_entries_sql("school_directory")}) USING (name) LEFT JOIN replied USING (name)"""

UNREPEATED_RESULTS = f"""
    SELECT * FROM school_results
    QUALIFY count(*) OVER (PARTITION BY file_name, {expand_template("@", RESULT_COLUMNS)}) = 1"""

_RESULT_KEY = (
    "school_year",
    "school_code",
    "subject",
    "grade",
    "test_type",
    "subgroup",
)

CURRENT_RESULTS = f"""
    SELECT school_year, row_id, {expand_template("@", RESULT_COLUMNS)} FROM ({_RESULTS_WITH_YEAR})
    WHERE {expand_template("@ IS NOT NULL", _RESULT_KEY, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY {expand_template("@", _RESULT_KEY)} ORDER BY row_id DESC) = 1"""

CURRENT_REPORTS = f"""
    SELECT lower(c.area_name) AS area_name, area_type, crime_year, report_id,
           {expand_template("@", CRIME_COLUMNS)}
    FROM crime_reports c
    WHERE c.area_name IS NOT NULL AND area_type IS NOT NULL AND crime_year IS NOT NULL
    QUALIFY report_id = max(report_id)
        OVER (PARTITION BY lower(c.area_name), area_type, crime_year)"""
