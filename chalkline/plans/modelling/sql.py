"""DuckDB reference queries used to test the feature engineering jobs."""

from chalkline.columns import FEATURES, CATEGORICAL_FEATURES, MEASURED_FEATURES
from chalkline.functions.sql import expand_template, number, parse_censored_number

_WITH_TARGET = f"""
    SELECT *, {parse_censored_number("pct_ccr")} AS target FROM cohort_years WHERE target IS NOT NULL"""

READINESS_TARGETS = f"""
    SELECT row_id, school_year, school_code, target, regexp_matches(pct_ccr, '[<>]') AS censored
    FROM ({_WITH_TARGET})"""

_LABEL_INDEX = """
    coalesce((SELECT label_index FROM labels WHERE feature = '@' AND label = r.@),
             (SELECT count(*) FROM labels WHERE feature = '@'))::INTEGER AS @_index"""

_ENCODED = f"""
    WITH labelled AS (
        SELECT row_id, school_year, school_code, target,
               {expand_template(f"{number('@')} AS @", MEASURED_FEATURES)},
               {expand_template("coalesce(@, '') AS @", CATEGORICAL_FEATURES)}
        FROM ({_WITH_TARGET}) WHERE school_year BETWEEN 2021 AND 2024),
    training AS (FROM labelled WHERE school_year <= 2023),
    labels AS (
        SELECT feature, label, count(*) AS label_count,
               (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INTEGER
                   AS label_index
        FROM training UNPIVOT (label FOR feature IN ({expand_template("@", CATEGORICAL_FEATURES)}))
        GROUP BY feature, label),
    encoded AS (
        SELECT row_id, school_year, school_code, target,
               {expand_template("coalesce(r.@, (SELECT avg(@) FROM training), 0) AS @", MEASURED_FEATURES)},
               {expand_template("(r.@ IS NULL)::INTEGER", MEASURED_FEATURES, " + ")} AS imputed_cells,
               {expand_template(_LABEL_INDEX, CATEGORICAL_FEATURES)}
        FROM labelled r)"""

LABEL_DICTIONARIES = f"{_ENCODED} SELECT * FROM labels"

LATEST_LABEL_INDEXES = f"""{_ENCODED}
    SELECT row_id, {expand_template("@_index", CATEGORICAL_FEATURES)} FROM encoded WHERE school_year = 2024"""

_SAVED_LABELS = """
    SELECT '@' AS feature, unnest(@_labels) AS label,
           unnest(range(len(@_labels)))::INTEGER AS saved_index
    FROM saved_models WHERE model_id = (SELECT max(model_id) FROM saved_models)"""

LABEL_DRIFT = f"""{_ENCODED}
    SELECT feature, label, coalesce(label_count, 0) AS label_count, label_index AS rebuilt_index,
           saved_index,
           CASE WHEN saved_index IS NULL THEN 'new' WHEN label_index IS NULL THEN 'gone'
                WHEN saved_index = label_index THEN 'same' ELSE 'moved' END AS status
    FROM labels
    FULL JOIN ({expand_template(_SAVED_LABELS, CATEGORICAL_FEATURES, " UNION ALL ")}) USING (feature, label)"""

IMPUTED_FEATURES = f"""{_ENCODED}
    SELECT row_id, school_year, {expand_template("@", MEASURED_FEATURES)}, imputed_cells FROM encoded"""

FEATURE_VECTORS = f"""{_ENCODED}
    SELECT row_id, school_year, school_code,
           [school_year, {expand_template("@", MEASURED_FEATURES)}, {expand_template("@_index", CATEGORICAL_FEATURES)}]
               ::DOUBLE[] AS features,
           target
    FROM encoded"""

_TIME_STEP = """coalesce(arg_max(features, row_id) FILTER (school_year = @),
                    [0::DOUBLE FOR i IN range(13)]) AS step_@"""

SCHOOL_SEQUENCES = f"""
    SELECT school_code, {expand_template(_TIME_STEP, ("2021", "2022", "2023"))},
           last(target ORDER BY school_year, row_id) AS target
    FROM ({FEATURE_VECTORS})
    WHERE school_year <= 2023 AND school_code IS NOT NULL GROUP BY school_code"""

_STATISTICS = f"""
    WITH sequences AS ({SCHOOL_SEQUENCES}),
    steps AS (
        SELECT school_code, target, unnest([2021, 2022, 2023]) AS school_year,
               unnest([step_2021, step_2022, step_2023]) AS step
        FROM sequences),
    cells AS (SELECT *, unnest(range(13)) AS feature_index, unnest(step) AS x FROM steps),
    statistics AS (
        SELECT feature_index::INTEGER AS feature_index,
               [{expand_template("'@'", FEATURES)}, 'pct_ccr'][feature_index + 1] AS feature,
               avg(x) AS mean_value, stddev_pop(x) + 1e-8 AS std_value
        FROM (SELECT feature_index, x FROM cells UNION ALL SELECT 13, target FROM sequences)
        GROUP BY ALL)"""

SCALER_STATISTICS = f"{_STATISTICS} SELECT * FROM statistics"

SCALED_SEQUENCES = f"""{_STATISTICS}
    SELECT school_code, school_year, step[1] = 0 AS padded,
           list((x - f.mean_value) / f.std_value ORDER BY f.feature_index) AS scaled_features,
           (target - t.mean_value) / t.std_value AS scaled_target, target AS restored_target
    FROM cells c JOIN statistics f ON f.feature_index = c.feature_index
    JOIN statistics t ON t.feature_index = 13
    GROUP BY ALL"""
