"""DuckDB reference queries used to test the Spark panel and cohort profiling jobs."""

from itertools import product

from wardlens.plans.cohorts_sql import CLEAN_PANEL, MODEL_COHORT, REGISTRY_COHORT
from wardlens.plans.extraction_sql import STAY_SNAPSHOT
from wardlens.plans.model_inputs_sql import REGISTRY_STEPS, WINDOW_INPUTS
from wardlens.vocabulary import HOSPITAL_FEATURES, REGISTRY_FEATURES

_NOT_MEASURED = "hadm_id, subject_id, chartdate, admittime, diagnosis"


def binned_sql(values: str, bins: int, by: str = "feature") -> str:
    """Build SQL that adds each group's bounds (`lo`, `hi`) and an equal-width `bin` to `values`."""
    return f"""
    SELECT *,
           if(lo = hi, 0, least({bins - 1}, floor({bins} * (value - lo) / (hi - lo))))::INT AS bin
    FROM (
        SELECT *, min(value) OVER peers AS lo, max(value) OVER peers AS hi
        FROM ({values}) WINDOW peers AS (PARTITION BY {by})
    )"""


def _non_null_counts_sql(source: str, query: str) -> str:
    return f"""
    SELECT '{source}' AS source, column_name, non_null, n_rows,
           (row_number() OVER (ORDER BY non_null DESC, column_name))::INT AS fill_rank
    FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({query}))
        ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE non_null
    )"""


def _unpivot_features_sql(source: str, query: str, excluded_columns: str) -> str:
    return f"""
    SELECT '{source}' AS source, feature, outcome AS death, value FROM (
        UNPIVOT (SELECT death AS outcome, COLUMNS(* EXCLUDE ({excluded_columns}))::DOUBLE FROM ({query}))
        ON COLUMNS(* EXCLUDE outcome) INTO NAME feature VALUE value
    )"""


def _correlations_sql(cohort: str, query: str, names: tuple[str, ...]) -> str:
    entries = ", ".join(
        f"{{feature_a: '{a}', feature_b: '{b}', r: corr({a}, {b})}}"
        for a, b in product(names, repeat=2)
    )
    return f"""
    SELECT '{cohort}' AS cohort, feature_a, feature_b, if(isfinite(r), r, NULL) AS correlation
    FROM (SELECT unnest([{entries}], recursive := true) FROM ({query}))"""


CLASS_BALANCE = f"""
WITH cohort AS ({MODEL_COHORT}), members AS (
    SELECT 'panel_days' AS population, death, days_to_disch FROM ({CLEAN_PANEL})
    UNION ALL SELECT 'snapshot_stays', death, days_to_disch FROM ({STAY_SNAPSHOT})
    UNION ALL SELECT 'cohort_days', death, days_to_disch FROM cohort
    UNION ALL SELECT 'cohort_stays', max(death), max(days_to_disch) FROM cohort GROUP BY hadm_id
)
SELECT population, death, count(*) AS n, count(*) / sum(count(*)) OVER whole AS share,
       avg(days_to_disch) AS mean_days_to_disch
FROM members GROUP BY population, death WINDOW whole AS (PARTITION BY population)
"""

NON_NULL_COUNTS = f"{_non_null_counts_sql('panel', CLEAN_PANEL)} UNION ALL {_non_null_counts_sql('snapshot', STAY_SNAPSHOT)}"

_STATISTICS = """
count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value,
quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
n > 0 AND NOT (min_value = 0 AND max_value = 1) AS is_continuous
"""

DESCRIBE_FEATURES = f"""
WITH measured AS (SELECT COLUMNS(* EXCLUDE ({_NOT_MEASURED}))::DOUBLE FROM ({CLEAN_PANEL})),
never_empty AS (FROM measured UNION ALL BY NAME SELECT NULL::DOUBLE AS day)
SELECT feature, {_STATISTICS}
FROM never_empty UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))) GROUP BY feature
"""

DESCRIBE_REGISTRY_FEATURES = f"""
WITH vectors AS (
    SELECT [day::DOUBLE] || features AS vector FROM ({REGISTRY_STEPS}) WHERE split = 'train'
    UNION ALL SELECT []
)
SELECT feature, {_STATISTICS}
FROM (SELECT unnest({["day", *REGISTRY_FEATURES]}) AS feature, unnest(vector) AS value FROM vectors)
GROUP BY feature
"""

_TRIMMED_VALUES = f"""
FROM ({_unpivot_features_sql("panel", CLEAN_PANEL, _NOT_MEASURED)}
      UNION ALL {_unpivot_features_sql("snapshot", STAY_SNAPSHOT, _NOT_MEASURED + ", gender")})
WINDOW peers AS (PARTITION BY source, feature)
QUALIFY count(*) OVER peers > 1 AND NOT (min(value) OVER peers = 0 AND max(value) OVER peers = 1)
    AND (min(value) OVER peers = max(value) OVER peers
         OR abs(value - avg(value) OVER peers) <= 3 * stddev_samp(value) OVER peers)
"""

FEATURE_HISTOGRAM = f"""
SELECT source, feature, death, bin, lo, hi, count(*) AS n
FROM ({binned_sql(_TRIMMED_VALUES, 22, "source, feature")}) GROUP BY ALL
"""

_FIRST_STEP_VALUES = f"""
SELECT unnest({list(REGISTRY_FEATURES)}) AS feature, death, unnest(features) AS value
FROM ({REGISTRY_STEPS}) WHERE split = 'train' AND step = 1
"""

FIRST_STEP_HISTOGRAM = f"""
SELECT feature, death, bin, lo, hi, count(*) AS n_stays
FROM ({binned_sql(_FIRST_STEP_VALUES, 19)}) WHERE NOT (lo = 0 AND hi = 1) GROUP BY ALL
"""

DAY_HISTOGRAM = f"""
SELECT day, count(*) AS n_steps, count(DISTINCT hadm_id) AS n_stays
FROM ({REGISTRY_STEPS}) WHERE split = 'train' AND day < 50 GROUP BY ALL
"""

OUTCOMES_BY_LENGTH = f"""
SELECT length, length - 1 AS last_step_index, count(*) AS n_stays,
       count(*) FILTER (death = 1) AS deaths, count(*) FILTER (death = 0) AS discharges
FROM ({REGISTRY_STEPS}) WHERE split = 'train' AND step = 1 AND length < 50 GROUP BY ALL
"""

_REGISTRY_NUMBERS = (
    f"SELECT * REPLACE ((gender = 'Male')::INT AS gender) FROM ({REGISTRY_COHORT})"
)

CORRELATION_MATRIX = f"""
{_correlations_sql("hospital", MODEL_COHORT, (*HOSPITAL_FEATURES, "death"))}
UNION ALL {_correlations_sql("registry", _REGISTRY_NUMBERS, REGISTRY_FEATURES)}
"""

TREND_OUTCOME_RATE = f"""
WITH changes AS (
    SELECT hadm_id, death, feature[:-6] AS name,
           arg_max(value, feature) - arg_min(value, feature) AS rise
    FROM ({WINDOW_INPUTS}) WHERE split = 'test' GROUP BY ALL
)
SELECT name AS feature, if(rise < 0, 'fell', 'rose') AS direction, count(*) AS n_stays,
       count(*) FILTER (death = 1) AS deaths, avg(death) AS death_rate
FROM changes WHERE rise <> 0 GROUP BY ALL
"""
