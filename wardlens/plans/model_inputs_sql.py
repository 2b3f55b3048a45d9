"""DuckDB reference queries used by the tests to validate the Spark split, step and window jobs."""

from wardlens.plans.cohorts_sql import MODEL_COHORT, REGISTRY_COHORT
from wardlens.plans.extraction_sql import format_each
from wardlens.vocabulary import HOSPITAL_FEATURES, REGISTRY_FEATURES

SPLIT_BY_STAY = f"""
WITH stays AS (
    SELECT hadm_id, row_number() OVER (ORDER BY hadm_id) AS stay_no,
           if(stay_no <= count(*) OVER () // 5, 'test', 'train') AS split,
           count(*)::INT AS length, death
    FROM ({MODEL_COHORT}) GROUP BY hadm_id, death
)
SELECT *, CASE WHEN split = 'test' THEN NULL WHEN death = 0 THEN 1
               ELSE sqrt(sum(1 - death) OVER side / sum(death) OVER side) END AS weight
FROM stays WINDOW side AS (PARTITION BY split)
"""

REGISTRY_STEPS = f"""
WITH forms AS (
    SELECT * REPLACE (gender = 'Male' AS gender) FROM ({REGISTRY_COHORT})
), stays AS (
    SELECT hadm_id, count(*)::INT AS length,
           row_number() OVER (ORDER BY min(row_id)) <= 3 * count(*) OVER () // 10 AS is_test
    FROM forms GROUP BY hadm_id
)
SELECT hadm_id, (row_number() OVER (PARTITION BY hadm_id ORDER BY day, row_id))::INT AS step,
       row_id, day, if(is_test, 'test', 'train') AS split, length, death,
       [{format_each("{0}::DOUBLE", REGISTRY_FEATURES)}] AS features
FROM forms JOIN stays USING (hadm_id)
"""

HOSPITAL_STEPS = f"""
SELECT hadm_id, (row_number() OVER (PARTITION BY hadm_id ORDER BY chartdate))::INT AS step,
       chartdate, split, length, death, [{format_each("{0}::DOUBLE", HOSPITAL_FEATURES)}] AS features
FROM ({MODEL_COHORT}) JOIN ({SPLIT_BY_STAY}) USING (hadm_id, death)
"""

SPLIT_LEAKAGE_CHECK = f"""
WITH hospital AS ({HOSPITAL_STEPS}), members AS (
    SELECT 'registry_stay' AS check_name, split, hadm_id AS id FROM ({REGISTRY_STEPS})
    UNION ALL SELECT 'hospital_stay', split, hadm_id::TEXT FROM hospital
    UNION ALL SELECT 'hospital_person', split, subject_id::TEXT
    FROM hospital JOIN admissions USING (hadm_id)
), marked AS (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY check_name, id) = 2 AS in_both FROM members
), sides AS (
    SELECT check_name, unnest(['train', 'test']) AS split
    FROM unnest(['registry_stay', 'hospital_stay', 'hospital_person']) t(check_name)
)
SELECT check_name, split, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       count(id) FILTER (in_both) AS shared_rows, count(DISTINCT id) FILTER (in_both) AS shared_ids
FROM sides LEFT JOIN marked USING (check_name, split) GROUP BY ALL
"""

SEQUENCE_INDEX = f"""
SELECT hadm_id, split, length, row_number() OVER arrival - 1 AS seq_no,
       (sum(length) OVER arrival - length)::BIGINT AS start_offset,
       (sum(length) OVER arrival)::BIGINT AS end_offset,
       row_number() OVER (PARTITION BY split ORDER BY length DESC, first_row) - 1 AS length_rank
FROM (SELECT hadm_id, split, length, min(row_id) AS first_row FROM ({REGISTRY_STEPS}) GROUP BY ALL)
WINDOW arrival AS (PARTITION BY split ORDER BY first_row)
"""

NTH_LONGEST_STAY = f"""
FROM ({REGISTRY_STEPS}) WHERE hadm_id = (
    SELECT arg_max(hadm_id, length_rank) FROM ({SEQUENCE_INDEX})
    WHERE split = 'test' AND length_rank <= 2
)
"""

SEQUENCES = f"""
SELECT hadm_id, split, length, death, list(features ORDER BY step) AS steps
FROM ({REGISTRY_STEPS}) GROUP BY ALL
"""

PADDED_SEQUENCES = f"""
SELECT * REPLACE (
    list_resize(steps, max(length) OVER (PARTITION BY split), repeat([0::DOUBLE], 16)) AS steps
) FROM ({SEQUENCES})
"""

BUCKETED_SEQUENCES = f"""
SELECT * EXCLUDE steps, list_resize(steps, padded_length, repeat([0::DOUBLE], 16)) AS steps
FROM (
    SELECT *, (2 ** ceil(log2(length)))::INT AS band,
           max(length) OVER (PARTITION BY split, band) AS padded_length
    FROM ({SEQUENCES})
)
"""

SEQUENCE_SLICES = f"""
SELECT hadm_id, k::INT AS k, length, death, steps[:k] AS first_k,
       steps[length - k + 1:] AS last_k, steps[:length - k] AS without_last_k
FROM (SELECT *, unnest(generate_series(1, length)) AS k FROM ({SEQUENCES}) WHERE split = 'test')
"""

FIRST_N_DAYS = (
    f"SELECT * EXCLUDE length FROM ({HOSPITAL_STEPS}) WHERE length >= 2 AND step <= 2"
)

_LAST_TWO_DAYS = ", ".join(
    f"max(features[{position}]) FILTER (step = length - 2 + {day}) AS {name}_day{day}"
    for day in (1, 2)
    for position, name in enumerate(HOSPITAL_FEATURES, start=1)
)

LAST_DAYS_WINDOW = f"""
SELECT hadm_id, split, death, {_LAST_TWO_DAYS}
FROM ({HOSPITAL_STEPS}) WHERE length >= 2 GROUP BY ALL
"""

WINDOW_INPUTS = f"""
UNPIVOT ({LAST_DAYS_WINDOW}) ON COLUMNS('_day[12]$') INTO NAME feature VALUE value
"""

EXPLODE_SEQUENCES = """
SELECT seq_id, (row_number() OVER so_far)::INT AS step, split, (count(*) OVER whole)::INT AS length,
       pair[1] AS digit, pair[2] AS one, (sum(list_sum(pair)) OVER so_far)::INT AS running_total,
       (sum(list_sum(pair)) OVER whole)::INT AS total
FROM (
    SELECT *, unnest(steps) AS pair, generate_subscripts(steps, 1) AS place FROM addition_sequences
)
WHERE pair <> [0, 0]
WINDOW whole AS (PARTITION BY seq_id), so_far AS (PARTITION BY seq_id ORDER BY place)
"""
