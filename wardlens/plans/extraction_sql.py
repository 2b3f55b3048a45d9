"""DuckDB reference queries used by the tests to validate the Spark extraction jobs."""

from wardlens.vocabulary import COMORBIDITY_CODES, PANEL_CONCEPTS, PROCEDURE_ITEMS


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(map(template.format, names))


CONCEPT_DICTIONARY = """
WITH entries AS (
    SELECT itemid, name, line_no FROM concept_entries
    WHERE linksto = 'chartevents' AND name IS NOT NULL AND itemid IS NOT NULL
    UNION ALL VALUES (227687, 'tobacco', NULL), (225108, 'tobacco', NULL)
), winners AS (
    SELECT itemid, name AS concept, line_no,
           (count(DISTINCT name) OVER (PARTITION BY itemid))::INT AS n_names
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY line_no DESC NULLS LAST) = 1
)
SELECT *, list_sort(list(itemid) OVER (PARTITION BY concept)) AS concept_itemids FROM winners
"""

CONCEPT_EVENTS = rf"""
WITH known AS (
    SELECT row_id, hadm_id, concept, charttime, value AS raw,
           TRY_CAST(regexp_extract(
               value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
           ) AS DOUBLE) AS number
    FROM chartevents JOIN ({CONCEPT_DICTIONARY}) USING (itemid)
    WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND value <> ''
)
SELECT row_id, hadm_id, concept, charttime, charttime::DATE AS chartdate,
       CASE WHEN concept = 'tobacco' THEN (raw NOT IN ('0', 'Never used'))::DOUBLE
            WHEN isfinite(number) THEN number END AS value
FROM known
"""

DAILY_FIRST_PIVOT = f"""
SELECT hadm_id, chartdate,
       {format_each("arg_min(value, row_id) FILTER (concept = '{0}') AS {0}", PANEL_CONCEPTS)}
FROM ({CONCEPT_EVENTS})
WHERE value IS NOT NULL AND concept IN {PANEL_CONCEPTS}
GROUP BY ALL
"""

DAILY_EARLIEST_VALUES = f"""
WITH cells AS (
    SELECT hadm_id, chartdate, concept, min(charttime) AS charttime,
           first(value ORDER BY charttime, row_id) AS value,
           arg_min(value, row_id) AS file_order_value, count(*) AS n_readings
    FROM ({CONCEPT_EVENTS}) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE n_readings, value <> file_order_value AS differs, n_readings FROM cells
"""

BLOCKS_WITH_RATIOS = f"""
WITH ratios AS (
    SELECT *, weight_kg / nullif(pow(height_inches * 0.0254, 2), 0) AS bmi,
           pao2 / nullif(fio2, 0) AS pao2_fio2,
           tidal_ml / nullif(plateau_pressure_cmh2o - total_peep_cmh2o, 0) AS rsc
    FROM ({DAILY_FIRST_PIVOT})
)
SELECT * REPLACE ({format_each("if(isfinite({0}), {0}, NULL) AS {0}", ("bmi", "pao2_fio2", "rsc"))})
FROM ratios
"""

DERIVE_COLUMNS = (
    f"SELECT hadm_id, chartdate, bmi, pao2_fio2, rsc FROM ({BLOCKS_WITH_RATIOS})"
)

ADMISSION_DETAILS = """
SELECT hadm_id, subject_id, admittime, nullif(diagnosis, '') AS diagnosis,
       floor(date_diff('microsecond', admittime, dischtime) / 86400e6)::INT AS days_to_disch,
       floor(date_diff('microsecond', admittime, deathtime) / 86400e6)::INT AS days_to_death,
       (deathtime IS NOT NULL)::INT AS death, nullif(gender, '') AS gender,
       least(year(admittime) - year(dob), 89)::INT AS age
FROM admissions JOIN patients USING (subject_id)
"""

_FIRST_PROCEDURES = ", ".join(
    f"""min(starttime) FILTER (itemid = {itemid}) AS {name}_starttime,
        first(value ORDER BY starttime NULLS LAST, row_id)
            FILTER (itemid = {itemid} AND isfinite(value)) AS {name}_value"""
    for name, itemid in sorted(PROCEDURE_ITEMS.items())
)

PROCEDURE_PIVOT = f"""
SELECT hadm_id, {_FIRST_PROCEDURES}
FROM procedureevents WHERE itemid IN {tuple(PROCEDURE_ITEMS.values())} GROUP BY ALL
"""

_FLAGS = ", ".join(
    f"max(list_contains({list(codes)}, icd9_code)::INT) AS {name}"
    for name, codes in COMORBIDITY_CODES.items()
)

COMORBIDITY_FLAGS = f"""
SELECT * FROM (SELECT hadm_id, {_FLAGS} FROM diagnoses_icd GROUP BY ALL)
WHERE {format_each("{0} = 1", COMORBIDITY_CODES, " OR ")}
"""

FLAG_PREVALENCE = f"""
UNPIVOT (
    SELECT {format_each("count(nullif({0}, 0)) AS {0}", COMORBIDITY_CODES)} FROM ({COMORBIDITY_FLAGS})
)
ON COLUMNS(*) INTO NAME comorbidity VALUE n_stays
"""

_PROCEDURE_OFFSETS = (
    "({0}_starttime::DATE - admittime::DATE)::INT AS {0}_daysto, {0}_value"
)

DAILY_TABLE = f"""
SELECT hadm_id, chartdate, (chartdate - admittime::DATE)::INT AS day,
       blocks.* EXCLUDE (hadm_id, chartdate), details.* EXCLUDE hadm_id,
       {format_each("coalesce({0}, 0) AS {0}", COMORBIDITY_CODES)},
       {format_each(_PROCEDURE_OFFSETS, PROCEDURE_ITEMS)}
FROM ({BLOCKS_WITH_RATIOS}) blocks
JOIN ({ADMISSION_DETAILS}) details USING (hadm_id)
LEFT JOIN ({COMORBIDITY_FLAGS}) USING (hadm_id)
LEFT JOIN ({PROCEDURE_PIVOT}) USING (hadm_id)
"""

STAY_SNAPSHOT = f"""
SELECT hadm_id, arg_min(COLUMNS(* EXCLUDE hadm_id), chartdate) FROM ({DAILY_TABLE}) GROUP BY hadm_id
"""
