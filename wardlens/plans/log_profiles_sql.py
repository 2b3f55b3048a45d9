"""DuckDB reference queries used by the tests to validate the Spark chart log profiling jobs."""

ITEM_PRESENCE = """
SELECT DISTINCT itemid, hadm_id, charttime::DATE AS chartdate FROM chartevents
WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL
"""

RANKED_ITEMS = f"""
WITH counted AS (
    SELECT itemid, n_events, coalesce(stay_days, 0) AS stay_days
    FROM (SELECT itemid, count(*) AS n_events FROM chartevents GROUP BY ALL)
    LEFT JOIN (SELECT itemid, count(*) AS stay_days FROM ({ITEM_PRESENCE}) GROUP BY ALL)
    USING (itemid)
)
SELECT itemid, label, n_events, stay_days,
       (row_number() OVER (ORDER BY n_events DESC, itemid))::INT AS events_rank,
       (row_number() OVER (ORDER BY stay_days DESC, itemid))::INT AS coverage_rank
FROM counted LEFT JOIN d_items USING (itemid)
"""

ITEM_PROFILE = f"""
SELECT *, (SELECT count(*) FROM chartevents) AS total_events,
       (SELECT count(DISTINCT hadm_id) FROM chartevents) AS total_stays,
       (SELECT count(DISTINCT itemid) FROM chartevents) AS total_items
FROM ({RANKED_ITEMS}) WHERE events_rank <= 300 OR coverage_rank <= 300
"""

COMPLETENESS_CURVE = f"""
WITH ranked AS ({RANKED_ITEMS}), stay_days AS (
    SELECT list(coverage_rank ORDER BY coverage_rank) AS ranks
    FROM ({ITEM_PRESENCE}) JOIN ranked USING (itemid) GROUP BY hadm_id, chartdate
), points AS (
    SELECT k::INT AS k, least(k, (SELECT count(*) FROM ranked)) AS needed FROM range(100) t(k)
)
SELECT k, (SELECT itemid FROM ranked WHERE coverage_rank = k) AS added_itemid,
       (SELECT count(*) FROM stay_days WHERE needed = 0 OR ranks[needed] = needed) AS stay_days
FROM points
"""

LIMIT_EVENTS = " UNION ALL ".join(
    f"""SELECT {cap}::BIGINT AS cap, count(*) AS n_events, max(row_id) AS last_row_id,
               count(DISTINCT hadm_id) AS n_stays, count(DISTINCT itemid) AS n_items
        FROM (SELECT row_id, hadm_id, itemid FROM chartevents ORDER BY row_id LIMIT {cap})"""
    for cap in (1_000, 100_000, 10_000_000, 100_000_000)
)
