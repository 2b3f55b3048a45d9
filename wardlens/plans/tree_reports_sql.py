"""DuckDB reference queries for the tree reports, used by the tests to verify the Spark jobs.

Shapley values are computed from their definition, by enumerating every subset of a leaf's features.
"""

from wardlens.plans.model_inputs_sql import WINDOW_INPUTS
from wardlens.plans.profiles_sql import binned_sql

LEAF_CONDITIONS = """
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM boosted_trees
), edges AS (
    SELECT up.tree_id, up.place AS parent, down.place, up.feature, down.cover / up.cover AS share,
           if(down.place = up.above, up.threshold, '-inf') AS lo,
           if(down.place = up.below, up.threshold, 'inf') AS hi
    FROM nodes up JOIN nodes down
    ON up.tree_id = down.tree_id AND down.place IN (up.below, up.above)
), ascent AS (
    SELECT tree_id, place AS leaf_place, leaf, place FROM nodes WHERE leaf IS NOT NULL
    UNION ALL SELECT tree_id, leaf_place, leaf, parent FROM ascent JOIN edges USING (tree_id, place)
), merged AS (
    SELECT tree_id, leaf_place, leaf, feature, max(lo) AS lo, min(hi) AS hi,
           coalesce(product(share), 1) AS share
    FROM ascent LEFT JOIN edges USING (tree_id, place)
    WHERE place > 0 OR leaf_place = 0 GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY tree_id, leaf_place) AS leaf_id, leaf, feature, lo, hi, share,
       (1 << (row_number() OVER (path ORDER BY feature) - 1))::INT AS bit,
       (count(*) OVER path)::INT AS depth
FROM merged WINDOW path AS (PARTITION BY tree_id, leaf_place)
"""

_ROUTES = f"""
inputs AS MATERIALIZED ({WINDOW_INPUTS}),
conditions AS MATERIALIZED ({LEAF_CONDITIONS}), routes AS (
    SELECT hadm_id, split, leaf_id, bit_or(if(value >= lo AND value < hi, 0, bit)) AS failed
    FROM inputs JOIN conditions USING (feature) GROUP BY ALL
)"""

_GAME = f"""
{_ROUTES}, worths AS (
    SELECT leaf_id, depth, subset, leaf * product(if(subset & bit = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << depth))::INT AS subset FROM conditions)
    GROUP BY leaf_id, leaf, depth, subset
), reached AS (
    SELECT * FROM (SELECT DISTINCT leaf_id, failed FROM routes WHERE split = 'test')
    JOIN worths USING (leaf_id) WHERE subset & failed = 0
), shares AS (
    SELECT leaf_id, failed, feature, sum(
        if(subset & bit = 0, -worth, worth) * gamma(bit_count(subset & ~bit) + 1)
        * gamma(depth - bit_count(subset & ~bit)) / gamma(depth + 1)
    ) AS phi
    FROM reached JOIN conditions USING (leaf_id, depth) GROUP BY ALL
), attributions AS (
    SELECT hadm_id, feature, value, coalesce(phi, 0) AS phi,
           (SELECT coalesce(sum(worth), 0) FROM worths WHERE subset = 0) AS base
    FROM inputs LEFT JOIN (
        SELECT hadm_id, feature, sum(phi) AS phi
        FROM routes JOIN shares USING (leaf_id, failed) WHERE split = 'test' GROUP BY ALL
    ) USING (hadm_id, feature) WHERE split = 'test'
)"""

SCORE_WINDOWS = f"""
WITH {_ROUTES}, margins AS (
    SELECT hadm_id, sum(leaf) AS reached
    FROM routes JOIN conditions USING (leaf_id) WHERE failed = 0 AND bit = 1 GROUP BY ALL
), stumps AS (
    SELECT coalesce(sum(leaf), 0) AS constant FROM conditions WHERE feature IS NULL
)
SELECT hadm_id, split, death, coalesce(reached, 0) + constant AS margin,
       1 / (1 + exp(-margin)) AS score, (score > 0.5)::INT AS predicted
FROM (SELECT DISTINCT hadm_id, split, death FROM inputs) LEFT JOIN margins USING (hadm_id), stumps
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT split, if(class = 1, 'death', 'discharge') AS label,
           coalesce(avg((death = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (death = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (death = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({SCORE_WINDOWS})) GROUP BY split, class
)
FROM classes
UNION ALL SELECT split, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY split
UNION ALL SELECT split, 'weighted', wavg(precision, support), wavg(recall, support),
                 wavg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY split
"""

TREE_SHAP = f"WITH {_GAME} FROM attributions"

TREE_INTERACTIONS = f"""
WITH {_GAME}, pair_shares AS (
    SELECT leaf_id, failed, feature_a, feature_b, sum(
        if(bit_count(subset & pair) = 1, -worth, worth) * gamma(bit_count(subset & ~pair) + 1)
        * gamma(depth - 1 - bit_count(subset & ~pair)) / (2 * gamma(depth))
    ) AS phi
    FROM reached JOIN (
        SELECT leaf_id, a.feature AS feature_a, b.feature AS feature_b, a.bit | b.bit AS pair
        FROM conditions a JOIN conditions b USING (leaf_id) WHERE a.bit <> b.bit
    ) USING (leaf_id) GROUP BY ALL
), pairs AS (
    SELECT hadm_id, feature_a, feature_b, sum(phi) AS joint
    FROM routes JOIN pair_shares USING (leaf_id, failed) WHERE split = 'test' GROUP BY ALL
), cells AS (
    SELECT hadm_id, a.feature AS feature_a, b.feature AS feature_b, a.phi AS whole
    FROM attributions a JOIN attributions b USING (hadm_id)
)
SELECT hadm_id, feature_a, feature_b,
       if(feature_a = feature_b,
          whole - sum(coalesce(joint, 0)) OVER (PARTITION BY hadm_id, feature_a),
          coalesce(joint, 0)) AS phi
FROM cells LEFT JOIN pairs USING (hadm_id, feature_a, feature_b)
"""

FEATURE_IMPORTANCE = f"""
SELECT feature,
       (row_number() OVER (ORDER BY round(avg(abs(phi)), 9) DESC, feature))::INT AS importance_rank,
       avg(abs(phi)) AS mean_abs_phi, count(*) AS n_stays
FROM ({TREE_SHAP}) GROUP BY feature QUALIFY importance_rank <= 23
"""

ATTRIBUTION_SUMMARY = f"""
SELECT feature, bin, count(*) AS n_stays, avg(value) AS mean_value, avg(phi) AS phi_mean,
       min(phi) AS phi_min, quantile_cont(phi, 0.25) AS phi_q1,
       quantile_cont(phi, 0.5) AS phi_median,
       quantile_cont(phi, 0.75) AS phi_q3, max(phi) AS phi_max
FROM ({binned_sql(TREE_SHAP, 10)}) GROUP BY ALL
"""

DEPENDENCE_TABLE = f"""
WITH explained AS MATERIALIZED ({TREE_SHAP})
SELECT hadm_id, a.feature, b.feature AS partner, a.value, a.phi, b.value AS partner_value
FROM explained a JOIN explained b USING (hadm_id)
WHERE (a.feature, b.feature) IN (('hr_day1', 'age_day1'), ('sao2_day1', 'hr_day1'))
"""

STRONGEST_INTERACTOR = f"""
WITH explained AS MATERIALIZED ({binned_sql(TREE_SHAP, 10)}), per_bin AS (
    SELECT a.feature, b.feature AS other, a.bin,
           if(count(*) >= 3 AND min(b.value) < max(b.value) AND max(a.phi) - min(a.phi) >= 1e-6,
              abs(corr(a.phi, b.value)), 0) AS part
    FROM explained a JOIN explained b USING (hadm_id) WHERE a.feature <> b.feature GROUP BY ALL
), leaders AS (
    SELECT feature, other, max(sum(part)) OVER (PARTITION BY feature) AS largest
    FROM per_bin GROUP BY feature, other QUALIFY sum(part) >= largest - 1e-6
)
SELECT feature, if(largest >= 1e-6, min(other), NULL) AS partner,
       if(largest >= 1e-6, largest, 0) AS strength
FROM leaders GROUP BY feature, largest
"""

INTERACTION_EFFECTS = f"""
SELECT feature_a, feature_b, feature_a = feature_b AS is_main_effect, avg(abs(phi)) AS mean_abs_phi,
       avg(phi) AS mean_phi, min(phi) AS min_phi, max(phi) AS max_phi
FROM ({TREE_INTERACTIONS}) WHERE feature_a <= feature_b GROUP BY ALL
"""

CROSS_DAY_INTERACTION = f"""
WITH days AS (
    SELECT hadm_id, feature[:-6] AS name, death,
           arg_min(value, feature) AS value_day1, arg_max(value, feature) AS value_day2
    FROM ({WINDOW_INPUTS}) GROUP BY ALL
), effects AS (
    SELECT hadm_id, feature_a[:-6] AS name, list(phi ORDER BY feature_a, feature_b) AS cells
    FROM ({TREE_INTERACTIONS}) WHERE feature_a[:-6] = feature_b[:-6] GROUP BY ALL
)
SELECT hadm_id, name AS feature, death, value_day1, value_day2,
       cells[2] AS phi, cells[1] AS main_day1, cells[4] AS main_day2
FROM days JOIN effects USING (hadm_id, name)
"""
