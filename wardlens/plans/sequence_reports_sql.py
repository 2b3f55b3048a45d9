"""DuckDB reference queries used to test the Spark sequence model reports."""

from wardlens.plans.model_inputs_sql import REGISTRY_STEPS


def lstm_weights_sql(model: str) -> str:
    """Build SQL that selects a saved model and packs its weights into `gates`.

    `gates` has one vector per gate column: input weights, recurrent weights, then the bias.
    """
    return f"""
    SELECT *, repeat([0::DOUBLE], units) AS zeros, list_transform(
        bias, lambda b, j: list_transform(kernel || recurrent, lambda weights: weights[j]) || [b]
    ) AS gates
    FROM sequence_models WHERE model = '{model}'"""


def lstm_step_sql(query: str) -> str:
    """Build SQL that applies one LSTM step, adding the `new_h` and `new_c` state columns.

    `query` must return `features`, `h` and `c`. Weights are read from the `lstm` table.
    """
    return f"""
    SELECT * EXCLUDE z,
           list_transform(new_c, lambda x, j: tanh(x) / (1 + exp(-z[3 * len(c) + j]))) AS new_h
    FROM (
        SELECT *, list_transform(c, lambda kept, j:
            kept / (1 + exp(-z[len(c) + j])) + tanh(z[2 * len(c) + j]) / (1 + exp(-z[j]))) AS new_c
        FROM (
            SELECT fed.* EXCLUDE given,
                   list_transform(gates, lambda gate: list_dot_product(given, gate)) AS z
            FROM (SELECT *, features || h || [1] AS given FROM ({query})) fed, lstm
        )
    )"""


def unrolled_lstm_sql(steps: str, model: str = "mortality") -> str:
    """Build SQL that returns a saved LSTM's state and raw `output` after each step.

    `steps` is a query returning (id, step, features) rows.
    """
    next_step_query = """SELECT id, inputs.step, features, h, c FROM states JOIN inputs USING (id)
                   WHERE inputs.step = states.step + 1"""
    return f"""
    WITH RECURSIVE lstm AS MATERIALIZED ({lstm_weights_sql(model)}), inputs AS MATERIALIZED ({steps}),
    states AS (
        SELECT id, 0 AS step, zeros AS h, zeros AS c FROM inputs, lstm WHERE step = 1
        UNION ALL SELECT id, step, new_h, new_c FROM ({lstm_step_sql(next_step_query)})
    )
    SELECT states.*, list_dot_product(h, head) + head_bias AS output
    FROM states, lstm WHERE step > 0"""


def _scores_sql(steps: str) -> str:
    return f"SELECT id, step, 1 / (1 + exp(-output)) AS score FROM ({unrolled_lstm_sql(steps)})"


RUNNING_SCORES = f"""
WITH steps AS MATERIALIZED (SELECT *, hadm_id AS id FROM ({REGISTRY_STEPS}))
SELECT * EXCLUDE id, (score > 0.5)::INT AS predicted
FROM steps JOIN ({_scores_sql("FROM steps")}) USING (id, step)
"""

SCORE_SEQUENCES = f"""
SELECT hadm_id, split, length, death, score, predicted FROM ({RUNNING_SCORES}) WHERE step = length
"""

SCORE_STEPS = f"""
WITH running AS MATERIALIZED ({RUNNING_SCORES})
SELECT hadm_id, running.step, day, split,
       alone.score AS stateless_score, running.score AS stateful_score
FROM running
JOIN ({_scores_sql("SELECT row_id AS id, 1 AS step, features FROM running")}) alone ON id = row_id
"""

SCORE_METRICS = f"""
WITH scored AS MATERIALIZED ({SCORE_SEQUENCES}), pairs AS (
    SELECT split, avg((1 + sign(died.score - lived.score)) / 2) AS auc_scores,
           avg((1 + died.predicted - lived.predicted) / 2) AS auc_classes
    FROM scored died JOIN scored lived USING (split)
    WHERE died.death = 1 AND lived.death = 0 GROUP BY ALL
)
SELECT split, count(*) AS n_stays, sum(death)::BIGINT AS deaths,
       avg((predicted = death)::INT) AS accuracy, avg(1 - death) AS baseline,
       auc_scores, auc_classes,
       avg((score - death) ** 2) AS mean_squared_error
FROM scored LEFT JOIN pairs USING (split) GROUP BY ALL
"""

RANKED_PREDICTIONS = f"""
SELECT hadm_id, death, score, predicted, predicted = death AS correct,
       row_number() OVER (ORDER BY score, hadm_id) AS score_rank,
       row_number() OVER (ORDER BY death DESC, score, hadm_id) AS outcome_rank
FROM ({SCORE_SEQUENCES}) WHERE split = 'test'
"""

ERRORS_BY_LENGTH = f"""
SELECT length, count(*) FILTER (predicted = death) AS n_correct,
       count(*) FILTER (predicted <> death) AS n_wrong,
       count(*) FILTER (death = 1 AND predicted = 1) AS died_correct,
       count(*) FILTER (death = 1 AND predicted = 0) AS died_wrong,
       count(*) FILTER (death = 0 AND predicted = 0) AS discharged_correct,
       count(*) FILTER (death = 0 AND predicted = 1) AS discharged_wrong
FROM ({SCORE_SEQUENCES}) WHERE split = 'test' GROUP BY ALL
"""

_TEST_STAYS_PER_K = f"""
running AS MATERIALIZED (FROM ({RUNNING_SCORES}) WHERE split = 'test'), trials AS (
    SELECT hadm_id, length, death, unnest(range((SELECT max(length) FROM running)))::INT AS k
    FROM running WHERE step = 1
)"""

ACCURACY_BY_PREFIX = f"""
WITH {_TEST_STAYS_PER_K}
SELECT k, count(*) AS n_stays, avg((predicted = death)::INT) AS accuracy,
       avg((length <= k)::INT) AS complete_share,
       avg(1 - death) FILTER (length <= k) AS complete_survival_share
FROM trials JOIN running USING (hadm_id, length, death) WHERE step = least(k, length) GROUP BY k
"""

_SUFFIX_STEPS = """
SELECT opening.row_id AS id, later.step - opening.step + 1 AS step, later.features
FROM running opening JOIN running later USING (hadm_id) WHERE later.step >= opening.step
"""

ACCURACY_BY_SUFFIX = f"""
WITH {_TEST_STAYS_PER_K}, suffixes AS (
    SELECT hadm_id, rescored.step AS seen, (rescored.score > 0.5)::INT AS predicted
    FROM running JOIN ({_scores_sql(_SUFFIX_STEPS)}) rescored
    ON id = row_id AND rescored.step = length - running.step + 1
)
SELECT k, count(*) AS n_stays, count(*) FILTER (predicted = death) AS n_correct,
       n_correct / n_stays AS accuracy
FROM trials JOIN suffixes USING (hadm_id) WHERE seen = least(k, length) GROUP BY k
"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {_TEST_STAYS_PER_K}, verdicts AS (SELECT hadm_id, length - step AS k, predicted FROM running),
unseen AS (SELECT (head_bias > 0)::INT FROM sequence_models WHERE model = 'mortality')
SELECT k, count(predicted) AS eligible_stays,
       avg((coalesce(predicted, (FROM unseen)) = death)::INT) AS accuracy_all,
       avg((predicted = death)::INT) AS accuracy_eligible,
       avg(1 - death) FILTER (length > k) AS baseline
FROM trials LEFT JOIN verdicts USING (hadm_id, k) GROUP BY k
"""

HISTORY_EFFECT = f"""
SELECT split, count(*) AS n_steps, avg(stateless_score) AS mean_stateless,
       avg(stateful_score) AS mean_stateful,
       count(*) FILTER (stateful_score - stateless_score > 1e-9) AS stateful_higher,
       count(*) FILTER (stateless_score - stateful_score > 1e-9) AS stateless_higher,
       n_steps - stateful_higher - stateless_higher AS n_equal
FROM ({SCORE_STEPS}) GROUP BY split
"""
