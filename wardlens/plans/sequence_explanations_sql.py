"""DuckDB reference query used to test the Spark job for the addition model's exact attributions."""

from wardlens.plans.model_inputs_sql import EXPLODE_SEQUENCES
from wardlens.plans.sequence_reports_sql import (
    lstm_step_sql,
    lstm_weights_sql,
    unrolled_lstm_sql,
)

_REAL_STEPS = "SELECT seq_id AS id, step, [digit, one]::DOUBLE[] AS features FROM steps"

ADDITION_ATTRIBUTIONS = f"""
WITH steps AS MATERIALIZED (FROM ({EXPLODE_SEQUENCES}) WHERE split = 'test'),
lstm AS MATERIALIZED ({lstm_weights_sql("adder")}),
incoming AS (SELECT id AS seq_id, step + 1 AS step, h, c FROM ({unrolled_lstm_sql(_REAL_STEPS, "adder")})),
points AS (
    SELECT zeros, unnest(background) AS point, unnest(background_weight) AS weight FROM lstm
), mixed AS (
    SELECT seq_id, step, digit, one, stateful, present, weight, point,
           [if(present & 1 > 0, digit, point[1]), if(present & 2 > 0, one, point[2])] AS features,
           if(stateful AND step > 1, h, zeros) AS h, if(stateful AND step > 1, c, zeros) AS c
    FROM steps LEFT JOIN incoming USING (seq_id, step), points,
         range(4) coalitions(present), unnest([false, true]) methods(stateful)
), outputs AS (
    SELECT features, h, c,
           head_bias + list_dot_product(head, if(features = [0, 0], h, new_h)) AS output
    FROM ({lstm_step_sql("SELECT DISTINCT features, h, c FROM mixed")}),
         (SELECT head, head_bias FROM lstm)
), worths AS (
    SELECT seq_id, step, digit, stateful, present, sum(weight * output) AS worth,
           bool_or(point[1] <> digit) AS digit_plays, bool_or(point[2] <> one) AS one_plays
    FROM mixed JOIN outputs USING (features, h, c) GROUP BY ALL
), games AS (
    SELECT * EXCLUDE (present, worth), list(worth ORDER BY present) AS v,
           (SELECT any_value(worth) FROM worths WHERE present = 0 AND NOT stateful) AS base
    FROM worths GROUP BY ALL
), solved AS MATERIALIZED (
    SELECT seq_id, step, digit, stateful, base, v[4] AS score,
           CASE WHEN NOT digit_plays THEN 0 WHEN NOT one_plays THEN score - base
                ELSE (v[2] - base + score - v[3]) / 2 END AS of_digit,
           score - base - of_digit AS of_one
    FROM games
)
SELECT seq_id, step, digit, past.base, alone.score AS stateless_score, past.score AS stateful_score,
       alone.of_digit AS stateless_digit, alone.of_one AS stateless_one,
       past.of_digit AS stateful_digit, past.of_one AS stateful_one,
       past.of_digit - lag(past.of_digit, 1, 0) OVER sequence AS delta_digit,
       lag(past.of_digit + past.of_one, 1, 0) OVER sequence AS carry,
       past.score - alone.score AS history
FROM solved alone JOIN solved past USING (seq_id, step, digit)
WHERE past.stateful AND NOT alone.stateful
WINDOW sequence AS (PARTITION BY seq_id ORDER BY step)
"""
