"""DuckDB SQL equivalents of the deterministic queries in :mod:`partyframe.plans.training`."""

from partyframe.plans.shared_sql import (
    FINITE_SAMPLES,
    VALID_SAMPLES,
    WARM_START_WEIGHTS,
    all_finite,
    dot,
    elements,
    initial_weights,
)

_WEIGHTED_MEAN = "sum(gradient * num_samples) / sum(num_samples)::DOUBLE"


def _party_gradients(models_sql: str, belongs: str = "true") -> str:
    """Build a query that computes gradients per model, party and position directly from the ``samples`` table."""
    return f"""
    SELECT model_id, party_id, pos, avg(x * prediction) AS gradient, count(*) AS num_samples
    FROM (
        SELECT model_id, party_id, {dot("features", "weights")} AS prediction, {elements("features", "x")}
        FROM {models_sql} JOIN samples ON len(features) = len(weights) WHERE {belongs}
    )
    GROUP BY model_id, party_id, pos
    """


def _training_ctes(
    models_sql: str,
    samples_sql: str,
    agg_expr: str = _WEIGHTED_MEAN,
    belongs: str = "true",
) -> str:
    """Build the training CTEs, ending with ``history`` (weights per model and round, from round 0) and ``trained``."""
    active_models_sql = "(SELECT * FROM history JOIN settings USING (model_id) WHERE round_no < num_rounds)"
    return f"""
    WITH RECURSIVE samples AS MATERIALIZED ({samples_sql}),
    models AS (SELECT * FROM ({models_sql}) WHERE len(weights) > 0 AND {all_finite("weights")}),
    settings AS (SELECT * EXCLUDE (weights) FROM models),
    sizes AS (
        SELECT model_id, count(DISTINCT party_id) AS num_parties, count(*) AS total_samples
        FROM models JOIN samples ON len(features) = len(weights) WHERE {belongs} GROUP BY model_id
    ),
    history AS (
        SELECT model_id, 0 AS round_no, weights FROM models
        UNION ALL
        SELECT model_id, round_no + 1, list(weights[pos + 1] - rate * mean ORDER BY pos)
        FROM (
            SELECT model_id, pos, {agg_expr} AS mean
            FROM ({_party_gradients(active_models_sql, belongs)}) GROUP BY model_id, pos
        ) JOIN {active_models_sql} USING (model_id)
        GROUP BY model_id, round_no
    ),
    trained AS (
        SELECT model_id, {elements("weights", "weight")}, num_parties, total_samples
        FROM history JOIN settings USING (model_id) JOIN sizes USING (model_id) WHERE round_no = greatest(num_rounds, 0)
    )
    """


def _early_stopping_sql(key_alias: str, threshold: float) -> str:
    """Build the SQL that follows :func:`_training_ctes` to apply early stopping to each model's ``history``.

    A model stops at the first round after round 1 whose weight change is below ``threshold``, or at round 10.
    """
    return f"""
    tested AS (
        SELECT model_id, round_no, weights, lag(weights) OVER (PARTITION BY model_id ORDER BY round_no) AS previous,
               list_distance(weights, previous) AS change, round_no > 1 AND change < {threshold} AS converged
        FROM history
    ),
    ends AS (
        SELECT *, CASE WHEN converged THEN previous ELSE weights END AS kept
        FROM tested WHERE converged OR round_no = 10
        QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round_no) = 1
    )
    SELECT model_id AS {key_alias}, {elements("kept", "weight")}, round_no AS rounds_run, converged, change AS last_change
    FROM ends
    """


def _single_model_sql(weights: str, num_rounds: int) -> str:
    return f"SELECT 0 AS model_id, {weights} AS weights, {num_rounds} AS num_rounds, 0.1::DOUBLE AS rate"


_STORED_SETTINGS = f"""
{initial_weights("coalesce(dim, 5)")} AS weights, coalesce(num_rounds, 3) AS num_rounds,
coalesce(learning_rate, 0.1) AS rate
"""
_SPECS = f"SELECT model_id, {_STORED_SETTINGS} FROM model_specs"
_RUNS = f"SELECT run_id AS model_id, roster, {_STORED_SETTINGS} FROM training_runs"
_EMBEDDINGS = f"""
SELECT label AS party_id, embedding::DOUBLE[] AS features FROM embeddings
WHERE label IS NOT NULL AND {all_finite("embedding")}
"""
_INITIAL_MODELS = f"SELECT model_id, {initial_weights('5')} AS weights, 10 AS num_rounds, 0.6::DOUBLE AS rate FROM model_specs"
_NAMED_INITIAL_MODELS = f"""
SELECT model_id, weights::DOUBLE[] AS weights, 10 AS num_rounds, 0.6::DOUBLE AS rate
FROM (VALUES ('zero', [0, 0, 0, 0, 0]), ('ones', [1, 1, 1, 1, 1]), ('warm', {WARM_START_WEIGHTS})) AS named(model_id, weights)
"""

PARTY_SHAPES = """
WITH commonest AS (
    SELECT party_id, len(features)::INT AS dim FROM party_samples WHERE features IS NOT NULL GROUP BY party_id, dim
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY count(*) DESC, dim) = 1
)
SELECT party_id, count(*) AS num_samples, dim, count(*) FILTER (features IS NULL OR len(features) <> dim) AS num_misfits
FROM party_samples LEFT JOIN commonest USING (party_id) WHERE party_id IS NOT NULL GROUP BY party_id, dim
"""

FEATURE_STATISTICS = f"""
SELECT pos, count(DISTINCT party_id) AS num_parties, count(*) AS total_samples, avg(x) AS mean_value,
       var_pop(x) AS variance, min(x) AS min_value, max(x) AS max_value
FROM (SELECT party_id, {elements("features", "x")} FROM ({VALID_SAMPLES})) GROUP BY pos
"""

INITIAL_GRADIENTS = f"""
WITH samples AS ({FINITE_SAMPLES}), models AS (SELECT * FROM ({_SPECS}) WHERE {all_finite("weights")})
{_party_gradients("models")}
"""

ROUND_CONTRIBUTIONS = f"""
{_training_ctes(_single_model_sql(WARM_START_WEIGHTS, 2), VALID_SAMPLES)},
asked AS (SELECT round_no + 1 AS model_id, weights FROM history)
SELECT h.round_no, party_id, num_samples, sqrt(sum(gradient ** 2)) AS gradient_norm,
       any_value(sqrt(list_dot_product(h.weights, h.weights))) AS weight_norm
FROM ({_party_gradients("asked")}) g JOIN history h ON g.model_id = h.round_no
GROUP BY h.round_no, party_id, num_samples
"""

CONVERGED_MODELS = f"{_training_ctes(_INITIAL_MODELS, VALID_SAMPLES)}, {_early_stopping_sql('model_id', 0.001)}"

CONVERGED_MEDIAN_MODELS = f"{_training_ctes(_NAMED_INITIAL_MODELS, VALID_SAMPLES, 'median(gradient)')}, {_early_stopping_sql('start_kind', 0.05)}"

TRAINED_SPECS = f"{_training_ctes(_SPECS, FINITE_SAMPLES)} SELECT model_id, pos, weight, total_samples FROM trained"

TRAINED_RUNS = f"""
{_training_ctes(_RUNS, FINITE_SAMPLES, belongs="list_contains(roster, party_id)")}
SELECT model_id AS run_id, pos, weight, num_parties, total_samples FROM trained
"""

PLAIN_MEAN_MODEL = f"""
{_training_ctes(_single_model_sql(WARM_START_WEIGHTS, 3), VALID_SAMPLES, "avg(gradient)")} SELECT pos, weight, num_parties FROM trained
"""

MEDIAN_MODEL = f"""
{_training_ctes(_single_model_sql(WARM_START_WEIGHTS, 3), VALID_SAMPLES, "median(gradient)")}
SELECT pos, weight, num_parties FROM trained
"""

EMBEDDING_MODEL = f"""
{_training_ctes(_single_model_sql("list_transform(range(64), lambda i: 1::DOUBLE)", 3), _EMBEDDINGS)}
SELECT pos, weight, num_parties, total_samples FROM trained
"""


def _clipped_median_round(round_no: int) -> str:
    """Build the CTEs for one round's clipped median ``gradients`` and the updated ``model``."""
    return f"""
    gradients_{round_no} AS MATERIALIZED (
        SELECT party_id, pos, num_samples,
               middle * 2.5 / greatest(2.5, sqrt(sum(middle * middle) OVER (PARTITION BY party_id))) AS gradient
        FROM (
            SELECT party_id, pos, median(x * prediction) AS middle, count(*) AS num_samples
            FROM (
                SELECT party_id, {dot("features", "weights")} AS prediction, {elements("features", "x")}
                FROM samples, model_{round_no - 1}
            )
            GROUP BY party_id, pos
        )
    ),
    model_{round_no} AS MATERIALIZED (
        SELECT list(weights[pos + 1] - 0.1 * mean ORDER BY pos) AS weights
        FROM (SELECT pos, {_WEIGHTED_MEAN} AS mean FROM gradients_{round_no} GROUP BY pos), model_{round_no - 1}
    ),
    round_{round_no} AS (
        SELECT {round_no} AS round_no, party_id, pos, gradient, num_samples, weights[pos + 1] AS weight
        FROM gradients_{round_no}, model_{round_no}
    )
    """


CLIPPED_MEDIAN_ROUNDS = f"""
WITH samples AS MATERIALIZED ({VALID_SAMPLES}), model_0 AS (SELECT {WARM_START_WEIGHTS} AS weights),
{", ".join(map(_clipped_median_round, (1, 2, 3)))}
FROM round_1 UNION ALL FROM round_2 UNION ALL FROM round_3
"""


def _local_steps_round(round_no: int) -> str:
    """Build the CTEs for each party's four local steps in one round and the updated ``model``."""
    step_ctes = (f"""
        step_{round_no}_{step} AS (
            SELECT party_id, m.pos, any_value(m.num_samples) AS num_samples,
                   sum(s.weight) FILTER (s.pos = m.pos) - 0.1 * sum(moment * s.weight) AS weight,
                   sum(s.mean) FILTER (s.pos = m.pos) + sum(moment * s.weight) / 4 AS mean
            FROM moments m JOIN step_{round_no}_{step - 1} s USING (party_id) WHERE s.pos = other
            GROUP BY party_id, m.pos
        )""" for step in (1, 2, 3, 4))
    return f"""
    step_{round_no}_0 AS (
        SELECT party_id, pos, weight, 0 AS mean FROM moments JOIN model_{round_no - 1} USING (pos) WHERE pos = other
    ),
    {", ".join(step_ctes)},
    model_{round_no} AS MATERIALIZED (
        SELECT pos, any_value(shared.weight) - 0.4 * {_WEIGHTED_MEAN} AS weight,
               count(*) AS num_parties, sum(num_samples)::BIGINT AS total_samples
        FROM (
            SELECT pos, num_samples,
                   mean * 2.5 / greatest(2.5, sqrt(sum(mean * mean) OVER (PARTITION BY party_id))) AS gradient
            FROM step_{round_no}_4
        ) JOIN model_{round_no - 1} shared USING (pos)
        GROUP BY pos
    )
    """


LOCAL_STEPS_MODEL = f"""
WITH moments AS MATERIALIZED (
    SELECT party_id, pos, other, avg(x * features[other + 1]) AS moment, count(*) AS num_samples
    FROM (SELECT party_id, features, {elements("features", "x")} FROM ({VALID_SAMPLES})), range(5) AS places(other)
    GROUP BY party_id, pos, other
),
model_0 AS (SELECT {elements(WARM_START_WEIGHTS, "weight")}),
{", ".join(map(_local_steps_round, (1, 2, 3)))}
FROM model_3
"""
