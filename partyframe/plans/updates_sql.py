"""DuckDB SQL equivalents of the queries in :mod:`partyframe.plans.updates`."""

from partyframe.plans.shared_sql import all_finite, elements, initial_weights


def consistent_round_elements(condition: str = "num_samples > 0") -> str:
    """Build a query that explodes the gradients of valid updates, excluding rounds with mismatched dimensions."""
    return f"""
    SELECT update_id, run_id, round_no, party_id, num_samples::DOUBLE AS n, {elements("gradient", "x")}
    FROM (
        SELECT * FROM gradient_updates WHERE {condition} AND len(gradient) > 0 AND {all_finite("gradient")}
        WINDOW whole_round AS (PARTITION BY run_id, round_no)
        QUALIFY min(len(gradient)) OVER whole_round = max(len(gradient)) OVER whole_round
    )
    """


GRADIENT_METRICS = f"""
SELECT update_id, len(gradient)::INT AS num_elements,
       CASE WHEN finite THEN coalesce(list_sum(gradient), 0) END AS element_sum,
       CASE WHEN finite THEN sqrt(coalesce(list_sum(list_transform(gradient, lambda x: x * x)), 0)) END AS l2_norm
FROM (SELECT *, {all_finite("gradient")} AS finite FROM gradient_updates)
"""

PARTY_SHARES = """
SELECT run_id, round_no, party_id, num_samples, TRY_CAST(sum(num_samples) OVER whole_round AS BIGINT) AS total_samples,
       num_samples / (sum(num_samples) OVER whole_round)::DOUBLE AS share
FROM (
    SELECT * FROM gradient_updates WHERE party_id IS NOT NULL AND num_samples > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, round_no, party_id ORDER BY update_id) = 1
)
WINDOW whole_round AS (PARTITION BY run_id, round_no)
"""

WEIGHTED_MEANS = f"""
SELECT run_id, round_no, pos, sum(n * x) / sum(n) AS gradient, count(*) AS num_updates
FROM ({consistent_round_elements()}) GROUP BY run_id, round_no, pos
"""

PLAIN_MEANS = f"""
SELECT run_id, round_no, pos, avg(x) AS gradient, count(*) AS num_updates
FROM ({consistent_round_elements("true")}) GROUP BY run_id, round_no, pos
"""

CLIPPED_MEANS = f"""
WITH centred AS (SELECT *, median(x) OVER (PARTITION BY run_id, round_no, pos) AS centre FROM ({consistent_round_elements()})),
measured AS (SELECT *, sqrt(sum((x - centre) * (x - centre)) OVER (PARTITION BY update_id)) AS distance FROM centred)
SELECT run_id, round_no, pos, any_value(centre) + avg((x - centre) / greatest(distance, 1)) AS gradient,
       count(*) AS num_updates
FROM measured GROUP BY run_id, round_no, pos
"""

MAJORITY_VOTES = f"""
SELECT run_id, round_no, pos, sign(sum(sign(x)))::DOUBLE AS gradient, count(*) AS num_updates
FROM ({consistent_round_elements()}) GROUP BY run_id, round_no, pos
"""

STRATEGY_GAPS = f"""
WITH means AS (
    SELECT run_id, round_no, count(*) AS num_updates, sum(n * x) / sum(n) AS weighted, avg(x) AS plain
    FROM ({consistent_round_elements()}) GROUP BY run_id, round_no, pos
)
SELECT * REPLACE (CASE WHEN distance < 1e-8 * weighted_norm THEN 0 ELSE distance END AS distance)
FROM (
    SELECT run_id, round_no, num_updates, sqrt(sum(weighted ** 2)) AS weighted_norm,
           sqrt(sum(plain ** 2)) AS plain_norm, sqrt(sum((weighted - plain) ** 2)) AS distance
    FROM means GROUP BY run_id, round_no, num_updates
)
"""

UPDATE_DIVERGENCES = f"""
SELECT update_id, run_id, round_no, party_id, CASE WHEN gap < 1e-8 * mean_norm THEN 0 ELSE gap END AS distance,
       product / nullif(own_norm * mean_norm, 0) AS cosine
FROM (
    SELECT update_id, run_id, round_no, party_id, sqrt(sum((x - gradient) ** 2)) AS gap, sum(x * gradient) AS product,
           sqrt(sum(x ** 2)) AS own_norm, sqrt(sum(gradient ** 2)) AS mean_norm
    FROM ({consistent_round_elements()}) JOIN ({WEIGHTED_MEANS}) USING (run_id, round_no, pos)
    GROUP BY update_id, run_id, round_no, party_id
)
"""

# CTEs that validate and deduplicate updates, then compute the weights after each applied round.
ROSTER_STEPS_CTE = f"""
WITH runs AS (
    SELECT run_id, dim, coalesce(num_rounds, 3) AS num_rounds, coalesce(learning_rate, 0.1) AS rate,
           list_distinct(coalesce(roster, [])) AS roster, {initial_weights("dim")} AS weights
    FROM training_runs
),
counted AS (
    SELECT u.*, len(roster) AS expected FROM gradient_updates u JOIN runs USING (run_id)
    WHERE list_contains(roster, party_id) AND num_samples > 0 AND len(gradient) = dim AND {all_finite("gradient")}
    QUALIFY row_number() OVER (PARTITION BY run_id, round_no, party_id ORDER BY update_id) = 1
),
complete AS (
    SELECT run_id, round_no, TRY_CAST(sum(num_samples) AS BIGINT) AS total_samples, count(*) AS num_parties,
           max(update_id) AS closing_update_id
    FROM counted GROUP BY run_id, round_no HAVING count(*) = max(expected)
),
means AS (
    SELECT run_id, round_no, pos, sum(x * num_samples) / sum(num_samples)::DOUBLE AS gradient
    FROM (SELECT *, {elements("gradient", "x")} FROM counted) SEMI JOIN complete USING (run_id, round_no)
    GROUP BY run_id, round_no, pos
),
startable AS (SELECT * FROM runs WHERE len(weights) = dim AND {all_finite("weights")}),
starts AS (SELECT run_id, rate, {elements("weights", "start")} FROM startable),
applied AS (
    SELECT run_id, round_no FROM complete JOIN startable USING (run_id) WHERE round_no BETWEEN 1 AND num_rounds
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round_no) = round_no
),
steps AS (
    SELECT run_id, round_no, pos, rate * gradient AS step,
           start - sum(rate * gradient) OVER (PARTITION BY run_id, pos ORDER BY round_no) AS weight
    FROM applied JOIN means USING (run_id, round_no) JOIN starts USING (run_id, pos)
)
"""

COMPLETE_ROUNDS = f"""
{ROSTER_STEPS_CTE}
SELECT run_id, round_no, pos, gradient, total_samples, num_parties FROM means JOIN complete USING (run_id, round_no)
"""

FIRST_STEPS = f"""
{ROSTER_STEPS_CTE}
SELECT run_id, pos, start AS old_weight, start - rate * gradient AS new_weight
FROM starts JOIN means USING (run_id, pos) WHERE round_no = 1
"""

TRAINING_CURVES = f"""
{ROSTER_STEPS_CTE}
SELECT run_id, round_no, sqrt(coalesce(sum(weight ** 2), 0)) AS weight_norm,
       sqrt(coalesce(sum(step ** 2), 0)) AS weight_change, round_no > 1 AND weight_change < 0.001 AS below_threshold
FROM applied LEFT JOIN steps USING (run_id, round_no) GROUP BY run_id, round_no
"""

ROUND_AUDIT = f"""
{ROSTER_STEPS_CTE},
planned AS (SELECT run_id, roster, unnest(range(1, num_rounds + 1))::INT AS round_no FROM runs),
reports AS (
    SELECT run_id, round_no, list(party_id) AS reported, max(received_at) AS latest
    FROM counted GROUP BY run_id, round_no
)
SELECT run_id, round_no, len(roster) AS expected_parties, coalesce(len(reported), 0) AS reported_parties,
       list_sort(list_filter(roster, lambda party: NOT list_contains(coalesce(reported, []), party)))
           AS missing_parties,
       CASE WHEN len(reported) = len(roster) THEN latest END AS completed_at
FROM planned LEFT JOIN reports USING (run_id, round_no)
"""

REJECTED_UPDATE_COUNTS = f"""
SELECT party_id, reason, count(*) AS num_updates
FROM (
    SELECT party_id, CASE WHEN dim IS NULL THEN 'unknown_run'
                          WHEN list_contains(roster, party_id) IS NOT TRUE THEN 'not_on_roster'
                          WHEN (num_samples > 0) IS NOT TRUE THEN 'no_samples'
                          WHEN len(gradient) IS DISTINCT FROM dim THEN 'wrong_width'
                          WHEN NOT {all_finite("gradient")} THEN 'not_finite' END AS reason
    FROM gradient_updates LEFT JOIN training_runs USING (run_id)
)
WHERE reason IS NOT NULL GROUP BY party_id, reason
"""
