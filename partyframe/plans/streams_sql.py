"""DuckDB SQL equivalents of the queries in :mod:`partyframe.plans.streams`."""

from partyframe.plans.calls_sql import CALLS_WITH_AMOUNTS
from partyframe.plans.shared_sql import VALID_SAMPLES, WARM_START_WEIGHTS, dot, elements
from partyframe.plans.updates_sql import ROSTER_STEPS_CTE
from partyframe.plans.user_functions_sql import PREDICTIONS_BY_WIDTH

DEDUPLICATED_PARTY_STATISTICS = """
SELECT party, count(score) AS num_scores, sum(score)::DOUBLE / count(score) AS mean_score, max(score) AS max_score,
       min(score) AS min_score
FROM (SELECT DISTINCT ON (row_id) * FROM party_scores) GROUP BY party
"""

DAILY_PASS_RATES = """
SELECT party, scored_at::DATE AS score_date, count(*) AS num_scores, count(*) FILTER (score >= 60) AS num_passed,
       num_passed / num_scores AS pass_rate
FROM party_scores WHERE score IS NOT NULL AND scored_at IS NOT NULL GROUP BY party, score_date
"""

ARRIVAL_ORDER_RESULTS = f"""
WITH judged AS (
    SELECT *, coalesce(seq > max(seq) OVER earlier, true) AS applied FROM ({CALLS_WITH_AMOUNTS})
    WINDOW earlier AS (
        PARTITION BY counter_id ORDER BY received_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT call_id, counter_id, seq, applied,
       TRY_CAST(start + sum(CASE WHEN applied THEN amount ELSE 0 END) OVER so_far AS BIGINT) AS counter_value
FROM judged WINDOW so_far AS (PARTITION BY counter_id ORDER BY received_at, call_id)
"""

CLOSED_ROUNDS = f"""
{ROSTER_STEPS_CTE}
SELECT run_id, round_no, pos, gradient, num_parties, closing_update_id FROM means JOIN complete USING (run_id, round_no)
"""

PENDING_PARTIES = f"""
{ROSTER_STEPS_CTE},
begun AS (
    SELECT run_id, round_no, count(*) AS reported_parties, min(update_id) AS opening_update_id
    FROM counted GROUP BY run_id, round_no
)
SELECT run_id, round_no, party_id, reported_parties, opening_update_id
FROM (SELECT *, unnest(roster) AS party_id FROM begun JOIN runs USING (run_id))
ANTI JOIN counted USING (run_id, round_no, party_id)
"""

CURRENT_MODELS = f"""
{ROSTER_STEPS_CTE}
SELECT run_id, pos, coalesce(arg_max(weight, round_no), start) AS weight, coalesce(max(round_no), 0) AS rounds_applied
FROM starts LEFT JOIN steps USING (run_id, pos) GROUP BY run_id, pos, start
"""

PARTY_GRADIENTS = f"""
SELECT party_id, pos, avg(x * prediction) AS gradient, count(*) AS num_samples
FROM (
    SELECT party_id, {dot("features", WARM_START_WEIGHTS)} AS prediction, {elements("features", "x")}
    FROM ({VALID_SAMPLES})
)
GROUP BY party_id, pos
"""

SAMPLE_PREDICTIONS = f"""
SELECT sample_id, party_id, model_id, prediction
FROM ({VALID_SAMPLES}) JOIN ({PREDICTIONS_BY_WIDTH}) USING (sample_id) WHERE model_id IS NOT NULL
"""
