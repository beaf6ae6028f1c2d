"""DuckDB SQL equivalents of the queries in :mod:`partyframe.plans.user_functions`."""

from partyframe.plans.calls_sql import DEDUPLICATED_CALLS
from partyframe.plans.shared_sql import all_finite, dot
from partyframe.plans.updates_sql import consistent_round_elements

EXACT_SUMS = "SELECT task_id, a, b, (a::HUGEINT + b)::DECIMAL(20, 0) AS result FROM task_calls WHERE func = 'add'"

PREDICTIONS_BY_WIDTH = f"""
WITH models AS (
    SELECT model_id, initial_weights, len(initial_weights) AS width FROM model_specs
    WHERE width > 0 AND {all_finite("initial_weights")}
    QUALIFY row_number() OVER (PARTITION BY width ORDER BY model_id) = 1
)
SELECT sample_id, model_id, {dot("initial_weights", "features")} AS prediction
FROM party_samples LEFT JOIN models ON width = CASE WHEN {all_finite("features")} THEN len(features) END
"""

GENERATED_RECORDS = """
SELECT party, row_number() OVER (PARTITION BY party) - 1 AS id, 2 * id AS doubled FROM party_scores
"""

# The balance is floored each time the raw running sum reaches a new negative minimum, which offsets the final sum.
FLOORED_BALANCES = f"""
WITH sums AS (
    SELECT *, CASE WHEN method = 'increment'
                   THEN start + sum(amount) OVER (PARTITION BY counter_id ORDER BY seq) END AS level
    FROM ({DEDUPLICATED_CALLS})
),
lows AS (
    SELECT *, least(0, min(level) OVER earlier) AS low FROM sums
    WINDOW earlier AS (PARTITION BY counter_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT counter_id, TRY_CAST(start + sum(amount) - least(0, min(level)) AS BIGINT) AS balance, count(*) AS num_calls,
       count(*) FILTER (level < low) AS times_floored
FROM lows GROUP BY counter_id, start
"""

ROUND_MEDIANS = f"""
SELECT run_id, round_no, pos, median(x) AS gradient, count(*) AS num_updates
FROM ({consistent_round_elements()}) GROUP BY run_id, round_no, pos
"""
