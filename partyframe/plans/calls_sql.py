"""DuckDB reference queries for :mod:`partyframe.plans.calls`."""

ARITHMETIC_RESULTS = """
SELECT DISTINCT task_id, func, TRY_CAST(exact AS BIGINT) AS result,
       CASE WHEN exact IS NULL THEN 'missing_argument' WHEN result IS NULL THEN 'overflow' ELSE 'ok' END AS status
FROM (
    SELECT *, CASE func WHEN 'add' THEN a::HUGEINT + b WHEN 'square' THEN a::HUGEINT * a
                        ELSE 2 * CASE WHEN a IS NOT NULL THEN least(a::HUGEINT * a, 1::HUGEINT << 64) END END AS exact
    FROM task_calls WHERE func IN ('add', 'square', 'double_square')
)
"""

ARRAY_RESULTS = """
WITH cells AS (SELECT object_id, unnest(vals) AS x FROM (SELECT DISTINCT ON (object_id, chunk_no) * FROM array_chunks)),
arrays AS (
    SELECT object_id, coalesce(total, 0) AS total, coalesce(length, 0) AS length
    FROM shared_objects
    LEFT JOIN (SELECT object_id, sum(x) AS total, count(*) AS length FROM cells GROUP BY object_id) USING (object_id)
)
SELECT DISTINCT ON (task_id) task_id, func, object_id,
       CASE WHEN func = 'scaled_sum' THEN total * multiplier END AS scaled_sum,
       CASE WHEN func = 'count_offset' THEN TRY_CAST(length::HUGEINT + task_id AS BIGINT) END AS count_offset
FROM task_calls LEFT JOIN arrays USING (object_id)
WHERE func IN ('scaled_sum', 'count_offset')
"""

WORK_RECEIPTS = """
SELECT DISTINCT task_id, 'Worker-' || worker_id || ' processed ' || a AS label, substring(node_id, 1, 8) AS node_prefix
FROM task_calls WHERE func = 'work'
"""

CALLS_WITH_AMOUNTS = """
SELECT c.*, coalesce(initial_value, 0)::HUGEINT AS start,
       (CASE WHEN method = 'increment' THEN coalesce(delta, 1) ELSE 0 END)::HUGEINT AS amount
FROM counter_calls c LEFT JOIN counters USING (counter_id)
"""

DEDUPLICATED_CALLS = f"""
{CALLS_WITH_AMOUNTS} QUALIFY row_number() OVER (PARTITION BY counter_id, seq ORDER BY received_at, call_id) = 1
"""

VALUES_AFTER_CALLS = f"""
SELECT counter_id, seq, call_id,
       TRY_CAST(start + sum(amount) OVER (PARTITION BY counter_id ORDER BY seq) AS BIGINT) AS counter_value
FROM ({DEDUPLICATED_CALLS})
"""

FINAL_COUNTER_VALUES = f"""
SELECT counter_id, TRY_CAST(coalesce(initial_value, 0) + coalesce(sum(amount), 0) AS BIGINT) AS counter_value,
       count(*) FILTER (method = 'increment') AS num_increments
FROM ({DEDUPLICATED_CALLS}) FULL JOIN counters USING (counter_id)
GROUP BY counter_id, initial_value
"""

COUNTER_STATES = f"""
SELECT counter_id, TRY_CAST(start + sum(amount) AS BIGINT) AS counter_value, max(seq) AS last_seq,
       max(received_at) AS updated_at
FROM ({DEDUPLICATED_CALLS}) GROUP BY counter_id, start
"""
