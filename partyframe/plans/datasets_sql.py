"""DuckDB reference queries for :mod:`partyframe.plans.datasets`."""

from partyframe.plans.shared_sql import elements

SAMPLE_RANGE = "SELECT row_number() OVER () - 1 AS id FROM party_samples"

SCORE_TENSORS = """
SELECT id, [10] AS shape, list_transform(range(10), lambda i: id) AS data
FROM (SELECT row_number() OVER () - 1 AS id FROM party_scores)
"""

PARTY_STORE_CONTENTS = """
SELECT party_id, count(*) AS num_rows, min(sample_id) AS min_sample_id, max(sample_id) AS max_sample_id,
       coalesce(sum(len(features)), 0)::BIGINT AS num_values
FROM party_samples GROUP BY party_id
"""

RECORD_LEAVES = f"""
SELECT object_id, 'numbers' AS field, pos::VARCHAR AS entry, leaf::VARCHAR AS leaf
FROM (SELECT object_id, {elements("payload.numbers", "leaf")} FROM shared_objects)
UNION ALL
SELECT object_id, 'tags', pos::VARCHAR, leaf
FROM (SELECT object_id, {elements("payload.tags", "leaf")} FROM shared_objects)
UNION ALL
SELECT object_id, 'attrs', attr.key, attr.value
FROM (SELECT object_id, {elements("payload.attrs", "attr")} FROM shared_objects) WHERE attr.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id, attr.key ORDER BY pos DESC) = 1
UNION ALL
SELECT object_id, 'scalar', '', payload.scalar::VARCHAR FROM shared_objects WHERE payload IS NOT NULL
"""
