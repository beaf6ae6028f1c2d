"""DuckDB reference queries for :mod:`partyframe.plans.scores`."""

ROW_COUNT = "SELECT count(*) AS num_rows FROM party_scores"

HIGH_SCORES = "SELECT row_id, party, name, score FROM party_scores WHERE score >= 80"

FEATURES_WITH_BOOLEAN_FLAG = """
SELECT row_id, party, name, score, TRY_CAST(score::HUGEINT * score AS BIGINT) AS score_squared, score >= 60 AS passed
FROM party_scores
"""

FEATURES_WITH_NUMERIC_FLAG = (
    f"SELECT * REPLACE (passed::TINYINT AS passed) FROM ({FEATURES_WITH_BOOLEAN_FLAG})"
)

DOUBLED_SCORES = "SELECT row_id, party, name, TRY_CAST(score::HUGEINT * 2 AS BIGINT) AS score FROM party_scores"

PREPARED_SCORES = """
SELECT row_id, party, name, doubled AS score, squared AS score_squared, (doubled >= 60)::TINYINT AS passed
FROM (
    SELECT *, TRY_CAST(doubled::HUGEINT * doubled AS BIGINT) AS squared
    FROM (SELECT *, TRY_CAST(score::HUGEINT * 2 AS BIGINT) AS doubled FROM party_scores)
)
WHERE squared IS NOT NULL AND doubled >= 80
"""

PARTY_REPORT = """
SELECT party, count(*) AS num_rows, count(score) AS num_scores, sum(score)::DOUBLE / count(score) AS mean_score,
       max(score) AS max_score, min(score) AS min_score
FROM party_scores GROUP BY party
"""

PREPARED_SUMMARY = f"""
SELECT party, count(*) AS num_scores, avg(score) AS mean_score, max(score) AS max_score, min(score) AS min_score
FROM ({PREPARED_SCORES}) GROUP BY party
"""

PREPARED_PARTY_VS_OVERALL = f"""
WITH prepared AS ({PREPARED_SCORES})
SELECT party, count(*) AS num_rows, avg(score) AS mean_score,
       (SELECT count(*) FROM prepared) AS overall_rows, (SELECT avg(score) FROM prepared) AS overall_mean
FROM prepared GROUP BY party
"""

PUBLISHED_SCORES = "SELECT row_id, party, name, score, scored_at FROM party_scores"

REGISTERED_SCORES = """
SELECT row_id, party, name, score, sector, num_samples FROM party_scores JOIN parties ON party = party_id
"""

NAME_TOTALS = """
SELECT name, count(*) AS num_rows, TRY_CAST(sum(score) AS BIGINT) AS total_score FROM party_scores GROUP BY name
"""

DISTINCT_PARTIES = "SELECT DISTINCT party FROM party_scores"

SORTED_SCORES = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, row_id) AS place, row_id, party, name, score
FROM party_scores
"""

TOP_FIVE_SCORES = f"""
SELECT place::INT AS place, row_id, party, name, score FROM ({SORTED_SCORES}) WHERE place <= 5 AND score IS NOT NULL
"""

TOP_SCORES_PER_PARTY = """
SELECT party, (row_number() OVER (PARTITION BY party ORDER BY score DESC, row_id))::INT AS place, row_id, name, score
FROM party_scores WHERE score IS NOT NULL QUALIFY place <= 5
"""

FIRST_PREPARED_ROWS = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS place, * FROM ({PREPARED_SCORES}) QUALIFY place <= 5
"""

SECTOR_STATISTICS = """
WITH used AS (SELECT sector, party, score FROM party_scores JOIN parties ON party = party_id WHERE score IS NOT NULL),
plain AS (
    SELECT sector, avg(mean) AS plain_mean
    FROM (SELECT sector, party, avg(score) AS mean FROM used GROUP BY sector, party) GROUP BY sector
)
SELECT used.sector, count(DISTINCT party) AS num_parties, count(*) AS num_scores, avg(score) AS weighted_mean,
       any_value(plain_mean) AS plain_mean, avg((score >= 60)::INT) AS pass_rate
FROM used JOIN plain ON used.sector IS NOT DISTINCT FROM plain.sector
GROUP BY used.sector
"""

NAME_OVERLAP = """
WITH held AS (SELECT party, name, avg(score) AS score FROM party_scores WHERE score IS NOT NULL GROUP BY party, name)
SELECT a.party AS party_a, b.party AS party_b, count(*) AS shared_names,
       avg(a.score) AS mean_score_a, avg(b.score) AS mean_score_b
FROM held a JOIN held b ON a.name = b.name AND a.party < b.party
GROUP BY a.party, b.party
"""

LATEST_SCORES = """
SELECT party, name, score, scored_at, row_id FROM party_scores WHERE party IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY party, name ORDER BY scored_at DESC NULLS LAST, row_id DESC) = 1
"""
