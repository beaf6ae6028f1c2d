"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from partyframe.llm import corpus, queries
from partyframe.llm.components import LINK_SCHEMA, connected_components
from partyframe.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, documents, prose
from tests.support import assert_same_rows, read_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, radius):
    values = np.array(list(fingerprints.values()), np.uint64)
    ids = list(fingerprints)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    ]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(Random(0), 70_000)]
    actual = collect_column_by_id(documents(spark, texts), fingerprint("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


def test_simhash_groups_query_matches_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    component_ids = reference_connected_components(find_close_pairs(fingerprints, 2))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 4), (3, 64), (0, 64)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    for _ in range(2600):
        source = values[2] if rng.random() < 0.2 else rng.choice(values)
        values.append(
            source ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    expected = reference_connected_components(find_close_pairs(fingerprints, radius))
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"node": list(fingerprints)})), radius, tile_size
    ).collect()
    assert (
        reference_connected_components([*edges, *zip(fingerprints, fingerprints)])
        == expected
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (300, 301),
        (300, 301),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], LINK_SCHEMA
    )
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(edges_df, links_per_task=100), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    first, second, third, fourth = (prose(Random(seed), 40) for seed in range(4))
    rows = [
        (5, first),
        (2, first.replace(" ", "\n")),
        (None, first),
        (3, second),
        (3, second),
        (3, third),
    ]
    docs = documents(
        spark, [*rows, (None, fourth), (None, fourth), (9, None), (8, " "), (10, "")]
    )
    docs = docs.selectExpr("*", "1 AS _key", "2 AS node", "3 AS count")
    groups = [
        (5, 2),
        (2, 2),
        (None, 2),
        (3, 3),
        (3, 3),
        (3, 3),
        (None, None),
        (None, None),
        (9, 8),
        (8, 8),
        (10, 8),
    ]
    assert_same_rows(
        near_duplicate_groups(docs).select("doc_id", "component_id"), groups
    )
    expected_rows = [rows[1], (3, second), (3, third), (None, fourth), (8, " ")]
    assert_same_rows(
        remove_near_duplicates(docs), [(*row, 1, 2, 3) for row in expected_rows]
    )
