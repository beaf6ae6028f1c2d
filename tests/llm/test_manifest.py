"""Test the manifest against reference Merkle trees built entirely in memory."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, rand, upper

from partyframe.llm.corpus import SCHEMAS
from partyframe.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
    build_inclusion_proofs,
    read_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan


def hashed(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return hashed(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_reference_tree(nodes):
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            pos = leaf_index // leaves_per_node
            proof.append(
                (nodes[pos - pos % 16 : pos], nodes[pos + 1 : pos - pos % 16 + 16])
            )
        nodes, leaves_per_node = [
            hashed(nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ], leaves_per_node * 16
    return nodes[0], proofs


def build_reference_manifest(rows):
    """Return the Merkle root and a (row, leaf digest, subroot, proof) tuple for each row."""
    by_source = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        by_source[source].append((doc_id, source, lang, n_chars, text))
    groups = [
        by_source[source]
        for source in sorted(by_source, key=lambda name: (name is not None, name))
    ]
    groups = [
        sorted(group, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
        for group in groups
    ]
    trees = [build_reference_tree([*map(leaf_of, group)]) for group in groups]
    root, source_proofs = build_reference_tree([subroot for subroot, _ in trees])
    return root, [
        (row, leaf_of(row), subroot, proof + source_proof)
        for group, (subroot, proofs), source_proof in zip(groups, trees, source_proofs)
        for row, proof in zip(group, proofs)
    ]


def make_doc_rows(source_sizes):
    return [
        (7 * n - 90, f"text {n}", "en", source, 6)
        for source, size in source_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize("stride", [1, 2, 3])
def test_proofs_match_reference_at_every_stride(spark, output, stride):
    source_sizes = {
        None: 17,
        "": 1,
        "a": 16,
        "Z": 256,
        "\uffff": 257,
        "\U0001f331": 4097 if stride > 1 else 2,
    }
    rows = make_doc_rows(source_sizes | {f"small {i}": 1 + i % 2 for i in range(260)})
    rows += (
        [(None, text, None, "odd", None) for text in EDGE_CASE_TEXTS]
        + rows[:3]
        + [(1, "é" * 10**6, "fr", "odd", 1)]
    )
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).orderBy(rand(stride))
    manifest = build_manifest(
        docs.selectExpr("*", "1 AS digest", "2 AS tree"), output, stride=stride
    )

    root, expected = build_reference_manifest(rows)
    assert manifest.root == root
    proofs = build_inclusion_proofs(manifest)
    actual = proofs.select(
        "entry.doc_id",
        "leaf",
        "subroot",
        proof_digest("proof"),
        compute_root_from_proof("leaf", "proof"),
    )
    siblings = [
        [node for left, right in proof for node in left + right]
        for *_, proof in expected
    ]
    assert_same_rows(
        actual,
        [
            (row[0], *digests, hashed(nodes), root)
            for (row, *digests, _), nodes in zip(expected, siblings)
        ],
    )
    level_dirs = sorted(folder.name for folder in Path(output, "documents").iterdir())
    assert level_dirs == [
        f"level-{level}" for level in range(0, 3 if stride == 1 else 4, stride)
    ]


def test_reloaded_manifest_proves_selected_documents_and_detects_tampering(
    spark, output
):
    rows = make_doc_rows({"a": 600})
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    build_manifest(docs, output, keep=["lang"])
    manifest, (root, expected) = read_manifest(spark, output), build_reference_manifest(
        rows
    )
    proofs = build_inclusion_proofs(
        manifest,
        spark.createDataFrame(
            [(rows[300][0],), (rows[300][0],), (0,)], "doc_id bigint"
        ),
    )
    assert_same_rows(proofs, [((rows[300][0], "en"), *expected[300][1:])])
    assert not any(
        keyword in get_physical_plan(build_inclusion_proofs(manifest))
        for keyword in ("Python", "Arrow", "Broadcast")
    )

    docs_with_proofs = docs.join(proofs, col("doc_id") == col("entry.doc_id"))
    for overrides, is_intact in (
        ({}, True),
        ({"text": upper("text")}, False),
        ({"lang": lit(None)}, False),
    ):
        assert (
            docs_with_proofs.withColumns(overrides)
            .select(compute_root_from_proof(leaf_digest(), "proof") == root)
            .first()[0]
            == is_intact
        )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    docs = spark.createDataFrame([(None,) * 5], SCHEMAS["documents"])
    manifest = build_manifest(docs, str(tmp_path / "one"))
    leaf = hashed("-----")
    assert manifest.root == leaf
    assert_same_rows(build_inclusion_proofs(manifest), [((None,), leaf, leaf, [])])
    empty_manifest = build_manifest(docs.limit(0), str(tmp_path / "none"))
    assert (
        empty_manifest.root is None
        and build_inclusion_proofs(empty_manifest).collect() == []
    )
