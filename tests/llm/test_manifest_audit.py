"""Test that audits detect any change to a corpus or its manifest. All rows and corruption are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from partyframe.llm.corpus import SCHEMAS
from partyframe.llm.manifest import build_manifest, build_inclusion_proofs
from partyframe.llm.manifest_audit import audit, diff_manifests, damaged_nodes
from tests.llm.test_manifest import build_reference_manifest
from tests.support import assert_same_rows

ROWS = [
    (doc_id, f"text {doc_id}", "en", "large" if doc_id < 600 else None, 6)
    for doc_id in range(620)
]
ROWS += [
    (None,) * 5,
    (700, "", "en", "lone", 0),
    (701, "é" * 10**6, "fr", "", 1),
    ROWS[0],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["documents"]).coalesce(2)


@pytest.fixture(scope="module")
def manifest(docs, tmp_path_factory):
    return build_manifest(docs, str(tmp_path_factory.mktemp("audit") / "manifest"))


def test_classifies_changed_missing_and_added_rows(spark, manifest, output):
    edited = (1, "Text 1", *ROWS[1][2:])
    moved = (*ROWS[2][:3], "lone", 6)
    added = (800, None, None, "new", 0)
    updated_docs = spark.createDataFrame(
        [edited, moved, *ROWS[4:], added, added, (None,) * 5], SCHEMAS["documents"]
    ).coalesce(2)
    expected = [
        (0, "missing", 0, 1),
        (1, "changed", 1, 1),
        (2, "changed", 1, 1),
        (3, "missing", 0, 1),
    ]
    expected += [(800, "added", 2, 0), (None, "added", 1, 0)]
    assert_same_rows(
        audit(
            manifest,
            updated_docs.selectExpr("*", "1 AS digest", "2 AS surplus"),
            manifest.root,
        ),
        expected,
    )
    assert_same_rows(
        diff_manifests(manifest, build_manifest(updated_docs, output, stride=3)),
        expected,
    )


def test_unchanged_corpus_has_no_findings_and_empty_corpus_reports_all_rows_missing(
    docs, manifest, output
):
    assert (
        audit(manifest, docs, manifest.root).isEmpty()
        and diff_manifests(manifest, manifest).isEmpty()
    )
    empty_manifest = build_manifest(docs.limit(0), output)
    assert audit(empty_manifest, docs.limit(0), None).isEmpty()
    assert diff_manifests(manifest, empty_manifest).agg(F.sum("rows_missing")).first()[
        0
    ] == len(ROWS)


def test_rejects_tampered_manifest_and_locates_corrupt_nodes(docs, manifest):
    leaf_level, upper_level = manifest.documents
    nodes = when(
        expr("subtree = 1 OR tree IS NULL"), F.slice("nodes", 2, 256)
    ).otherwise(col("nodes"))
    tampered = replace(
        manifest,
        documents=[
            leaf_level.withColumn("nodes", nodes).filter("NOT tree <=> 'lone'"),
            upper_level,
        ],
    )
    expected = [
        ("documents", "large", 2, 1),
        ("documents", None, None, 0),
        ("documents", "lone", None, 0),
    ]
    assert_same_rows(damaged_nodes(tampered, manifest.root), expected)
    assert_same_rows(damaged_nodes(manifest, "0" * 64), [("sources", None, None, 0)])
    with pytest.raises(ValueError, match="does not lead to the root"):
        audit(tampered, docs, manifest.root)


def test_selected_proofs_match_reference_for_any_source_tree_height(spark, manifest):
    selected_ids = {0, 599, 610, 700, None}
    proofs = build_inclusion_proofs(
        manifest, spark.createDataFrame(list(zip(selected_ids)), "doc_id bigint")
    )
    expected = [
        (row[0], *rest)
        for row, *rest in build_reference_manifest(ROWS)[1]
        if row[0] in selected_ids
    ]
    assert_same_rows(proofs.withColumn("entry", col("entry.doc_id")), expected)
