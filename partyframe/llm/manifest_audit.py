"""Audit a corpus against its Merkle manifest, and verify the manifest against a published root hash.

An inclusion proof shows that one row belongs to a corpus, but not that the corpus is complete. An audit checks both for
all rows at once, without building proofs. Each comparison weights one side +1 and the other -1, so tasks pre-aggregate
their rows before a single shuffle that carries digests rather than text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit, when

from partyframe.llm.manifest import FAN_OUT, Manifest, get_subtree_roots, leaf_digest
from partyframe.operators.joins import concat


def audit(manifest: Manifest, docs: DataFrame, root: str | None) -> DataFrame:
    """Return one row per ``doc_id`` whose rows in ``docs`` differ from those the published ``root`` commits to.

    ``rows_added`` and ``rows_missing`` count the differences, and ``status`` is ``added``, ``missing`` or, if both
    apply, ``changed``. Null is treated as a regular id, duplicate rows are counted, and columns outside the leaf digest
    are ignored. The root of an empty corpus is ``None``. Raises ``ValueError`` if the manifest does not match ``root``.
    """
    if not damaged_nodes(manifest, root).isEmpty():
        raise ValueError(
            f"the manifest does not lead to the root {root}; damaged_nodes says where"
        )
    return _summarize_changes(
        _get_leaves(manifest), docs.select("doc_id", leaf_digest().alias("digest"))
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return the :func:`audit` result for the new corpus using only the two manifests. Their strides may differ."""
    changes = _summarize_changes(_get_leaves(old), _get_leaves(new))
    return changes.limit(0) if old.root == new.root else changes


def damaged_nodes(manifest: Manifest, root: str | None) -> DataFrame:
    """Return the nodes whose stored digest differs from the one recomputed from their stored descendants.

    The result is empty if all leaves hash up to ``root``. A node is identified by its ``tier`` (``documents`` or
    ``sources``), ``source`` (documents tier only), ``level`` and ``place``. Subroots and the root have a null level.
    """
    source_leaves = manifest.sources[0].select(inline("nodes"))
    subroots = source_leaves.select(col("entry.source").alias("tree"), "digest")
    published = source_leaves.sparkSession.range(int(root is not None)).select(
        lit(0), lit(root).cast("string")
    )
    doc_mismatches = _find_digest_mismatches(
        manifest.documents, manifest.stride, subroots
    )
    source_mismatches = _find_digest_mismatches(
        manifest.sources, manifest.stride, published.toDF("tree", "digest")
    )
    return doc_mismatches.selectExpr(
        "'documents' AS tier", "tree AS source", "level", "place"
    ).union(source_mismatches.selectExpr("'sources'", "string(null)", "level", "place"))


def _get_leaves(manifest: Manifest) -> DataFrame:
    return (
        manifest.documents[0].select(inline("nodes")).select("entry.doc_id", "digest")
    )


def _diff_row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two sides, with ``surplus`` as actual minus expected."""
    signed = actual.withColumn("surplus", lit(1)).unionByName(
        expected.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(*actual.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def _summarize_changes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    added, missing = (
        F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (1, -1)
    )
    status = (
        when(missing == 0, "added").when(added == 0, "missing").otherwise("changed")
    )
    by_id = _diff_row_counts(expected, actual).groupBy("doc_id")
    return by_id.agg(
        status.alias("status"), added.alias("rows_added"), missing.alias("rows_missing")
    )


def _find_digest_mismatches(
    levels: Sequence[DataFrame], stride: int, roots: DataFrame
) -> DataFrame:
    """Compare each recomputed subtree root with its node on the next stored level, or with ``roots`` at the top."""
    stored = [roots.withColumns({"level": lit(None).cast("int"), "place": lit(0)})]
    recomputed = []
    for i, subtrees in enumerate(levels):
        parent_level = when(col("width") > FAN_OUT**stride, (i + 1) * stride)
        recomputed.append(
            get_subtree_roots(subtrees, stride)
            .withColumn("level", parent_level)
            .drop("width")
        )
        if i:
            stored.append(
                subtrees.select("tree", inline("nodes"), lit(i * stride).alias("level"))
            )
    return (
        _diff_row_counts(concat(stored), concat(recomputed))
        .select("tree", "level", "place")
        .distinct()
    )
