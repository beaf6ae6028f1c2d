"""Merkle manifest for a corpus: a root hash that commits to every row, with a compact inclusion proof per row.

Each source has a tree over its documents, and a top-level tree is built over the source subroots. Each level is split
into groups of ``FAN_OUT`` nodes (the last may be smaller), and a group's parent is the SHA-256 of its concatenated hex
digests. This repeats until one node remains.

Only every ``stride``-th level is stored, as a table with one row per *aligned subtree*: the nodes that share an
ancestor on the next stored level. Proof generation rebuilds the intermediate levels from that row and keeps only the
siblings. Row size is therefore bounded regardless of source size, and only one proof per subtree is shuffled;
per-document proofs are built in the task that uses them.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from partyframe.operators.joins import concat, join_lookup
from partyframe.storage import filesystem
from partyframe.storage.sorted_store import read_sorted, write_sorted
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import materialize, create_working_folder

FAN_OUT = 16
STRIDE = 2
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"
_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The ``root`` hash (``None`` for an empty corpus) and every ``stride``-th level of both tiers, bottom-up.

    Each row of a level has the ``tree`` key, the ``subtree`` index, the ``width`` of the full level in that tree, and
    the ordered ``nodes``. Every node has a ``digest``, and leaf nodes also have the ``entry`` they represent.
    """

    root: str | None
    stride: int
    documents: list[DataFrame]
    sources: list[DataFrame]


def leaf_digest(*columns: Column | str) -> Column:
    """Hash ``columns`` (default ``LEAF_COLUMNS``), encoding null as ``-`` and others as ``<byte length>:<text>``."""
    texts = [
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns or LEAF_COLUMNS
    ]
    return _hash(
        *(
            coalesce(F.concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def build_manifest(
    docs: DataFrame, location: str, keep: Sequence[str] = (), stride: int = STRIDE
) -> Manifest:
    """Hash every row of ``docs`` and write the manifest to a new directory, without shuffling the text.

    Leaves within a source are sorted by ``doc_id`` (nulls first), then by digest. Sources are sorted by their UTF-8
    bytes (nulls first). Duplicate rows become separate leaves, and a source with one leaf uses it as the subroot. Only
    ``LEAF_COLUMNS`` are hashed; columns in ``keep`` are stored with each leaf and returned with its proof.
    The root is independent of ``stride``, row order and partitioning.
    """
    if stride < 1:
        raise ValueError(f"the stride must be at least 1, not {stride}")
    spark = docs.sparkSession
    entry = struct("doc_id", *keep)
    leaves_df = materialize(
        docs.select("source", "doc_id", leaf_digest(), entry).toDF(
            "tree", "key", "digest", "entry"
        )
    )
    document_levels, subroots_df = _store_trees(
        leaves_df, filesystem.join(location, "documents"), stride
    )

    source_leaves_df = subroots_df.select(
        lit(0), "tree", "digest", struct(col("tree").alias("source"))
    )
    source_levels, roots_df = _store_trees(
        source_leaves_df.toDF(*leaves_df.columns),
        filesystem.join(location, "sources"),
        stride,
    )
    summary = {
        "root": roots_df.agg(F.max("digest")).first()[0],
        "stride": stride,
        "documents": document_levels,
        "sources": source_levels,
    }
    filesystem.create_text(
        spark, filesystem.join(location, _SUMMARY_FILE), json.dumps(summary)
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Load a saved manifest. The summary file is written last, so an interrupted build fails to load."""
    summary = json.loads(
        filesystem.read_text(spark, filesystem.join(location, _SUMMARY_FILE))
    )
    escaped_path = filesystem.escape_wildcards(location)
    tiers = {
        tier: [
            spark.read.parquet(_level_path(filesystem.join(escaped_path, tier), level))
            for level in summary[tier]
        ]
        for tier in ("documents", "sources")
    }
    return Manifest(**summary | tiers)


def build_inclusion_proofs(
    manifest: Manifest, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return ``entry``, ``leaf``, ``subroot`` and ``proof`` for all leaves, or only those matching ``doc_ids_df``.

    The entry contains ``doc_id`` and the ``keep`` columns. A proof lists the ``left`` and ``right`` siblings at each
    level from leaf to root. Only document subtrees that contain a requested leaf are rebuilt.
    """
    source_proofs_df = _build_proofs_top_down(manifest.sources, manifest.stride, None)
    subroot_proofs_df = source_proofs_df.select(
        col("entry.source").alias("tree"), col("digest").alias("top"), "proof"
    )
    levels = (
        manifest.documents
        if doc_ids_df is None
        else _select_ancestor_subtrees(manifest.documents, manifest.stride, doc_ids_df)
    )
    proofs_df = _build_proofs_top_down(
        levels, manifest.stride, subroot_proofs_df
    ).withColumn("doc_id", col("entry.doc_id"))
    if doc_ids_df is not None:
        proofs_df = join_lookup(
            proofs_df, doc_ids_df.select("doc_id"), ["doc_id"], "left_semi"
        )
    return proofs_df.select(
        "entry", col("digest").alias("leaf"), col("top").alias("subroot"), "proof"
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if neither was modified."""
    return aggregate(
        proof, leaf, lambda node, level: _hash(level["left"], node, level["right"])
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _hash(
        flatten(transform(proof, lambda level: F.concat(level["left"], level["right"])))
    )


def get_subtree_roots(subtrees_df: DataFrame, stride: int) -> DataFrame:
    """Return each stored subtree's ``tree`` and ``width``, with the index (``place``) and ``digest`` of its root."""
    root_expr = f"level_{stride}[0] AS digest"
    return _rebuild_subtree_levels(subtrees_df, stride).selectExpr(
        "tree", "width", "subtree AS place", root_expr
    )


def _hash(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _level_path(folder: str, level: int) -> str:
    return filesystem.join(folder, f"level-{level}")


def _store_trees(
    leaves_df: DataFrame, folder: str, stride: int
) -> tuple[list[int], DataFrame]:
    """Build and write the Merkle trees. Return the stored level numbers and the root ``digest`` of each ``tree``."""
    spark = leaves_df.sparkSession
    span = FAN_OUT**stride
    levels = []
    root_dfs = []
    sorted_table = StoredTable(spark, create_working_folder(spark, "leaves"))
    write_sorted(leaves_df, ["tree", "key", "digest"], sorted_table)
    indexed_df = read_sorted(sorted_table)
    extents_df = materialize(
        indexed_df.groupBy("tree").agg(
            F.min("place").alias("first"), count("*").alias("width")
        )
    )
    max_width = extents_df.agg(F.max("width")).first()[0] or 1

    nodes_df = join_lookup(indexed_df, extents_df, ["tree"]).withColumn(
        "place", col("place") - col("first")
    )
    subtrees_df = _group_into_subtrees(nodes_df, span, ["digest", "entry"])
    while True:
        levels.append(len(levels) * stride)
        path = _level_path(folder, levels[-1])
        subtrees_df.write.parquet(path)
        parents_df = get_subtree_roots(
            spark.read.schema(subtrees_df.schema).parquet(
                filesystem.escape_wildcards(path)
            ),
            stride,
        )
        root_dfs.append(
            parents_df.filter(col("width") <= span).select("tree", "digest")
        )
        if span ** len(levels) >= max_width:
            return levels, concat(root_dfs)
        nodes_df = parents_df.filter(col("width") > span).withColumn(
            "width", expr(f"(width - 1) div {span} + 1")
        )
        subtrees_df = _group_into_subtrees(nodes_df, span, ["digest"])


def _group_into_subtrees(
    nodes_df: DataFrame, span: int, fields: Sequence[str]
) -> DataFrame:
    grouped = nodes_df.groupBy(
        "tree", expr(f"place div {span}").alias("subtree"), "width"
    )
    sorted_nodes = array_sort(
        collect_list(struct("place", *fields)),
        lambda a, b: (a.place - b.place).cast("int"),
    )
    return grouped.agg(sorted_nodes.alias("nodes"))


def _has_parents(height: int) -> Column:
    """Check whether the level at ``height`` above a stored level has multiple nodes, and therefore a parent level."""
    return col("width") > FAN_OUT**height


def _rebuild_subtree_levels(subtrees_df: DataFrame, stride: int) -> DataFrame:
    """Add a column of digests for each subtree level, from the stored nodes in ``level_0`` up to the subtree root."""

    def compute_parent_digests(nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(FAN_OUT))
        return transform(starts, lambda start: _hash(F.slice(nodes, start, FAN_OUT)))

    subtrees_df = subtrees_df.withColumn("level_0", col("nodes.digest"))
    for height in range(stride):
        nodes = col(f"level_{height}")
        parents = when(_has_parents(height), compute_parent_digests(nodes)).otherwise(
            nodes
        )
        subtrees_df = subtrees_df.withColumn(f"level_{height + 1}", parents)
    return subtrees_df


def _siblings(height: int) -> Column:
    """For the node at ``offset`` in its subtree, return the left and right siblings of its ancestor at ``height``."""
    nodes = col(f"level_{height}")
    ancestor_index = floor(col("offset") / FAN_OUT**height).cast("int")
    num_left = ancestor_index % FAN_OUT
    left = F.slice(nodes, ancestor_index - num_left + 1, num_left)
    right = F.slice(nodes, ancestor_index + 2, FAN_OUT - 1 - num_left)
    return struct(left.alias("left"), right.alias("right"))


def _select_ancestor_subtrees(
    levels: Sequence[DataFrame], stride: int, doc_ids_df: DataFrame
) -> list[DataFrame]:
    """Filter each stored level to the subtrees on the path from a requested leaf to its subroot."""
    leaves_df = levels[0].select(
        "tree", "subtree", explode("nodes.entry.doc_id").alias("doc_id")
    )
    matched_df = join_lookup(
        leaves_df, doc_ids_df.select("doc_id"), ["doc_id"], "left_semi"
    ).drop("doc_id")
    subtree_keys_df = materialize(matched_df.distinct(), "subtrees")
    filtered_levels = []
    for subtrees_df in levels:
        filtered_levels.append(
            join_lookup(subtrees_df, subtree_keys_df, ["tree", "subtree"], "left_semi")
        )
        subtree_keys_df = subtree_keys_df.withColumn(
            "subtree", expr(f"subtree div {FAN_OUT**stride}")
        ).distinct()
    return filtered_levels


def _build_proofs_top_down(
    levels: Sequence[DataFrame], stride: int, root_proofs_df: DataFrame | None
) -> DataFrame:
    """Return each leaf's ``proof`` and tree root (``top``). ``root_proofs_df`` supplies both for the tree roots.

    Working top-down, each subtree is joined to the proof of its root, and its own siblings are prepended to that proof.
    """
    span, parents_df = FAN_OUT**stride, None
    local_proof = array().cast(_PROOF_SCHEMA)
    for height in range(stride):
        local_proof = when(
            _has_parents(height), array(*map(_siblings, range(height + 1)))
        ).otherwise(local_proof)

    for subtrees_df in reversed(levels):
        root_subtrees_df = subtrees_df.filter(col("width") <= span).select(
            "tree", "subtree"
        )
        if root_proofs_df is None:
            proofs_df = root_subtrees_df.withColumns(
                {"top": lit(None).cast("string"), "proof": array().cast(_PROOF_SCHEMA)}
            )
        else:
            proofs_df = join_lookup(
                root_subtrees_df, root_proofs_df.hint("merge"), ["tree"]
            )
        if parents_df is not None:
            proofs_df = proofs_df.unionByName(
                parents_df.select("tree", col("place").alias("subtree"), "top", "proof")
            )
        # Force a sort-merge join: proofs are much larger than their source rows, so Spark could wrongly broadcast them.
        joined_df = _rebuild_subtree_levels(
            join_lookup(subtrees_df, proofs_df.hint("merge"), ["tree", "subtree"]),
            stride,
        )
        nodes_df = joined_df.select("*", posexplode("nodes").alias("offset", "node"))
        parents_df = nodes_df.select(
            "tree", "node.*", "top", F.concat(local_proof, "proof").alias("proof")
        )
    return parents_df
