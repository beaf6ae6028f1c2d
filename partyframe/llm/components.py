"""Connected components of a graph whose nodes are 64-bit integers."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from partyframe.arrow import coalesce_batches
from partyframe.operators.joins import join_lookup
from partyframe.storage.workspace import materialize

LINK_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Each iteration contracts edges within bounded range partitions, then
    merges the partial components with the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). No step increases the edge count or collects a node's neighbours in one place. Each
    iteration is materialized, so recovering from a lost executor is cheap.
    """
    edges = materialize(edges, "links")
    while True:
        tasks = max(1, math.ceil(edges.count() / links_per_task))
        edges = materialize(
            edges.repartitionByRange(tasks, "root", "node").mapInArrow(
                contract, LINK_SCHEMA
            ),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each coalesced batch to one edge per non-root node, pointing to the minimum of its local component."""
    for batch in coalesce_batches(batches):
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = find_component_roots(*endpoints.reshape(2, -1), len(nodes))
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node reachable from each node in ``range(num_nodes)`` over undirected ``(src, dst)`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no root has any."""
    endpoints = edges.select("node", lit(1).alias("is_member")).union(
        edges.select("root", lit(0))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_member") + 1 - F.min("is_member")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("smallest")
    )
    return join_lookup(edges, min_roots, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_roots, ["node"])
        .select(new_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
