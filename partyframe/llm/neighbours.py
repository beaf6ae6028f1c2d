"""Approximate nearest neighbour search using a permutation index.

Each vector is represented by a ranking of its nearest pivots, and nearby vectors have similar rankings (Amato and
Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008). Rows that share a nearest pivot
form a *cell*. Cells are ordered so that nearby ones are adjacent, then partitioned into *segments* of bounded size,
each with its own inverted index from pivot to rows. A large cell spans several segments to avoid task skew, and a query
probes only the segments whose cells can contain its neighbours.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from partyframe.llm.corpus import broadcast_if_small, spans_to_indexes
from partyframe.operators.joins import concat
from partyframe.operators.skew import find_hot_keys, split_by_hot_keys
from partyframe.sources.local import from_arrow
from partyframe.storage.workspace import materialize

DEFAULT_NUM_PIVOTS = 2048
DEFAULT_PREFIX_LENGTH = 128
SEGMENT_ROWS = 8192
# Approximate cap on vector elements per segment, so high-dimensional vectors get fewer rows per segment.
_MAX_SEGMENT_ELEMENTS = 1 << 21
_BATCH_ROWS = 512
_INITIAL_RERANK_FACTOR = 8
# Upper bound on the error of distances computed by matrix multiplication, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-6

_CELL_ASSIGNMENT_SCHEMA = "vec_id bigint, vector array<double>, cell int, radius double"
_SEGMENT_SCHEMA = "segment bigint, ids binary, vectors binary, list_starts binary, members binary, positions binary"
_PROBE_SCHEMA = "segment bigint, visitors bigint, query_ids binary, query_vectors binary, query_pivots binary"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Cells(NamedTuple):
    """Ordered pivots with each cell's bounding radius and row offset. Cell ``i`` spans ``starts[i]:starts[i + 1]``."""

    pivots: np.ndarray
    radii: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class PermutationIndex:
    """Cell metadata, the permutation prefix length, and a DataFrame with one row per segment."""

    cells: Cells
    prefix: int
    segments: DataFrame
    num_segments: int
    segment_rows: int


def nearest_of_each_length(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run :func:`search` with one index per vector dimension, since distance is undefined across dimensions."""
    dimension = F.size("embedding")
    widths = [
        width
        for (width,) in queries.select(dimension)
        .where(dimension > 0)
        .distinct()
        .collect()
    ] or [1]
    indexes = (build_index(embeddings.where(dimension == width)) for width in widths)
    return concat(
        [
            search(index, queries.where(dimension == width), k)
            for index, width in zip(indexes, widths)
        ]
    )


def build_index(
    embeddings: DataFrame,
    num_pivots: int = DEFAULT_NUM_PIVOTS,
    prefix: int = DEFAULT_PREFIX_LENGTH,
    segment_rows: int = SEGMENT_ROWS,
) -> PermutationIndex:
    """Build an index over all valid ``(vec_id, embedding)`` rows.

    The pivots are a deterministic sample of at most ``num_pivots`` distinct vectors. Rows with a null id are dropped,
    as are vectors that are null, all zero, or contain a null or non-finite value. The remaining vectors must have the
    same dimension. Ids are deduplicated by keeping the smallest vector. Empty input produces an empty index.
    """
    rows = _get_valid_vectors(embeddings)
    (width, total_rows), *other_widths = rows.groupBy(F.size("vector")).count().take(
        2
    ) or [(1, 0)]
    if other_widths:
        raise ValueError(
            "the vectors differ in length; search them with nearest_of_each_length"
        )
    sample = (
        rows.orderBy(xxhash64("vec_id", lit("pivot")), "vec_id")
        .limit(num_pivots)
        .toArrow()
    )
    pivots = _order_pivots_by_mst(np.unique(_to_matrix(sample, width), axis=0))
    prefix = min(prefix, len(pivots))
    pivots_bc = embeddings.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches):
            vectors = _to_matrix(chunk, width)
            cell = (
                _compute_pivot_distances(vectors, pivots_bc.value)[0]
                .argmin(axis=1)
                .astype(np.int32)
            )
            radius = np.linalg.norm(vectors - pivots_bc.value[cell], axis=1)
            yield from chunk.append_column("cell", [cell]).append_column(
                "radius", [radius]
            ).to_batches()

    def build_postings(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("vec_id")
        vectors = _to_matrix(segment, width)
        nearest = _downcast(_nearest_pivots(vectors, pivots_bc.value, prefix).ravel())
        order = np.argsort(nearest, kind="stable")
        return _serialize_arrays(
            segment=segment["segment"][0],
            ids=segment["vec_id"].to_numpy(),
            vectors=_downcast(vectors),
            list_starts=np.searchsorted(
                nearest[order], np.arange(len(pivots_bc.value) + 1)
            ),
            members=_downcast(order // prefix),
            positions=_downcast(order % prefix),
        )

    segment_rows = max(1, min(segment_rows, _MAX_SEGMENT_ELEMENTS // width))
    num_segments = max(1, math.ceil(total_rows / segment_rows))
    segment_rows = max(1, math.ceil(total_rows / num_segments))
    assignments = materialize(
        rows.mapInArrow(assign_cells, _CELL_ASSIGNMENT_SCHEMA), "vectors"
    )
    cells = _compute_cell_stats(assignments, pivots)
    offsets = pa.table(
        {
            "cell": np.arange(len(pivots)),
            "start": cells.starts[:-1],
            "size": np.diff(cells.starts),
        }
    )
    with_offsets = assignments.join(
        broadcast(from_arrow(embeddings.sparkSession, offsets)), "cell"
    )
    position = col("start") + pmod(xxhash64("vec_id"), "size")
    segmented = with_offsets.select(
        "vec_id", "vector", floor(position / segment_rows).alias("segment")
    )
    return PermutationIndex(
        cells,
        prefix,
        segmented.groupBy("segment").applyInArrow(build_postings, _SEGMENT_SCHEMA),
        num_segments,
        segment_rows,
    )


def search(index: PermutationIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest rows found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed rows and is cleaned the same way. A query never matches the row with
    its own id. The score is the exact Euclidean distance, with ties broken by the smaller id.

    A query first probes one segment of its own cell. The ``k``-th distance found there is used to prune more distant
    cells, which is lossless by the triangle inequality, and the segments of the remaining cells are then probed.
    Pruning has little effect on unclustered data.

    Within a segment, the inverted index ranks rows by footrule distance. Candidates are reranked by exact distance in
    that order, doubling the depth until the results stop improving. The depth is not capped: rows that the pivots
    cannot distinguish are all compared.
    """
    pivots = index.cells.pivots
    valid_queries = _get_valid_vectors(queries).where(
        (F.size("vector") == pivots.shape[1]) & lit(len(pivots) > 0)
    )
    valid_queries = materialize(valid_queries, "queries")
    segments = materialize(index.segments, "segments")
    first_pass = materialize(
        _search_segments(index, segments, _route(index, valid_queries), k), "neighbours"
    )

    search_radius = when(count("*") >= k, F.max("score")).alias("reach")
    search_radii = first_pass.groupBy(col("query_id").alias("vec_id")).agg(
        search_radius
    )
    with_radius = valid_queries.join(
        search_radii.hint("merge"), "vec_id", "left"
    ).fillna(math.inf, ["reach"])
    candidates = first_pass.union(
        _search_segments(index, segments, _route(index, with_radius), k)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _compute_cell_stats(assignments: DataFrame, pivots: np.ndarray) -> Cells:
    stats = assignments.groupBy("cell").agg(count("*"), F.max("radius")).toArrow()
    cell, size, radius = (column.to_numpy() for column in stats.columns)
    sizes = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    sizes[cell], radii[cell] = size, radius
    return Cells(pivots, radii, np.cumulative_sum(sizes, include_initial=True))


def _route(index: PermutationIndex, asked: DataFrame) -> DataFrame:
    """Batch queries by target segment: their initial segment or, given a ``reach`` column, all others in range."""
    prefix = index.prefix
    segment_rows = index.segment_rows
    cells_bc = asked.sparkSession.sparkContext.broadcast(tuple(index.cells))

    def build_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = Cells(*cells_bc.value)
        for chunk in _slice_batches(batches):
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk, cells.pivots.shape[1])
            search_radii = (
                chunk["reach"].to_numpy() if "reach" in chunk.column_names else None
            )
            compact_vectors = _downcast(vectors)
            prefixes = _downcast(_nearest_pivots(vectors, cells.pivots, prefix))
            for segment, query_indices in _route_queries(
                cells, segment_rows, ids, vectors, search_radii
            ):
                yield from _serialize_arrays(
                    segment=pa.scalar(segment),
                    visitors=pa.scalar(len(query_indices)),
                    query_ids=ids[query_indices],
                    query_vectors=compact_vectors[query_indices],
                    query_pivots=prefixes[query_indices],
                ).to_batches()

    return materialize(asked.mapInArrow(build_probes, _PROBE_SCHEMA), "visits")


def _route_queries(
    cells: Cells,
    segment_rows: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    search_radii: np.ndarray | None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segment to probe, with the indices of the queries routed to it."""
    distances, error = _compute_pivot_distances(vectors, cells.pivots)
    starts = cells.starts[:-1]
    sizes = np.diff(cells.starts)
    nonempty_cells = np.flatnonzero(sizes)
    query_cells = nonempty_cells[distances[:, nonempty_cells].argmin(axis=1)]
    # Hash the ids to distribute a large cell's queries across its segments.
    initial = (
        starts[query_cells] + (ids * 0x5851F42D4C957F2D >> 16) % sizes[query_cells]
    ) // segment_rows
    if search_radii is None:
        yield from (
            (segment, np.flatnonzero(initial == segment))
            for segment in np.unique(initial).tolist()
        )
        return

    # A cell's rows lie within its radius, and are no farther from their own pivot than from the query's nearest pivot.
    lower_bounds = np.maximum(
        distances - cells.radii, (distances - distances.min(axis=1, keepdims=True)) / 2
    )
    in_range = ~(lower_bounds - error > search_radii[:, None]) & (sizes > 0)
    probe_cells = np.flatnonzero(in_range.any(axis=0))
    firsts = starts[probe_cells] // segment_rows
    lasts = (cells.starts[probe_cells + 1] - 1) // segment_rows
    for segment in np.unique(spans_to_indexes(firsts, lasts - firsts + 1)).tolist():
        segment_cells = probe_cells[
            np.searchsorted(lasts, segment) : np.searchsorted(firsts, segment, "right")
        ]
        if len(
            query_indices := np.flatnonzero(
                in_range[:, segment_cells].any(axis=1) & (initial != segment)
            )
        ):
            yield segment, query_indices


def _search_segments(
    index: PermutationIndex, segments: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest rows per query and segment. Hot segments are salted and replicated to reduce skew."""
    prefix = index.prefix

    def search_segment(segment: pa.Table, query_batches: pa.Table) -> pa.Table:
        searcher = _Segment(prefix, **_deserialize_arrays(segment, 0))
        results = [
            searcher.search(k, **_deserialize_arrays(query_batches, i))
            for i in range(query_batches.num_rows)
        ]
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    def add_salt_count(rows: DataFrame) -> DataFrame:
        salt_counts = probes.groupBy("segment").agg(
            ceil(F.sum("visitors") / index.segment_rows).alias("lanes")
        )
        joined = rows.join(
            broadcast_if_small(salt_counts, index.num_segments), "segment"
        )
        # Both sides of the cogroup derive from the probes. Re-alias the columns to avoid ambiguous references.
        return joined.toDF(*joined.columns)

    replicas = add_salt_count(segments).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_probes = add_salt_count(probes).withColumn(
        "lane", pmod(xxhash64("query_ids"), "lanes")
    )
    cogrouped = replicas.groupBy("segment", "lane").cogroup(
        salted_probes.groupBy("segment", "lane")
    )
    return cogrouped.applyInArrow(search_segment, from_arrow_schema(_RESULT_SCHEMA))


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so checking the min and max catches every non-finite value.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = F.size(array_compact("vector")) == F.size("vector")
    valid_rows = rows.where(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    duplicate_ids = find_hot_keys(rows, ["vec_id"], 1)
    if duplicate_ids is None:
        return valid_rows
    unique_rows, duplicate_rows = split_by_hot_keys(valid_rows, duplicate_ids)
    return unique_rows.unionByName(
        duplicate_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield from (
            pa.table(batch.slice(start, _BATCH_ROWS))
            for start in range(0, batch.num_rows, _BATCH_ROWS)
        )


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast doubles or non-negative integers to a smaller dtype when the cast is lossless."""
    with np.errstate(over="ignore"):
        compact = values.astype(
            np.float32
            if values.dtype.kind == "f"
            else np.min_scalar_type(values.max(initial=0))
        )
    return compact if np.array_equal(compact, values) else values


def _serialize_arrays(**values: np.ndarray | pa.Scalar) -> pa.Table:
    """Return a single-row table with each array serialized to bytes, preserving its dtype and shape."""

    def to_bytes(array: np.ndarray) -> bytes:
        np.save(buffer := BytesIO(), array)
        return buffer.getvalue()

    return pa.table(
        {
            name: [to_bytes(v) if isinstance(v, np.ndarray) else v.as_py()]
            for name, v in values.items()
        }
    )


def _deserialize_arrays(rows: pa.Table, place: int) -> dict[str, np.ndarray]:
    row = rows.slice(place, 1).to_pylist()[0]
    return {
        name: np.load(BytesIO(value))
        for name, value in row.items()
        if isinstance(value, bytes)
    }


def _compute_pivot_distances(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector-to-pivot distance matrix and a rounding error bound for each vector."""
    centre = pivots.mean(axis=0)
    vectors = vectors - centre
    pivots = pivots - centre
    vec_sq = np.square(vectors).sum(axis=1, keepdims=True)
    pivot_sq = np.square(pivots).sum(axis=1)
    return np.sqrt(
        np.maximum(vec_sq + pivot_sq - 2 * vectors @ pivots.T, 0)
    ), _ROUNDING_TOLERANCE * np.sqrt(vec_sq + pivot_sq.max())


def _order_pivots_by_mst(pivots: np.ndarray) -> np.ndarray:
    """Order pivots as Prim's algorithm adds them to a minimum spanning tree, which keeps clusters contiguous."""
    if not len(pivots):
        return pivots
    distances = _compute_pivot_distances(pivots, pivots)[0]
    order = [0]
    unvisited = np.arange(1, len(pivots))
    min_distances = distances[0]
    while len(unvisited):
        order.append(unvisited[min_distances[unvisited].argmin()])
        unvisited = unvisited[unvisited != order[-1]]
        min_distances = np.minimum(min_distances, distances[order[-1]])
    return pivots[order]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    nearest = np.empty((len(vectors), prefix), np.int32)
    if not prefix:
        return nearest
    # Centre on the median of the pivots to keep dot products precise for data far from the origin.
    centre = np.median(pivots, axis=0)
    centred = pivots - centre
    half_sq_norms = np.square(centred).sum(axis=1) / 2
    for start in range(0, len(vectors), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        distances = half_sq_norms - (vectors[batch] - centre) @ centred.T
        indices = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        nearest[batch] = np.take_along_axis(
            indices, np.take_along_axis(distances, indices, 1).argsort(axis=1), 1
        )
    return nearest


class _Segment:
    """An in-memory index segment, searched by a single task.

    A pivot missing from a prefix is assigned position ``prefix``. Rows that share no pivot with a query are therefore
    at distance prefix * (prefix + 1), and each shared pivot subtracts 2 * (prefix - the larger of its two positions).
    Each posting list is expanded once into a dense array of weights (prefix - position), so scoring is vectorized.
    """

    def __init__(
        self,
        prefix: int,
        ids: np.ndarray,
        vectors: np.ndarray,
        list_starts: np.ndarray,
        members: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        self._ids = ids
        self._vectors = vectors.astype(np.float64)
        self._farthest = prefix * (prefix + 1)
        weights = _downcast(prefix - np.arange(prefix))
        self._of_query = np.repeat(weights[:, None], len(ids), axis=1)
        self._lists = np.zeros((len(list_starts) - 1, len(ids)), weights.dtype)
        self._lists[
            np.repeat(np.arange(len(self._lists)), np.diff(list_starts)), members
        ] = weights[positions]

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance from a query with the given nearest pivots."""
        overlap = self._lists.take(pivots, axis=0)
        np.minimum(overlap, self._of_query, out=overlap)
        return self._farthest - 2 * overlap.sum(
            axis=0, dtype=np.min_scalar_type(self._farthest)
        )

    def search(
        self,
        k: int,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        query_pivots: np.ndarray,
    ) -> pa.RecordBatch:
        """Return the ``k`` nearest rows found for each query in a batch."""
        results = []
        for query_id, query, pivots in zip(
            query_ids, query_vectors.astype(np.float64), query_pivots
        ):
            candidates = np.argsort(self.footrule(pivots), kind="stable")
            results.append(
                _rerank(
                    query,
                    self._vectors,
                    candidates[self._ids[candidates] != query_id],
                    k,
                )
            )
        rows, scores = zip(*results)
        query_id_col = np.repeat(query_ids, [len(nearest) for nearest in rows])
        return pa.record_batch(
            [query_id_col, self._ids[np.concatenate(rows)], np.concatenate(scores)],
            _RESULT_SCHEMA,
        )


def _rerank(
    query: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest candidates and their distances, doubling the depth until the top 2k stop changing."""
    best, scores = candidates[:0], np.empty(0)
    start, stop = 0, _INITIAL_RERANK_FACTOR * k
    while start < len(candidates):
        diffs = vectors.take(candidates[start:stop], axis=0)
        diffs -= query
        rows = np.concatenate([best, candidates[start:stop]])
        distances = np.concatenate(
            [scores, np.sqrt(np.square(diffs, out=diffs).sum(axis=1))]
        )
        order = np.lexsort((rows, distances))[: 2 * k]
        if order.max() < len(best):
            break
        best = rows[order]
        scores = distances[order]
        start = stop
        stop = 2 * stop
    return best[:k], scores[:k]
