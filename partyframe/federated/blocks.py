"""Block format for training data: a few dense matrices per party instead of one row per sample.

A *block* is a row containing the group keys, ``width``, ``num_samples`` and ``cells``, a serialized matrix of doubles.
For labelled samples, the last matrix column is the label.

*Packed* blocks contain the raw samples and work with any rule. *Condensed* blocks are specific to least squares and are
much smaller: they replace a party's matrix ``X`` with a matrix ``R`` of at most ``width`` rows such that
``R.T @ R = X.T @ X``. For any weights, ``R`` gives the same gradient and squared error as ``X``, so the samples are
scanned once regardless of the number of rounds and models. This also holds with noise: for independent Gaussian noise
``e`` on each row, ``X.T @ e`` and ``R.T @ e`` have the same Gaussian distribution.

Both formats are built map-side, a few megabytes at a time, so memory use is bounded regardless of party size, party
count or input partition size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, concat, spark_partition_id
from pyspark.sql.types import StructType

from partyframe.arrow import (
    BUFFER_BYTES,
    to_struct_type,
    coalesce_batches,
    flush_batches,
    group_rows,
)
from partyframe.session import parallelism

Batches = Iterable[pa.RecordBatch]

PACKED_BLOCK_BYTES = 256 << 10
# Bytes of samples to group at a time; grouping makes several copies. Packed blocks are not merged afterwards, so
# packing uses a larger buffer to avoid undersized blocks.
_CONDENSING_BYTES = 2 << 20
_PACKING_BYTES = 8 << 20
# Maximum groups whose factors a task buffers. Beyond this they are flushed and merged after the shuffle, which can
# spill to disk.
_MAX_BUFFERED_GROUPS = 1 << 14
# Blocks are large rows, so cap the Arrow batch size. Spark would otherwise send a task 64 MB at a time.
BLOCK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
# Maximum upstream tasks whose factors for a group are merged by one task. Larger clusters use a multi-level merge.
FAN_IN = 64
_MAX_NARROW_WIDTH = 32
_BLOCK_SCHEMA = "width int, num_samples bigint, cells binary"


def pack_samples(samples: DataFrame, labelled: bool = False) -> DataFrame:
    """Pack each party's usable samples into one or more blocks without a shuffle."""
    return _map_packed(
        _to_matrix_rows(samples, ["party_id"], labelled),
        ["party_id"],
        _PACKING_BYTES,
        iter,
    )


def condense(
    samples: DataFrame,
    widths: Collection[int],
    keys: Sequence[str] = ("party_id",),
    labelled: bool = False,
) -> DataFrame:
    """Reduce usable samples to one condensed block per group and width, keeping only the given feature ``widths``.

    Uses tall-and-skinny QR factorization (Demmel et al., SIAM J. Sci. Comput. 2012): each task factorizes its rows,
    then the factors are stacked and factorized again. Unlike forming the Gram matrix, this preserves input precision.
    """
    rows = _to_matrix_rows(
        samples.filter(array_size("features").isin(list(widths))), keys, labelled
    )
    merge_fn = partial(_merge_partition, keys, ["num_samples"], BUFFER_BYTES)
    is_narrow = max(widths, default=0) <= _MAX_NARROW_WIDTH
    return _tree_merge(
        _map_packed(rows, keys, _CONDENSING_BYTES, merge_fn), keys, merge_fn, is_narrow
    )


def merge_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str] = ("num_samples",),
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Merge blocks with the same ``keys`` and width into one condensed block, summing the ``counts`` columns."""
    blocks = blocks.select(*keys, "width", *counts, "cells")
    merge_fn = partial(_merge_partition, keys, counts, buffer_bytes)
    return _tree_merge(blocks.mapInArrow(merge_fn, blocks.schema), keys, merge_fn)


def to_matrix(cells: pa.BinaryScalar, width: int) -> np.ndarray:
    """Return a read-only matrix view of a block's ``cells``. Runs on executors."""
    return np.frombuffer(cells.as_buffer()).reshape(-1, width)


def _to_matrix_rows(
    samples: DataFrame, keys: Sequence[str], labelled: bool
) -> DataFrame:
    features = col("features").cast("array<double>")
    return samples.select(
        *keys, (concat(features, array("label")) if labelled else features).alias("row")
    )


def _tree_merge(
    blocks: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[Batches], Batches],
    is_narrow: bool = False,
) -> DataFrame:
    """Tree-reduce per-task factors so a group that spans every partition does not bottleneck on one task."""
    num_cores = parallelism(blocks.sparkSession)
    # Let AQE choose the partition count only for narrow matrices, where merging costs little CPU per byte.
    partition_args = [] if is_narrow else [num_cores]
    # A large scan has roughly one task per file, regardless of the core count.
    num_branches = max(num_cores, len(blocks._jdf.inputFiles()))
    while True:
        num_branches = math.ceil(num_branches / FAN_IN)
        salt_cols = [spark_partition_id() % num_branches] if num_branches > 1 else []
        shuffled = blocks.repartition(
            *partition_args, *keys, "width", *salt_cols
        ).sortWithinPartitions(*keys, "width")
        blocks = shuffled.mapInArrow(merge_fn, blocks.schema)
        if not salt_cols:
            return blocks


def _map_packed(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    map_fn: Callable[[Batches], Batches],
) -> DataFrame:
    schema = StructType(
        [*(rows.schema[key] for key in keys), *to_struct_type(_BLOCK_SCHEMA)]
    )
    # Unlike a loop, ``map`` releases each input batch as soon as it is packed.
    pack_batch = partial(_pack_batch, keys=keys)
    return rows.mapInArrow(
        lambda batches: map_fn(map(pack_batch, coalesce_batches(batches, limit))),
        schema,
    )


def _pack_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    rows, offsets = group_rows(
        batch.append_column("width", batch["row"].value_lengths()), [*keys, "width"]
    )
    values = rows["row"].values.to_numpy()
    row_starts = rows["row"].offsets.to_numpy()
    size_splits = np.searchsorted(
        row_starts, np.arange(0, len(values), PACKED_BLOCK_BYTES // values.itemsize)
    )
    splits = np.union1d(offsets, size_splits)
    cells = pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(row_starts[splits])]
    )
    block_keys = rows.drop_columns("row").take(splits[:-1])
    return block_keys.append_column(
        "num_samples", pa.array(np.diff(splits), pa.int64())
    ).append_column("cells", cells)


def _merge_partition(
    keys: Sequence[str], counts: Sequence[str], buffer_bytes: int, blocks: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's blocks in bounded memory. Input sorted by group yields exactly one block per group.

    Incoming blocks are buffered until they reach the size of the accumulated factors. This keeps memory low with few
    groups and avoids frequent refactorization with many. Factors are flushed once they exceed ``buffer_bytes`` or
    ``_MAX_BUFFERED_GROUPS``.
    """
    group_keys, factors, pending, pending_bytes = [*keys, "width"], [], [], 0
    for batch in filter(len, blocks):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes < max(
            min(_CONDENSING_BYTES, buffer_bytes),
            sum(factor.nbytes for factor in factors),
        ):
            continue
        merged = _merge_batch(
            pa.concat_batches([*factors, flush_batches(pending)]), group_keys, counts
        )
        if merged.nbytes > buffer_bytes or merged.num_rows > _MAX_BUFFERED_GROUPS:
            yield merged.slice(0, merged.num_rows - 1)
            # Copy the last row, since a slice would keep the flushed rows in memory.
            merged = merged.take([merged.num_rows - 1])
        factors, pending_bytes = [merged], 0
    yield from (
        [_merge_batch(pa.concat_batches(factors + pending), group_keys, counts)]
        if pending
        else factors
    )


def _merge_batch(
    batch: pa.RecordBatch, group_keys: Sequence[str], counts: Sequence[str]
) -> pa.RecordBatch:
    blocks, offsets = group_rows(batch, group_keys)
    merged = {name: blocks[name].take(offsets[:-1]) for name in group_keys}
    merged |= {
        name: np.add.reduceat(blocks[name].to_numpy(), offsets[:-1]) for name in counts
    }
    merged["cells"] = _factorize_groups(
        blocks["cells"], offsets, merged["width"].to_pylist()
    )
    return pa.RecordBatch.from_pydict(merged, batch.schema)


def _factorize_groups(
    cells: pa.BinaryArray, offsets: np.ndarray, widths: Sequence[int]
) -> list[bytes]:
    """Compute the R factor of each group delimited by ``offsets``.

    ``cells`` must not be a sliced array. Small groups with the same shape are batched into one QR call.
    """
    sizes = (
        np.add.reduceat(pc.binary_length(cells).to_numpy(), offsets[:-1])
        // np.dtype(float).itemsize
    )
    values = np.frombuffer(cells.buffers()[-1], count=sizes.sum())
    starts = sizes.cumsum() - sizes
    groups_by_shape = defaultdict(list)
    factors = [b""] * len(sizes)
    for group, shape in enumerate(zip(sizes.tolist(), widths)):
        groups_by_shape[shape].append(group)
    for (size, width), same_shape_groups in groups_by_shape.items():
        windows = sliding_window_view(values, size)
        for groups in batched(
            same_shape_groups, math.ceil(PACKED_BLOCK_BYTES / (size * values.itemsize))
        ):
            matrices = windows[starts.take(groups)].reshape(len(groups), -1, width)
            for group, factor in zip(groups, _compute_r_factors(matrices)):
                factors[group] = factor.tobytes()
    return factors


def _compute_r_factors(matrices: np.ndarray) -> np.ndarray:
    """Compute each matrix's R factor, normalized to a non-negative diagonal so it is independent of row order."""
    factors = np.linalg.qr(matrices, mode="r")
    return factors * np.where(np.linalg.diagonal(factors) < 0, -1.0, 1.0)[..., None]
