"""The corpus tables, and the two things every operator does with them: work on texts, and apply decisions."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from partyframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

BLOCK_BYTES = 1 << 20
# A task holds several copies of a batch outside the executor's heap, hundreds of megabytes at Spark's default size.
BATCH_BYTES = 5 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BROADCAST_BYTES = 64 << 20
# A key, and what a row costs in a hash table.
_BYTES_PER_DECISION = 128


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables in a data folder, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have texts reach Python in small batches, unless the session sets their size itself. No result depends on it.

    The ready-made queries and the pipeline's stages call this. The operators themselves change no setting.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """A text as Python can take it: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_blocks(
    work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text: Column | str,
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column computed by ``work``, which turns a task's blocks of texts into blocks of results.

    A block holds about ``block_bytes`` or one longer text, which bounds the memory that ``work`` needs. The texts
    arrive :func:`readable`.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return work(slice_by_size(batches, pc.binary_length, block_bytes))

    run.__name__ = work.__name__
    return arrow_udf(run, returns)(sanitize_text(text))


def slice_by_size(
    batches: Iterator[pa.Array], size: Callable[[pa.Array], pa.Array], limit: int
) -> Iterator[pa.Array]:
    """Cut arrays into slices whose values' ``size`` adds up to less than ``limit``, apart from that of the first."""
    for batch in batches:
        ends = np.cumsum(size(batch).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *cuts, len(batch)])
            if start < stop
        )


def spans_to_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each of ``starts`` over ``lengths`` places, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def document_key() -> Column:
    """What tells documents apart even if ids repeat, and puts them in order. Repeated rows have the same key."""
    return struct(col("doc_id"), xxhash64("text").alias("digest"))


def broadcast_if_small(
    decisions: DataFrame, rows: int, payload_bytes: int = 0
) -> DataFrame:
    """Broadcast decisions of at most ``MAX_BROADCAST_BYTES``, so that the texts need not move to meet them.

    Larger ones are joined by a shuffle, in which adaptive execution splits hot keys.
    """
    is_small = rows * _BYTES_PER_DECISION + payload_bytes <= MAX_BROADCAST_BYTES
    return broadcast(decisions) if is_small else decisions.hint("merge")


def unused_column_name(rows: DataFrame, wanted: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted += "_"
    return wanted
