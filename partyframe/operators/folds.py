"""User-defined stateful folds that process each key's rows in order and different keys in parallel."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.cloudpickle import dumps, loads
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.arrow import to_struct_type, records_to_batches, to_records
from partyframe.operators.ordering import Order
from partyframe.operators.running import RANGE_COLUMN, with_range_id
from partyframe.operators.skew import (
    HOT_KEY_THRESHOLD,
    find_hot_keys,
    split_by_hot_keys,
)
from partyframe.session import parallelism
from partyframe.storage.workspace import materialize

Row = Mapping[str, Any]
State = Any


@dataclass(frozen=True)
class ParallelFoldSpec:
    """Callbacks for folding consecutive segments of one key's rows in parallel.

    Attributes:
        summarize: Reduces a segment to a small summary, independently of its start state.
        skip: Computes the next segment's start state from a segment's start state and summary.
        merge: Combines the end states of two consecutive segments. Accumulators that do not affect state
            transitions can be reset in ``skip`` and summed here.
    """

    summarize: Callable[[Iterator[Row]], Any]
    skip: Callable[[State, Any], State]
    merge: Callable[[State, State], State]


@dataclass(frozen=True)
class Fold:
    """Definition of a stateful fold.

    Attributes:
        start: Builds the initial state, before any row is applied, from the key's first row.
        step: Computes the next state from the current state and a row.
        finish: Converts the final state to a mapping of output fields.
        schema: The schema of the output fields.
        shortcut: How to parallelize a hot key, if the fold supports it.
    """

    start: Callable[[Row], State]
    step: Callable[[State, Row], State]
    finish: Callable[[State], Row]
    schema: StructType | str
    shortcut: ParallelFoldSpec | None = None


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per key with its final state. ``order_by`` must have no ties within a key.

    Rows are streamed through the fold and never buffered per key. A general fold must process a key's rows
    sequentially, so provide a :class:`ParallelFoldSpec` if the data may be skewed: keys with more than ``hot_rows``
    rows are then split into segments and folded in parallel across all cores.
    """

    def fold_group(rows: Iterator[Row]) -> Iterator[Row]:
        first_row = next(rows)
        yield fold.finish(
            reduce(fold.step, chain([first_row], rows), fold.start(first_row))
        )

    def fold_sequentially(input_df: DataFrame) -> DataFrame:
        return _map_sorted_groups(
            input_df.repartition(*keys), keys, order_by, fold_group, fold.schema
        )

    if fold.shortcut is None:
        return fold_sequentially(df)
    df = materialize(df, "fold-input")
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return fold_sequentially(df)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return fold_sequentially(regular_df).unionByName(
        _fold_in_segments(hot_df, keys, order_by, fold)
    )


def _fold_in_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fold: Fold
) -> DataFrame:
    """Summarize the segments, derive their start states with a prefix scan, then fold each and merge the results."""
    spec = fold.shortcut
    segment_keys = [*keys, RANGE_COLUMN]

    def summarize_segment(rows: Iterator[Row]) -> Iterator[Row]:
        first_row = next(rows)
        yield {
            "_start": dumps(fold.start(first_row)),
            "_summary": dumps(spec.summarize(chain([first_row], rows))),
        }

    def compute_start_states(rows: Iterator[Row]) -> Iterator[Row]:
        segments = list(rows)
        summaries = (loads(segment["_summary"]) for segment in segments)
        for segment, state in zip(
            segments,
            accumulate(summaries, spec.skip, initial=loads(segments[0]["_start"])),
        ):
            yield {RANGE_COLUMN: segment[RANGE_COLUMN], "_entry": dumps(state)}

    def fold_segment(rows: Iterator[Row]) -> Iterator[Row]:
        start_state = loads(next(rows)["_entry"])
        yield {"_exit": dumps(reduce(fold.step, rows, start_state))}

    def merge_end_states(rows: Iterator[Row]) -> Iterator[Row]:
        yield fold.finish(
            reduce(spec.merge, (loads(segment["_exit"]) for segment in rows))
        )

    partitioned_df = with_range_id(df, [*keys, *order_by])
    num_partitions = parallelism(df.sparkSession)
    summaries_df = _map_sorted_groups(
        partitioned_df,
        segment_keys,
        order_by,
        summarize_segment,
        "_start binary, _summary binary",
    )
    start_states_df = _map_sorted_groups(
        summaries_df.repartition(*keys),
        keys,
        [RANGE_COLUMN],
        compute_start_states,
        f"{RANGE_COLUMN} int, _entry binary",
    )
    # Prepend each segment's start state as an extra row.
    seeded_df = partitioned_df.unionByName(
        start_states_df, allowMissingColumns=True
    ).repartitionById(num_partitions, RANGE_COLUMN)
    end_states_df = _map_sorted_groups(
        seeded_df,
        segment_keys,
        [isnull("_entry"), *order_by],
        fold_segment,
        "_exit binary",
    )
    return _map_sorted_groups(
        end_states_df.repartition(*keys),
        keys,
        [RANGE_COLUMN],
        merge_end_states,
        fold.schema,
    )


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    func: Callable[[Iterator[Row]], Iterable[Row]],
    schema: StructType | str,
) -> DataFrame:
    """Sort within partitions and stream each group of rows with the same keys through ``func``."""
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *to_struct_type(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        for key_values, rows in groupby(
            chain.from_iterable(map(to_records, batches)), itemgetter(*keys)
        ):
            key_fields = dict(zip(keys, key_values if len(keys) > 1 else [key_values]))
            yield from ({**key_fields, **fields} for fields in func(rows))

    sorted_df = df.sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(
        lambda batches: records_to_batches(process_partition(batches), arrow_schema),
        output_schema,
    )
