"""Compute a round's local updates by running each party's rule on its stored blocks, with a strategy per rule type."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from partyframe.arrow import coalesce_batches, records_to_batches
from partyframe.federated.blocks import (
    BLOCK_SETTINGS,
    PACKED_BLOCK_BYTES,
    Batches,
    to_matrix,
)
from partyframe.federated.rules import (
    LocalData,
    LocalRule,
    LocalUpdate,
    MeanOverSamples,
    MedianOverSamples,
    SumsOverSamples,
    get_parties_with_overrides,
    get_party_rule,
)
from partyframe.functions import vectors
from partyframe.operators.joins import concat
from partyframe.operators.ranks import MEDIAN_TRIM, medians_in_place, trimmed_means
from partyframe.operators.skew import find_hot_keys, split_by_hot_keys
from partyframe.session import default_settings
from partyframe.storage.workspace import checkpoint

# A party with more values than this (128 MB) is split across tasks unless its rule requires a single task.
MAX_PARTY_VALUES = 1 << 24

_MERGEABLE_RULE_TYPES = (MeanOverSamples, SumsOverSamples)
# (metadata columns, matrix)
_Block = tuple[dict[str, Any], np.ndarray]
# (candidate index, party ID, update)
_PartyUpdate = tuple[int, str, LocalUpdate]
_ELEMENT_SCHEMA = "candidate int, party_id string, pos int, value double"
_UPDATE_SCHEMA = pa.schema(
    {
        "candidate": pa.int32(),
        "party_id": pa.string(),
        "gradient": pa.list_(pa.float64()),
        "loss": pa.float64(),
        "num_samples": pa.int64(),
    }
)


class BlockPlacement(NamedTuple):
    """Blocks grouped by the strategy used to compute their party's update. Unused strategies are ``None``.

    Attributes:
        whole: Each party's blocks are contiguous within one partition and are passed to its rule as a single matrix.
            For median rules, only the terms are held in memory.
        averaged: The rule runs on each block, and the results are averaged per party.
        ranked: Each block emits its terms, and their medians are computed across tasks.
        summed: Each block emits partial sums, and the rule computes the update from their totals.
    """

    whole: DataFrame | None = None
    averaged: DataFrame | None = None
    ranked: DataFrame | None = None
    summed: DataFrame | None = None


def place(blocks: DataFrame, rule: LocalRule) -> BlockPlacement:
    """Partition packed blocks for a rule, once for all rounds. Only parties processed in a single task are shuffled.

    Their rows are sorted by value alone, so no rule can depend on the input order.
    """
    rules = [
        get_party_rule(rule, party)
        for party in (None, *get_parties_with_overrides(rule))
    ]
    mergeable = {}
    for strategy, kind in (("averaged", MeanOverSamples), ("summed", SumsOverSamples)):
        if any(isinstance(party_rule, kind) for party_rule in rules):
            mergeable[strategy] = blocks.where(_uses_rule_type(rule, kind))
    if all(isinstance(party_rule, _MERGEABLE_RULE_TYPES) for party_rule in rules):
        return BlockPlacement(**mergeable)
    whole = blocks.where(~_uses_rule_type(rule, _MERGEABLE_RULE_TYPES))
    ranked = None
    num_values = col("num_samples") * col("width")
    hot_keys = find_hot_keys(
        whole.where(_uses_rule_type(rule, MedianOverSamples)),
        ["party_id"],
        MAX_PARTY_VALUES,
        num_values,
    )
    if hot_keys is not None:
        whole, ranked = split_by_hot_keys(whole, hot_keys)
    metadata_cols = whole.drop("cells").columns
    partitioned = (
        whole.withColumn("stream", xxhash64("party_id"))
        .select(*metadata_cols, "cells")
        .repartition("party_id")
    )
    sorted_blocks = partitioned.sortWithinPartitions("party_id").mapInArrow(
        _sort_party_rows, partitioned.schema
    )
    with default_settings(blocks.sparkSession, BLOCK_SETTINGS):
        return BlockPlacement(checkpoint(sorted_blocks), ranked=ranked, **mergeable)


def average(
    updates: DataFrame, keys: Sequence[str], width: int, weighted: bool
) -> DataFrame:
    """Average ``gradient`` and ``loss`` per key, optionally weighted by sample count, and sum ``num_samples``."""
    weight = col("num_samples") if weighted else lit(1)
    return updates.groupBy(*keys).agg(
        vectors.divide(
            vectors.weighted_sum(col("gradient"), weight, width), F.sum(weight)
        ).alias("gradient"),
        (F.sum(col("loss") * weight) / F.sum(weight)).alias("loss"),
        F.sum("num_samples").alias("num_samples"),
    )


@dataclass(frozen=True)
class UpdateRequest:
    """One round's request for every party's local update at each row of ``candidates``."""

    rule: LocalRule
    candidates: np.ndarray
    labelled: bool
    seeds: list[int]

    def answers(self, placement: BlockPlacement) -> DataFrame:
        """Return each party's ``gradient``, ``loss`` and ``num_samples`` for each ``candidate``."""
        schema = from_arrow_schema(_UPDATE_SCHEMA)
        keys = ["candidate", "party_id"]
        update_dfs = []
        if placement.whole is not None:
            update_dfs.append(placement.whole.mapInArrow(self._whole_updates, schema))
        if placement.averaged is not None:
            block_updates = placement.averaged.mapInArrow(
                lambda rows: self._rows(self._updates(_iter_blocks(rows))), schema
            )
            update_dfs.append(
                average(block_updates, keys, self.candidates.shape[1], weighted=True)
            )
        if placement.ranked is not None:
            terms = placement.ranked.mapInArrow(self._terms, _ELEMENT_SCHEMA)
            medians = trimmed_means(terms, [*keys, "pos"], MEDIAN_TRIM).groupBy(*keys)
            medians = medians.agg(
                vectors.collect_vector(col("pos"), col("mean")).alias("medians"),
                F.max("size"),
            )
            update_dfs.append(medians.mapInArrow(self._finish_medians, schema))
        if placement.summed is not None:
            partial_sums = placement.summed.mapInArrow(
                self._sums, f"{_ELEMENT_SCHEMA}, size bigint"
            )
            totals = partial_sums.groupBy(*keys, "pos").agg(
                F.sum("value").alias("total"), F.sum("size").alias("size")
            )
            totals = totals.groupBy(*keys).agg(
                vectors.collect_vector(col("pos"), col("total")), F.max("size")
            )
            update_dfs.append(
                totals.toDF(*keys, "totals", "size").mapInArrow(
                    self._finish_totals, schema
                )
            )
        return concat(update_dfs)

    def _data(self, metadata: dict[str, Any], matrix: np.ndarray) -> LocalData:
        matrix.flags.writeable = False
        features, labels = (
            (matrix[:, :-1], matrix[:, -1]) if self.labelled else (matrix, None)
        )
        rng = np.random.default_rng([*self.seeds, metadata["stream"] % 2**64])
        return LocalData(
            features, labels, metadata["num_samples"], rng, metadata["party_id"]
        )

    def _whole_updates(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        def iter_party_updates() -> Iterator[_PartyUpdate]:
            for party, party_blocks in groupby(
                _iter_blocks(batches), key=lambda block: block[0]["party_id"]
            ):
                rule = get_party_rule(self.rule, party)
                if isinstance(rule, MedianOverSamples):
                    yield from self._median_updates(rule, party, party_blocks)
                else:
                    yield from self._updates(_concat_party_blocks(party_blocks))

        return self._rows(iter_party_updates())

    def _median_updates(
        self, rule: MedianOverSamples, party: str, blocks: Iterable[_Block]
    ) -> Iterator[_PartyUpdate]:
        """Yield a party's median updates, accumulating terms block by block.

        Samples are kept in memory only if there are multiple candidates.
        """
        blocks = list(blocks) if len(self.candidates) > 1 else blocks
        rng = None
        for candidate, weights in enumerate(self.candidates):
            buffer, num_samples = bytearray(), 0
            for data in (self._data(*block) for block in blocks):
                # Share one RNG across a party's blocks so the noise sequence does not restart for each block.
                rng = rng or data.random
                terms = np.asarray(
                    rule.terms(data._replace(random=rng), weights.copy()), float
                )
                buffer += terms.tobytes()
                num_samples += data.num_samples
            medians = medians_in_place(
                np.frombuffer(buffer).reshape(-1, *terms.shape[1:])
            )
            yield candidate, party, LocalUpdate(rule.finish(medians), num_samples)

    def _updates(self, blocks: Iterable[_Block]) -> Iterator[_PartyUpdate]:
        return (
            (candidate, data.party_id, LocalUpdate(*self.rule(data, weights.copy())))
            for data in (self._data(*block) for block in blocks)
            for candidate, weights in enumerate(self.candidates)
        )

    def _terms(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for data in (self._data(*block) for block in _iter_blocks(batches)):
            for candidate, weights in enumerate(self.candidates):
                yield _to_element_batch(
                    candidate,
                    data.party_id,
                    get_party_rule(self.rule, data.party_id).terms(
                        data, weights.copy()
                    ),
                )

    def _sums(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        def iter_partial_sums() -> Iterator[pa.RecordBatch]:
            for data in (self._data(*block) for block in _iter_blocks(batches)):
                for candidate, weights in enumerate(self.candidates):
                    sums = np.ravel(
                        get_party_rule(self.rule, data.party_id).sums(
                            data, weights.copy()
                        )
                    )
                    sample_counts = pa.repeat(data.num_samples, len(sums))
                    yield _to_element_batch(
                        candidate, data.party_id, sums[None]
                    ).append_column("size", sample_counts)

        return coalesce_batches(iter_partial_sums())

    def _finish_totals(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        def finalize_update(
            candidate: int, party: str, totals: list[float], num_samples: int
        ) -> _PartyUpdate:
            gradient = get_party_rule(self.rule, party).finish(
                np.array(totals), num_samples, self.candidates[candidate].copy()
            )
            return candidate, party, LocalUpdate(gradient, num_samples)

        return self._rows(
            finalize_update(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )

    def _finish_medians(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        return self._rows(
            (
                candidate,
                party,
                LocalUpdate(
                    get_party_rule(self.rule, party).finish(np.array(medians)),
                    num_samples,
                ),
            )
            for batch in batches
            for candidate, party, medians, num_samples in zip(
                *batch.to_pydict().values()
            )
        )

    def _rows(self, updates: Iterable[_PartyUpdate]) -> Iterator[pa.RecordBatch]:
        def iter_validated_records() -> Iterator[dict[str, Any]]:
            for candidate, party, update in updates:
                if len(update.gradient) != (width := self.candidates.shape[1]):
                    raise ValueError(
                        f"the rule's gradient has {len(update.gradient)} elements, not {width}"
                    )
                if update.num_samples > 0:
                    yield {
                        "candidate": candidate,
                        "party_id": party,
                        **update._asdict(),
                    }

        return records_to_batches(iter_validated_records(), _UPDATE_SCHEMA)


def _uses_rule_type(rule: LocalRule, kind: type | tuple[type, ...]) -> Column:
    """Return a predicate matching blocks whose party uses a rule of type ``kind``."""
    default_matches = isinstance(get_party_rule(rule, None), kind)
    differing_parties = sorted(
        party
        for party in get_parties_with_overrides(rule)
        if isinstance(get_party_rule(rule, party), kind) != default_matches
    )
    return (
        col("party_id").isin(differing_parties) != default_matches
        if differing_parties
        else lit(default_matches)
    )


def _to_element_batch(
    candidate: int, party_id: str, rows: np.ndarray
) -> pa.RecordBatch:
    """Flatten a party's matrix into one record per ``value``, with its column index as ``pos``."""
    rows = np.asarray(rows, float)
    keys = {
        "candidate": pa.repeat(np.int32(candidate), rows.size),
        "party_id": pa.repeat(party_id, rows.size),
    }
    positions = np.tile(np.arange(rows.shape[1], dtype=np.int32), len(rows))
    return pa.record_batch(keys | {"pos": positions, "value": rows.ravel()})


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for metadata, cells in zip(
            batch.drop_columns("cells").to_pylist(), batch["cells"]
        ):
            yield metadata, to_matrix(cells, metadata["width"])


def _concat_party_blocks(blocks: Iterable[_Block]) -> Iterator[_Block]:
    """Concatenate each party's blocks into one matrix, incrementally so that no column value size limit applies."""
    for _, party_blocks in groupby(blocks, key=lambda block: block[0]["party_id"]):
        buffer, num_samples = bytearray(), 0
        for metadata, matrix in party_blocks:
            buffer += matrix.data
            num_samples += metadata["num_samples"]
        yield metadata | {"num_samples": num_samples}, np.frombuffer(buffer).reshape(
            -1, metadata["width"]
        )


def _sort_party_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sort each party's rows bytewise, in place, and split them back into blocks."""

    def iter_sorted_blocks() -> Iterator[pa.RecordBatch]:
        for metadata, matrix in _concat_party_blocks(_iter_blocks(batches)):
            matrix.view(f"S{matrix[0].nbytes}").sort(axis=0)
            for rows in np.array_split(
                matrix, min(len(matrix), matrix.nbytes // PACKED_BLOCK_BYTES + 1)
            ):
                block_fields = {
                    "width": np.int32(metadata["width"]),
                    "num_samples": len(rows),
                    "cells": rows.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([metadata | block_fields])

    return coalesce_batches(iter_sorted_blocks(), PACKED_BLOCK_BYTES)
