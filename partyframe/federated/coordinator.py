"""Coordinator for a single global model. Each round is one Spark job that collects only the averaged vector."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, xxhash64

from partyframe.errors import EmptyInputError
from partyframe.federated.blocks import condense, pack_samples
from partyframe.federated.descent import (
    FIXED_ROUNDS,
    Round,
    TrainingSchedule,
    run_gradient_descent,
    compute_final_weights,
)
from partyframe.federated.parties import BlockPlacement, UpdateRequest, average, place
from partyframe.federated.reducers import RoundRule, combine
from partyframe.federated.rules import LocalRule, MeanOverSamples, least_squares
from partyframe.functions import vectors
from partyframe.operators.joins import concat
from partyframe.storage.workspace import materialize

Weights = Sequence[float] | np.ndarray
Store = Callable[[DataFrame], DataFrame]

# Condensing costs about ``width`` operations per input value. Above this width, one pass per round is cheaper.
MAX_CONDENSED_WIDTH = 256


@dataclass(frozen=True)
class AggregatedUpdate:
    """Updates aggregated across parties, with one ``gradients`` row and one ``losses`` entry per candidate."""

    gradients: np.ndarray
    losses: np.ndarray
    total_samples: int


@dataclass(frozen=True)
class Coordinator:
    """Requests and averages party updates, using only gradients, losses and counts rather than raw rows.

    Create one from usable samples of a single width with :meth:`for_least_squares` or :meth:`for_rule`. Both scan the
    samples once and materialize them as blocks via ``store``. All rounds and task retries read from those blocks.

    Attributes:
        blocks: Materialized blocks, each with a ``stream`` ID for noise generation.
        rule: Local update rule that each party applies to its blocks.
        placement: Block layout required by the rule.
        is_condensed: Whether each party has exactly one block.
        weighted: Whether to weight parties by sample count rather than equally.
        seed: Random seed that makes the rule reproducible.
        reducer: Optional custom gradient aggregation that replaces averaging during training.
    """

    blocks: DataFrame
    rule: LocalRule
    placement: BlockPlacement
    labelled: bool
    is_condensed: bool
    weighted: bool = True
    seed: int = 0
    reducer: RoundRule | None = None

    @classmethod
    def for_rule(
        cls,
        samples: DataFrame,
        rule: LocalRule,
        labelled: bool = False,
        store: Store = materialize,
        **settings: Any,
    ) -> Self:
        """Create a coordinator for an arbitrary rule. Each round makes one pass over the packed samples."""
        blocks = store(
            pack_samples(samples, labelled).withColumn(
                "stream", monotonically_increasing_id()
            )
        )
        return cls(
            blocks, rule, place(blocks, rule), labelled, is_condensed=False, **settings
        )

    @classmethod
    def for_least_squares(
        cls,
        samples: DataFrame,
        width: int,
        labelled: bool = False,
        noise: float = 0.0,
        store: Store = materialize,
        **settings: Any,
    ) -> Self:
        """Create a least-squares coordinator. Up to ``MAX_CONDENSED_WIDTH``, each round reads one block per party."""
        if width > MAX_CONDENSED_WIDTH:
            return cls.for_rule(
                samples, least_squares(noise), labelled, store, **settings
            )
        blocks = store(
            condense(samples, [width], labelled=labelled).withColumn(
                "stream", xxhash64("party_id")
            )
        )
        return cls(
            blocks,
            least_squares(noise),
            BlockPlacement(whole=blocks),
            labelled,
            is_condensed=True,
            **settings,
        )

    def updates(self, weights: Weights, round_no: int = 1) -> DataFrame:
        """Compute each party's ``gradient``, ``loss`` and ``num_samples`` at the given weights.

        If ``weights`` is a matrix, each row is a ``candidate``. All candidates are evaluated in a single pass.
        """
        candidates = np.atleast_2d(np.asarray(weights, dtype=float))
        is_split = isinstance(self.rule, MeanOverSamples) and not self.is_condensed
        placement = BlockPlacement(averaged=self.blocks) if is_split else self.placement
        return UpdateRequest(
            self.rule, candidates, self.labelled, [self.seed % 2**64, round_no]
        ).answers(placement)

    def ask(self, weights: Weights, round_no: int = 1) -> AggregatedUpdate:
        """Compute and average the parties' :meth:`updates`."""
        return self._average(self.updates(weights, round_no), np.shape(weights)[-1])

    def combined(self, updates: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
        """Aggregate :meth:`updates` into the gradient for a training step, matching the weights' ``shape``."""
        if self.reducer is None:
            return self._average(updates, shape[-1]).gradients.reshape(shape)
        return combine(updates, self.reducer, math.prod(shape[:-1])).reshape(shape)

    def rounds(
        self, initial_weights: Weights, schedule: TrainingSchedule = FIXED_ROUNDS
    ) -> Iterator[Round]:
        """Train the model, yielding each round as it completes."""

        def compute_gradient(weights: np.ndarray, round_no: int) -> np.ndarray:
            return self.combined(self.updates(weights, round_no), weights.shape)

        return run_gradient_descent(compute_gradient, initial_weights, schedule)

    def train(
        self, initial_weights: Weights, schedule: TrainingSchedule = FIXED_ROUNDS
    ) -> np.ndarray:
        """Train and return the final weights without mutating ``initial_weights``. With zero rounds, return a copy."""
        return compute_final_weights(
            initial_weights, self.rounds(initial_weights, schedule)
        )

    def party_sizes(self) -> DataFrame:
        """Return ``num_samples`` for each party."""
        sizes = self.blocks.select("party_id", "num_samples")
        return (
            sizes
            if self.is_condensed
            else sizes.groupBy("party_id").agg(
                F.sum("num_samples").alias("num_samples")
            )
        )

    def census(self) -> DataFrame:
        """Return a single row with ``num_parties`` and ``total_samples``, or no rows if there are no samples."""
        counts = self.party_sizes().agg(
            count("*").alias("num_parties"), F.sum("num_samples").alias("total_samples")
        )
        return counts.filter(col("num_parties") > 0)

    def report(
        self,
        initial_weights: Weights,
        schedule: TrainingSchedule,
        store: Store = materialize,
    ) -> tuple[DataFrame, np.ndarray]:
        """Train and ``store`` a report of ``num_samples``, ``gradient_norm`` and ``weight_norm`` by round and party.

        Returns the stored report and the final weights. The report reuses the updates cached during training.
        """
        if schedule.rounds < 1:
            raise ValueError("a report needs at least one round")
        cached_updates = []

        def compute_gradient(weights: np.ndarray, round_no: int) -> np.ndarray:
            cached_updates.append(self.updates(weights, round_no).persist())
            return self.combined(cached_updates[-1], weights.shape)

        try:
            rounds = list(
                run_gradient_descent(compute_gradient, initial_weights, schedule)
            )
            return (
                store(concat([*map(_summarize_contributions, cached_updates, rounds)])),
                rounds[-1].weights,
            )
        finally:
            for updates in cached_updates:
                updates.unpersist()

    def _average(self, updates: DataFrame, width: int) -> AggregatedUpdate:
        rows = sorted(
            average(updates, ["candidate"], width, self.weighted).collect(),
            key=lambda row: row.candidate,
        )
        if not rows:
            raise EmptyInputError("there are no usable samples to train on")
        losses = np.array([row.loss for row in rows], dtype=float)
        return AggregatedUpdate(
            np.array([row.gradient for row in rows]), losses, rows[0].num_samples
        )


def _summarize_contributions(updates: DataFrame, finished: Round) -> DataFrame:
    return updates.select(
        lit(finished.round_no).alias("round_no"),
        "party_id",
        "num_samples",
        vectors.norm(col("gradient")).alias("gradient_norm"),
        lit(finished.weight_norm).alias("weight_norm"),
    )
