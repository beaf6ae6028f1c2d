"""Gradient descent with optional early stopping, independent of how gradients are computed."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingSchedule:
    """Number of rounds, learning rate and optional convergence threshold.

    If ``threshold`` is set, ``rounds`` is an upper bound. From round 2 onward, training stops when the step norm is
    strictly below the threshold, and that step is not applied.
    """

    rounds: int = 3
    learning_rate: float = 0.1
    threshold: float | None = None


FIXED_ROUNDS = TrainingSchedule()
UNTIL_CONVERGED = TrainingSchedule(rounds=10, learning_rate=0.6, threshold=1e-3)


@dataclass(frozen=True)
class Round:
    """The weights and step norm after a training round. Round 0 is the initial state and has no step."""

    round_no: int
    weights: np.ndarray
    change: float | None = None
    converged: bool = False

    @property
    def weight_norm(self) -> float:
        """Euclidean norm of the weights."""
        return float(np.linalg.norm(self.weights))

    def step(self, gradient: np.ndarray, schedule: TrainingSchedule) -> "Round":
        """Return the next round, given the gradient at the current weights."""
        delta = schedule.learning_rate * gradient
        step_norm = float(np.linalg.norm(delta))
        converged = (
            schedule.threshold is not None
            and self.round_no > 0
            and step_norm < schedule.threshold
        )
        return Round(
            self.round_no + 1,
            self.weights if converged else self.weights - delta,
            step_norm,
            converged,
        )

    def is_last(self, schedule: TrainingSchedule) -> bool:
        """Return whether training has converged or reached the round limit."""
        return self.converged or self.round_no >= schedule.rounds


# Takes weights keyed by model name and a round number, and returns one gradient row per model.
GradientsFn = Callable[[Mapping[str, np.ndarray], int], np.ndarray]


def run_gradient_descent(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_weights: np.ndarray,
    schedule: TrainingSchedule,
) -> Iterator[Round]:
    """Yield each training round, calling ``gradient_fn(weights, round_no)`` once per round."""
    state = Round(0, np.array(initial_weights, dtype=float))
    while not state.is_last(schedule):
        state = state.step(gradient_fn(state.weights, state.round_no + 1), schedule)
        yield state


def run_batched_gradient_descent(
    gradients_fn: GradientsFn, states: Mapping[str, Round], schedule: TrainingSchedule
) -> Iterator[tuple[int, dict[str, Round]]]:
    """Resume training several models from ``states``, yielding each round number and the active models' new states.

    Each round computes all gradients in one call. Models stop independently and are excluded from later rounds.
    """
    while active := {
        name: state for name, state in states.items() if not state.is_last(schedule)
    }:
        round_no = 1 + max(state.round_no for state in active.values())
        gradients = gradients_fn(
            {name: state.weights for name, state in active.items()}, round_no
        )
        states = {
            name: state.step(gradient, schedule)
            for (name, state), gradient in zip(active.items(), gradients)
        }
        yield round_no, states


def compute_final_weights(
    initial_weights: np.ndarray, rounds: Iterable[Round]
) -> np.ndarray:
    """Consume ``rounds`` and return the final weights, or a copy of ``initial_weights`` if there are no rounds."""
    weights = np.array(initial_weights, dtype=float)
    for state in rounds:
        weights = state.weights
    return weights
