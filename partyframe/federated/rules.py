"""Local rules that compute a party's update for the coordinator from its data and the current weights.

Any function of :class:`LocalData` and the weights can be a rule. A plain function receives the party's full matrix,
which must fit in one task. Declaring it as :class:`MeanOverSamples`, :class:`SumsOverSamples` or
:class:`MedianOverSamples` gives the same results but allows a large party to be split across tasks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from partyframe.operators.ranks import MEDIAN_TRIM, trimmed_mean

NOISE_STD = 0.1


class LocalData(NamedTuple):
    """A party's read-only samples, or one block of them if the rule supports blocks.

    ``num_samples`` is the row count, unless the block is condensed. ``random`` is a new generator in every round.
    ``party_id`` enables per-party behaviour; it is ``None`` for a block that pools multiple parties.
    """

    features: np.ndarray
    labels: np.ndarray | None
    num_samples: int
    random: np.random.Generator | None = None
    party_id: str | None = None


class LocalUpdate(NamedTuple):
    """A gradient with its sample count and optional mean loss. A count of 0 excludes the update from aggregation."""

    gradient: np.ndarray
    num_samples: int
    loss: float | None = None


LocalRule = Callable[[LocalData, np.ndarray], LocalUpdate]


@dataclass(frozen=True)
class MeanOverSamples:
    """Wrapper or decorator that marks a rule as a mean over samples, such as the gradient of a per-sample loss.

    The rule runs map-side on each block and the updates are averaged, weighted by count. Samples are not shuffled.
    """

    rule: LocalRule

    def __call__(self, data: LocalData, weights: np.ndarray) -> LocalUpdate:
        return self.rule(data, weights)


@dataclass(frozen=True)
class SumsOverSamples:
    """A rule whose gradient is a function of sums over a party's samples, such as a mean that is then clipped.

    ``sums`` must return a fixed-shape array for any block of samples and be additive across blocks.
    ``finish`` receives the party's flattened totals, its sample count and the weights. Samples are not shuffled.
    """

    sums: Callable[[LocalData, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray, int, np.ndarray], np.ndarray]

    def __call__(self, data: LocalData, weights: np.ndarray) -> LocalUpdate:
        totals = np.ravel(self.sums(data, weights.copy()))
        return LocalUpdate(
            self.finish(totals, data.num_samples, weights), data.num_samples
        )


@dataclass(frozen=True)
class MedianOverSamples:
    """A rule whose gradient is ``finish`` applied to the exact column medians of ``terms`` (one row per sample).

    If a party is too large for one task, its medians are computed by distributed ranking of the terms.
    """

    terms: Callable[[LocalData, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray

    def __call__(self, data: LocalData, weights: np.ndarray) -> LocalUpdate:
        return LocalUpdate(
            self.finish(trimmed_mean(self.terms(data, weights), MEDIAN_TRIM)),
            data.num_samples,
        )


@dataclass(frozen=True)
class ByParty:
    """Per-party rule overrides with a ``default`` fallback. The rules may be of different types."""

    rules: Mapping[str, LocalRule]
    default: LocalRule

    def __call__(self, data: LocalData, weights: np.ndarray) -> LocalUpdate:
        return get_party_rule(self, data.party_id)(data, weights)


def get_party_rule(rule: LocalRule, party_id: str | None) -> LocalRule:
    """Resolve the rule for a party, or the default rule if ``party_id`` is ``None``."""
    return (
        get_party_rule(rule.rules.get(party_id, rule.default), party_id)
        if isinstance(rule, ByParty)
        else rule
    )


def get_parties_with_overrides(rule: LocalRule) -> set[str]:
    """Return the ids of parties that override the default rule."""
    return (
        {*rule.rules, *get_parties_with_overrides(rule.default)}
        if isinstance(rule, ByParty)
        else set()
    )


def with_data_transform(
    rule: LocalRule, transform: Callable[[LocalData], LocalData]
) -> LocalRule:
    """Return a rule of the same type that first applies a per-sample ``transform`` to its data."""
    match rule:
        case ByParty(rules, default):
            return ByParty(
                {
                    party: with_data_transform(override, transform)
                    for party, override in rules.items()
                },
                with_data_transform(default, transform),
            )
        case MeanOverSamples(inner):
            return MeanOverSamples(with_data_transform(inner, transform))
        case SumsOverSamples(sums):
            return replace(rule, sums=with_data_transform(sums, transform))
        case MedianOverSamples(terms):
            return replace(rule, terms=with_data_transform(terms, transform))
    return lambda data, weights: rule(transform(data), weights)


def least_squares(noise: float = 0.0) -> LocalRule:
    """Return the built-in rule: the loss is half the squared residual, and the gradient is features times residual.

    The residual is the prediction, plus Gaussian noise with standard deviation ``noise``, minus the label if present.
    """

    @MeanOverSamples
    def rule(data: LocalData, weights: np.ndarray) -> LocalUpdate:
        residuals = data.features @ weights
        if noise:
            residuals += data.random.normal(0.0, noise, len(residuals))
        if data.labels is not None:
            residuals -= data.labels
        count = data.num_samples
        return LocalUpdate(
            residuals @ data.features / count,
            count,
            residuals @ residuals / (2 * count),
        )

    return rule


def make_fedavg_rule(
    num_steps: int,
    learning_rate: float,
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> SumsOverSamples:
    """Build a federated averaging rule (McMahan et al., 2017) with ``num_steps`` local least-squares steps per round.

    Each party reports ``finalize_fn`` applied to its mean gradient over those steps. A coordinator with a learning rate
    of ``num_steps * learning_rate`` therefore moves to the average of the parties' weights.
    """
    if num_steps < 1:
        raise ValueError("a party takes at least one step")

    def compute_sufficient_statistics(
        data: LocalData, weights: np.ndarray
    ) -> np.ndarray:
        labels = np.zeros(len(data.features)) if data.labels is None else data.labels
        return np.vstack([data.features.T @ data.features, labels @ data.features])

    def run_local_steps(
        totals: np.ndarray, num_samples: int, weights: np.ndarray
    ) -> np.ndarray:
        means = totals.reshape(-1, len(weights)) / num_samples
        gradients = []
        for _ in range(num_steps):
            gradients.append(means[:-1] @ weights - means[-1])
            weights = weights - learning_rate * gradients[-1]
        return finalize_fn(np.mean(gradients, axis=0))

    return SumsOverSamples(compute_sufficient_statistics, run_local_steps)
