"""NumPy implementation of a log-bilinear language model, run by each task on a block of symbols.

The prediction vector is the position-weighted sum of the context embeddings, and a symbol's score is the dot product
of that vector with its output embedding (Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic
Language Models", 2012). A class-factored softmax predicts a class and then a symbol within it (Baltescu and Blunsom,
"Pragmatic Neural Language Modelling in Machine Translation", 2015), so exact normalisation needs about 150 scores per
token instead of one per symbol.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# End-of-text symbol, also used to pad the context at the start of a document.
END_SYMBOL = 0
_SCORED_AT_ONCE = 1 << 16
# Tokens of the same class are trained in groups that share noise samples, so each step reduces to matrix products.
_GROUP_TOKENS = 32
_STEP_GROUPS = 64
_NOISE_DRAWS = 5


@dataclass(frozen=True)
class Network:
    """A log-bilinear model over symbol sequences.

    Attributes:
        priors: Unigram probability of each symbol. Used as the noise distribution; the embeddings learn the residual.
        class_starts: Index of the first symbol in each class, followed by the end offset of the last class.
        parameters: Stacked rows, in order: symbol input embeddings, symbol output embeddings, class output embeddings
            and context position weights. The first element of an output embedding is its bias.
    """

    priors: np.ndarray
    class_starts: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, priors: np.ndarray, classes: int, context: int, dimensions: int, seed: int
    ) -> Self:
        """Create a network that predicts the ``priors``. Frequent symbols get small classes to keep scoring cheap."""
        sqrt_priors = np.sqrt(priors)
        labels = (
            (np.cumsum(sqrt_priors) - sqrt_priors) / sqrt_priors.sum() * classes
        ).astype(int)
        starts = np.append(np.unique(labels, return_index=True)[1], len(priors))
        inputs = np.random.default_rng(seed).normal(0, 0.05, (len(priors), dimensions))
        outputs = np.zeros((len(priors) + len(starts) - 1, dimensions))
        return cls(
            priors,
            starts,
            np.vstack(
                [inputs, outputs, np.ones((context, dimensions))], dtype=np.float32
            ),
        )

    @property
    def first_class_row(self) -> int:
        """Row offset of the class embeddings in ``parameters``."""
        return 2 * len(self.priors)

    @property
    def first_position_row(self) -> int:
        """Row offset of the position weights in ``parameters``."""
        return self.first_class_row + len(self.class_starts) - 1

    def contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Build the context matrix for concatenated documents. Row ``i`` holds the symbols lagged by ``i + 1``."""
        rows, lagged = [], symbols
        for _ in range(self.first_position_row, len(self.parameters)):
            lagged = np.insert(lagged[:-1], 0, END_SYMBOL)
            rows.append(
                np.where(rows[-1] == END_SYMBOL, END_SYMBOL, lagged) if rows else lagged
            )
        return np.array(rows)

    def log_probabilities(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its column of ``contexts``."""
        outputs, positions = np.split(
            self.parameters, [len(self.priors), self.first_position_row]
        )[1:]
        class_priors = np.add.reduceat(self.priors, self.class_starts[:-1])
        conditional_priors = self.priors / np.repeat(
            class_priors, np.diff(self.class_starts)
        )
        outputs = outputs.copy()
        outputs[:, 0] += np.log(np.append(conditional_priors, class_priors))

        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _SCORED_AT_ONCE):
            order = start + np.argsort(
                symbols[start : start + _SCORED_AT_ONCE], kind="stable"
            )
            for class_id, indices in enumerate(
                np.split(
                    order, np.searchsorted(symbols[order], self.class_starts[1:-1])
                )
            ):
                class_start, class_stop = self.class_starts[class_id : class_id + 2]
                predictions = _predict_context_vectors(
                    self.parameters.take(contexts.take(indices, axis=1), axis=0),
                    positions,
                )
                class_log_probs = _log_softmax(
                    outputs[len(self.priors) :], predictions, class_id
                )
                log_probs[indices] = class_log_probs + _log_softmax(
                    outputs[class_start:class_stop],
                    predictions,
                    symbols[indices] - class_start,
                )
        return log_probs


class Learner:
    """Trains a copy of a network with noise-contrastive estimation (NCE) and AdaGrad.

    Each token's class is contrasted with noise classes sampled from the priors, and its symbol with noise symbols
    sampled from the same class. Training skips normalisation, so the cost of a step is independent of vocabulary size.
    """

    def __init__(
        self, network: Network, rate: float, random: np.random.Generator
    ) -> None:
        self.network = replace(network, parameters=network.parameters.copy())
        self._rate = np.float32(rate)
        self._random = random
        self._class_of = np.repeat(
            np.arange(len(network.class_starts) - 1), np.diff(network.class_starts)
        )
        self._below = np.cumulative_sum(network.priors, include_initial=True)
        self._squares = np.ones(len(network.parameters), np.float32)
        self._cells = np.arange(network.parameters.size).reshape(
            network.parameters.shape
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over ``symbols``, processing the token groups in random order."""
        contexts = self.network.contexts(symbols)
        groups = self._groups(symbols)
        for start in range(0, len(groups), _STEP_GROUPS):
            indices = groups[start : start + _STEP_GROUPS]
            shared_rows = self._class_and_noise(self._class_of[symbols[indices[:, 0]]])
            self._ascend(
                *contrast_gradients(
                    self.network,
                    symbols[indices],
                    contexts[:, indices],
                    shared_rows,
                    indices >= 0,
                )
            )

    def _groups(self, symbols: np.ndarray) -> np.ndarray:
        """Group token indices into rows that each hold a single class. Each class's last row is padded with -1."""
        classes = self._class_of.astype(np.uint16)[symbols]
        class_counts = np.bincount(classes)
        pad_indices = np.repeat(np.cumsum(class_counts), -class_counts % _GROUP_TOKENS)
        groups = np.insert(np.argsort(classes, kind="stable"), pad_indices, -1).reshape(
            -1, _GROUP_TOKENS
        )
        return self._random.permutation(groups)

    def _class_and_noise(self, classes: np.ndarray) -> np.ndarray:
        """Return the parameter row indices of each group's true class, noise classes and noise symbols."""
        network = self.network
        samples = self._random.random((2, len(classes), _NOISE_DRAWS))
        low, high = (
            self._below[network.class_starts[classes + offset], None]
            for offset in (0, 1)
        )
        global_noise, in_class_noise = np.searchsorted(
            self._below[1:-1], [samples[0], low + (high - low) * samples[1]], "right"
        )
        class_rows = network.first_class_row + np.column_stack(
            [classes, self._class_of[global_noise]]
        )
        return np.hstack([class_rows, len(network.priors) + in_class_noise])

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        parameters = self.network.parameters
        has_gradient = np.zeros(len(parameters), bool)
        row_to_slot = np.empty(len(parameters), np.intp)
        has_gradient[rows] = True
        unique_rows = np.flatnonzero(has_gradient)
        row_to_slot[unique_rows] = np.arange(len(unique_rows))
        # np.add.at only takes its fast path for 1-D arrays, and not when the dtype has been unpickled.
        grad_sums = np.zeros((len(unique_rows), parameters.shape[1]), np.float32)
        np.add.at(
            grad_sums.ravel(),
            self._cells.take(row_to_slot[rows], axis=0).ravel(),
            gradients.ravel().view(np.float32),
        )
        self._squares[unique_rows] += (
            np.einsum("ij,ij->i", grad_sums, grad_sums) / grad_sums.shape[1]
        )
        updates = np.einsum(
            "ij,i->ij", grad_sums, self._rate / np.sqrt(self._squares[unique_rows])
        )
        parameters[unique_rows] = parameters.take(unique_rows, axis=0) + updates


def contrast_gradients(
    network: Network,
    symbols: np.ndarray,
    contexts: np.ndarray,
    shared_rows: np.ndarray,
    token_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parameter row indices, which may repeat, and the gradient of the NCE log-likelihood for each.

    Each row of ``symbols`` is a group. The matching row of ``shared_rows`` indexes the group's class embedding,
    followed by its noise embeddings.
    """
    parameters = network.parameters
    target_rows = len(network.priors) + symbols.astype(np.int64)
    positions = parameters[network.first_position_row :]
    inputs, target_outputs, shared_outputs = (
        parameters.take(rows, axis=0) for rows in (contexts, target_rows, shared_rows)
    )
    predictions = _predict_context_vectors(inputs, positions)

    target_errors = (
        (1 - _data_probability(np.einsum("gtd,gtd->gt", predictions, target_outputs)))
        * token_mask
    )[..., None]
    shared_errors = -_data_probability(predictions @ shared_outputs.mT)
    shared_errors[..., 0] += 1
    shared_errors[~token_mask] = 0
    prediction_grads = shared_errors @ shared_outputs + target_errors * target_outputs
    prediction_grads[..., 0] = 0

    rows = [
        contexts,
        target_rows,
        shared_rows,
        network.first_position_row + np.arange(len(positions)),
    ]
    gradients = [
        np.einsum("gtd,cd->cgtd", prediction_grads, positions),
        target_errors * predictions,
        shared_errors.mT @ predictions,
        np.einsum("gtd,cgtd->cd", prediction_grads, inputs),
    ]
    return np.concatenate(rows, axis=None), np.concatenate(
        gradients, axis=None
    ).reshape(-1, parameters.shape[1])


def _predict_context_vectors(inputs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    predictions = np.einsum("c...d,cd->...d", inputs, positions)
    predictions[..., 0] = 1
    return predictions


def _data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a candidate is data, not noise. Its prior appears in both terms and cancels out."""
    with np.errstate(over="ignore"):
        return 1 / (1 + _NOISE_DRAWS * np.exp(-scores))


def _log_softmax(
    outputs: np.ndarray, predictions: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return the log-softmax at ``targets``.

    Training keeps the normalisers near 1, so the slower, numerically stable log-sum-exp is only used as a fallback.
    """
    scores = outputs @ predictions.T
    target_scores = scores[targets, np.arange(len(predictions))]
    with np.errstate(over="ignore", divide="ignore"):
        log_sum_exp = np.log(np.exp(scores, out=scores).sum(axis=0))
    if not np.isfinite(log_sum_exp).all():
        log_sum_exp = np.logaddexp.reduce(outputs @ predictions.T)
    return target_scores - log_sum_exp
