"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012), and lets discriminative n-grams contribute even
with few examples. Unlike word features, character n-grams generalize to inflections and misspellings in any language.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from partyframe.llm.corpus import map_text_blocks
from partyframe.operators.joins import concat
from partyframe.storage.workspace import materialize

NGRAM_LENGTHS = range(3, 6)
MAX_EXAMPLES = 20_000
THRESHOLD = 0.7
PENALTY = 5.0
# Sliding window sizes for scoring, in characters. Consecutive windows overlap by 50%.
WINDOW_CHARS = (1024, 4096, 16384)
# The maximum over many windows is inflated by chance, so subtract this factor times log(window count) from the margin.
CHANCE_DISCOUNT = 0.25
# Select n-grams that are at least twice as frequent in one class and highly significant under a G-test.
_MIN_RATIO, _MIN_G_STATISTIC = math.log(2), 20.0
# Fixed-point scale for sublinear counts. Summing integers keeps the model independent of aggregation order.
_COUNT_SCALE = 16
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXAMPLES_PER_TASK = 2500
_CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Holds the selected n-gram hashes, their weights (premultiplied by the log-count ratios) and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of each full text. Null or empty text is scored from the intercept alone.

        The score is the maximum over sliding windows, so a toxic passage is not diluted by a long clean text and weak
        signals scattered across that text do not accumulate.
        """

        def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            match_ngrams = _make_ngram_matcher(self.grams)
            return (
                pa.array(_sigmoid(self._margins(block.to_pylist(), match_ngrams)))
                for block in blocks
            )

        return map_text_blocks(score_blocks, text, "double")

    def _margins(
        self,
        texts: Sequence[str],
        match_ngrams: Callable[[str], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Return each text's maximum discounted margin across windows of all sizes."""
        positions, feature_ids = zip(*map(match_ngrams, texts))
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, positions)))
        positions = np.concatenate(positions)
        feature_ids = np.concatenate(feature_ids)
        lengths = np.array([len(text.lower()) for text in texts])
        max_margins = np.full(len(texts), -np.inf)
        for size in WINDOW_CHARS:
            num_windows = np.maximum(1, -(-lengths // (size // 2)) - 1)
            window_offsets = np.cumsum(num_windows) - num_windows
            stride_ids = positions // (size // 2)
            windows = window_offsets[text_ids] + np.minimum(
                stride_ids, num_windows[text_ids] - 1
            )
            keys = windows << _HASH_BITS | feature_ids
            in_overlap = (stride_ids > 0) & (stride_ids < num_windows[text_ids])
            keys, term_counts = np.unique_counts(
                np.concatenate([keys, keys[in_overlap] - (1 << _HASH_BITS)])
            )
            windows, window_feature_ids = np.divmod(keys, 1 << _HASH_BITS)
            sums = np.bincount(
                windows,
                self.weights[window_feature_ids] * np.log1p(term_counts),
                num_windows.sum(),
            )
            margins = np.maximum.reduceat(sums, window_offsets) * _length_scale(
                np.minimum(lengths, size)
            )
            max_margins = np.maximum(
                max_margins,
                margins - CHANCE_DISCOUNT * np.log(np.maximum(lengths / size, 1)),
            )
        return max_margins + self.intercept


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_examples`` texts are sampled by ID hash, with each class capped at half that limit. A single task fits
    the model on sparse features made up of all discriminative n-grams. Classes are weighted equally, texts are
    deduplicated, other label values are ignored, and conflicting labels resolve to toxic. If either class has no
    examples, as with empty input, every score is 0.
    """
    examples = materialize(
        _select_training_examples(docs, labels, max_examples), "examples"
    )
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -math.inf)
    examples = examples.repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    ngrams, ratios = _log_count_ratios(examples)

    def featurize(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract_features = _make_feature_extractor(ngrams)
        feature_type = pa.struct(
            {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return (
            pa.array(map(extract_features, block.to_pylist()), feature_type)
            for block in blocks
        )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"weight": _fit(pa.Table.from_batches(batches).sort_by("digest"), ratios)}
        )

    features = map_text_blocks(
        featurize, "text", "struct<slots: array<int>, values: array<float>>"
    )
    rows = examples.select("digest", "toxic", features.alias("found")).select(
        "digest", "toxic", "found.*"
    )
    weights = (
        rows.repartition(1)
        .mapInArrow(fit, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    return ToxicityModel(ngrams, weights[:-1] * ratios, float(weights[-1]))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score("text") < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    hash_ordered = matched_labels.orderBy(xxhash64("doc_id"), "doc_id")
    sampled = concat(
        [
            hash_ordered.filter(col("toxic") == label).limit(limit // 2)
            for label in (0, 1)
        ]
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    texts = materialize(texts.withColumn("digest", xxhash64("text")), "labelled")
    # Deduplicate on digests alone to avoid shuffling the full texts of a large duplicate group to one task.
    doc_digests = texts.groupBy("doc_id", "toxic").agg(F.min("digest").alias("digest"))
    representatives = doc_digests.groupBy("digest").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    return (
        texts.drop("toxic")
        .join(broadcast(representatives), ["doc_id", "digest"])
        .distinct()
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in the lowercased text, in bounded chunks."""
    padded = f" {text.lower()} ".replace("\n", " ")
    for start in range(0, len(padded), _CHARS_AT_ONCE):
        chunk = padded[start : start + _CHARS_AT_ONCE + NGRAM_LENGTHS[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                yield (hashes[:_CHARS_AT_ONCE] >> np.uint64(64 - _HASH_BITS)).view(
                    np.int64
                )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per class using sublinear term frequency: n occurrences in a text contribute 1 + log2(n).

    This lets an insult repeated in a few texts reach significance without any single long text dominating a ratio.
    """
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            ngrams, term_counts = np.unique_counts(
                np.concatenate(list(_hash_ngrams(text)), dtype=np.int32)
            )
            counts[label, ngrams] += np.rint(
                _COUNT_SCALE * (1 + np.log2(term_counts))
            ).astype(np.int32)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "gram": seen.astype(np.int32),
            "clean": counts[0, seen],
            "toxic": counts[1, seen],
        }
    )


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative n-grams and their log-count ratios. Collects at most ``2**_HASH_BITS`` rows."""
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_ngrams, "gram int, clean int, toxic int"
    )
    table = (
        partial_counts.groupBy("gram")
        .agg(F.sum("clean"), F.sum("toxic"))
        .toArrow()
        .sort_by("gram")
    )
    ngrams, *columns = (column.to_numpy() for column in table.columns)
    counts = np.array(columns) / _COUNT_SCALE
    totals = counts.sum(axis=1, keepdims=True) + 1
    class_priors = totals / totals.sum()
    clean_log_probs, toxic_log_probs = np.log((counts + class_priors) / totals)
    ratios = toxic_log_probs - clean_log_probs
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    selected = np.flatnonzero(
        (np.abs(ratios) >= _MIN_RATIO) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return ngrams[selected], ratios[selected]


def _make_ngram_matcher(
    ngrams: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the start position and index in ``ngrams`` of each match in a text."""
    feature_lookup = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(ngrams)))
    feature_lookup[ngrams] = np.arange(1, len(ngrams) + 1)

    def match_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
        positions, feature_ids = [], []
        for i, chunk_features in enumerate(
            map(feature_lookup.take, _hash_ngrams(text))
        ):
            (match_offsets,) = (chunk_features > 0).nonzero()
            positions.append(match_offsets + i // len(NGRAM_LENGTHS) * _CHARS_AT_ONCE)
            feature_ids.append(chunk_features[match_offsets])
        return (
            np.concatenate(positions),
            np.concatenate(feature_ids).astype(np.int32) - 1,
        )

    return match_ngrams


def _make_feature_extractor(
    ngrams: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps text to sparse features: indices in ``ngrams`` and length-scaled sublinear counts."""
    match_ngrams = _make_ngram_matcher(ngrams)

    def extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
        feature_ids, counts = np.unique(match_ngrams(text)[1], return_counts=True)
        return feature_ids, (np.log1p(counts) * _length_scale(len(text))).astype(
            np.float32
        )

    return extract_features


def _length_scale(num_chars: int | np.ndarray) -> float | np.ndarray:
    """Return the length normalization factor, kept weak so that surrounding clean text does not mask toxic content."""
    return (1000 / (num_chars + 50)) ** 0.25


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit(rows: pa.Table, ratios: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized log loss and return the weights of the scaled features, followed by the intercept."""
    labels = rows["toxic"].to_numpy()
    feature_lists = rows["slots"].combine_chunks()
    row_ids = feature_lists.value_parent_indices().to_numpy()
    feature_ids = feature_lists.flatten().to_numpy()
    values = rows["values"].combine_chunks().flatten().to_numpy() * ratios[feature_ids]
    sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    penalties = np.append(np.full(len(ratios), PENALTY), 0)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(row_ids, values * weights[feature_ids], len(labels))
            + weights[-1]
        )
        errors = sample_weights * (_sigmoid(margins) - labels)
        loss = (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalties @ weights**2 / 2
        )
        gradient = np.append(
            np.bincount(feature_ids, values * errors[row_ids], len(ratios)),
            errors.sum(),
        )
        return loss, gradient + penalties * weights

    return _minimize(loss_and_gradient, np.zeros(len(penalties)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative loss improvement is at most 1e-9."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-9 * loss:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
