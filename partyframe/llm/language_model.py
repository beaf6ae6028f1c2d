"""Train a log-bilinear language model on a full corpus and use it to score documents.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-text token. Every token in
the corpus is counted, and the counts are kept in a DataFrame. The most frequent words get their own embeddings. All
other words share one symbol, whose probability is split among them by count, so the model defines a distribution over
the full corpus vocabulary plus one unknown word.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, many learners start from the
same network, each trains on a bounded shard, and their parameters are averaged. Training makes one pass over the data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from partyframe.arrow import coalesce_batches
from partyframe.llm.corpus import map_text_blocks, sanitize_text, slice_by_size
from partyframe.llm.log_bilinear import Learner, Network
from partyframe.operators.joins import join_lookup
from partyframe.storage import filesystem
from partyframe.storage.workspace import materialize

# Maximum number and byte length of the frequent words to broadcast. All other words are looked up with a join.
COMMON_WORDS, COMMON_WORD_BYTES = 1 << 18, 48
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_WORD = ""
_BLOCK_BYTES = 4 << 20
_NETWORKS_PER_AVERAGE = 16
_LEARNER_RESULT_SCHEMA = "learner bigint, tokens bigint, parameters binary"
_COUNTS_FOLDER = "counts"
_ARRAYS_FILE = "network.npz"


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        embedded_words: Number of most frequent tokens that get their own embeddings.
        classes: Number of classes the symbols are partitioned into.
        context: Number of preceding tokens from the same document used for each prediction.
        dimensions: Embedding size.
        rounds: Number of parameter averaging rounds. Each round trains on a disjoint subset of the documents.
        learner_tokens: Approximate number of tokens per learner. A larger corpus uses more learners.
    """

    embedded_words: int = 16_383
    classes: int = 64
    context: int = 2
    dimensions: int = 16
    rounds: int = 3
    learner_tokens: int = 1 << 21
    learning_rate: float = 0.15
    seed: int = 0


class Lexicon(NamedTuple):
    """Broadcast vocabulary: the end token and common ``words``, their ``counts``, and corpus-wide token totals."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in ``words``, or ``len(words)`` if it is not in the lexicon."""
        return (
            pc.index_in(tokens, self.words.cast(tokens.type))
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbol_masses(self, embedded_words: int) -> np.ndarray:
        """Return the add-one smoothed counts of the embedded words, followed by the total for all other words."""
        smoothed_counts = self.counts[:embedded_words] + 1
        return np.append(
            smoothed_counts,
            max(self.tokens + self.distinct + 1 - smoothed_counts.sum(), 1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``word``/``count`` DataFrame, the broadcast :class:`Lexicon` and the network."""

    counts: DataFrame
    lexicon: Broadcast
    network: Network


def train(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Train a model on the full text of every row in ``docs``. The result is independent of row order and partitioning.

    Null or empty text yields a single end token, and duplicate rows are counted each time. Empty input produces a
    model with an empty vocabulary.
    """
    counts = materialize(count_tokens(docs), "word-counts")
    lexicon = _build_lexicon(counts, common_words)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    masses = lexicon.symbol_masses(config.embedded_words)
    network = Network.untrained(
        masses / masses.sum(),
        config.classes,
        config.context,
        config.dimensions,
        config.seed,
    )

    encoded_df = materialize(_encode(docs, lexicon_bc, len(masses)), "symbols")
    num_learners = max(
        1, math.ceil(lexicon.tokens / config.rounds / config.learner_tokens)
    )
    for round_no in range(config.rounds):
        round_df = encoded_df.filter(pmod("draw", lit(config.rounds)) == round_no)
        network = _train_round(round_df, network, num_learners, config, round_no)
    return LanguageModel(counts, lexicon_bc, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and these metrics for its full text:

    * ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (size of the training corpus);
    * ``base_score``: the add-one smoothed unigram log10 probability, with one extra count for the unknown word;
    * ``score``: the model's log10 probability, and ``perplexity``, which is lower for more typical text.

    Null or empty text yields a single end token. Duplicate rows and null IDs are scored normally, and other columns
    are ignored. Rare words are shuffled, but the full text is not.
    """
    partial_df = materialize(
        _score_by_common_words(docs, model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_df = join_lookup(
        partial_df.select("row", explode("rest").alias("word")),
        model.counts.hint("merge"),
        ["word"],
    )
    corrections_df = rare_df.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("gain")
    )
    joined_df = (
        partial_df.drop("rest")
        .join(corrections_df.hint("merge"), "row", "left")
        .fillna(0, ["known", "gain"])
    )
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("known")).alias("n_known"),
        lit(Lexicon(*model.lexicon.value).tokens).cast("bigint").alias("train_tokens"),
        *((col(name) + col("gain")).alias(name) for name in ("base_score", "score")),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def score_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per token in ``docs``, for locating the low-probability parts of a document.

    The columns are ``doc_id``, the zero-based ``pos``, ``word`` (``END_WORD`` for the end token) and ``score``, the
    token's log10 probability given its context. A document's token scores sum to its :func:`score_documents` score,
    and edge cases are handled the same way. Only rare words are shuffled.
    """
    lexicon_bc, network = model.lexicon, model.network

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(Lexicon(*lexicon_bc.value), network)
        rows = (batch.to_struct_array() for batch in batches)
        for block in slice_by_size(
            rows, lambda chunk: pc.binary_length(chunk.field("text")), _BLOCK_BYTES
        ):
            tokens = _tokens(block.field("text"))
            words = tokens.flatten()
            doc_indices = tokens.value_parent_indices().to_numpy()
            token_ids = scorer.lexicon.places(words)
            positions = np.arange(len(words)) - tokens.offsets.to_numpy()[doc_indices]
            columns = {
                "doc_id": block.field("doc_id").take(doc_indices),
                "pos": positions,
                "word": words,
            }
            yield pa.record_batch(
                columns
                | {
                    "score": scorer.by_model(token_ids),
                    "is_rare": scorer.is_rare(token_ids),
                }
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, pos bigint, word string, score double, is_rare boolean"
    tokens_df = materialize(
        docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
            score_batches, schema
        ),
        "tokens",
    )
    rare_df = join_lookup(
        tokens_df.filter("is_rare"), model.counts.hint("merge"), ["word"], "left"
    ).fillna(0, ["count"])
    corrected_df = rare_df.withColumn(
        "score", col("score") + log10(col("count") + 1)
    ).drop("count")
    return tokens_df.filter(~col("is_rare")).unionByName(corrected_df).drop("is_rare")


def write_model(model: LanguageModel, location: str) -> None:
    """Save a model to a new directory so that other Spark applications can load it for scoring."""
    words, counts, *totals = model.lexicon.value
    word_bytes = np.frombuffer(" ".join(words.to_pylist()).encode(), np.uint8)
    np.savez(
        buffer := BytesIO(),
        words=word_bytes,
        counts=counts,
        totals=totals,
        **vars(model.network),
    )
    model.counts.write.parquet(filesystem.join(location, _COUNTS_FOLDER))
    filesystem.create_file(
        model.counts.sparkSession,
        filesystem.join(location, _ARRAYS_FILE),
        buffer.getvalue(),
    )


def read_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load a saved model. The network file is written last, so a partially written model fails to load."""
    escaped_path = filesystem.escape_wildcards(location)
    file_row = (
        spark.read.format("binaryFile")
        .load(filesystem.join(escaped_path, _ARRAYS_FILE))
        .first()
    )
    arrays = dict(np.load(BytesIO(file_row.content)))
    words = pa.array(arrays.pop("words").tobytes().decode().split(" "))
    lexicon_bc = spark.sparkContext.broadcast(
        (words, arrays.pop("counts"), *arrays.pop("totals").tolist())
    )
    return LanguageModel(
        spark.read.parquet(filesystem.join(escaped_path, _COUNTS_FOLDER)),
        lexicon_bc,
        Network(**arrays),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, including ``END_WORD``. Each task pre-aggregates before the shuffle."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = slice_by_size(
            (batch[0] for batch in batches), pc.binary_length, _BLOCK_BYTES
        )
        block_counts = (
            pa.RecordBatch.from_struct_array(_tokens(block).flatten().value_counts())
            for block in blocks
        )
        for coalesced in coalesce_batches(block_counts, 2 * _BLOCK_BYTES):
            sums = (
                pa.table(coalesced)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from sums.rename_columns(["word", "count"]).to_batches()

    partial_counts_df = docs.select(sanitize_text("text")).mapInArrow(
        count_batches, "word string, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Splitting on a trailing space, or splitting an empty text, produces the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    suffixes = pc.if_else(pc.equal(trimmed, ""), "", " ").cast(texts.type)
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffixes, pa.scalar("", texts.type))
    )


def _build_lexicon(counts: DataFrame, limit: int) -> Lexicon:
    """Select the common words using a histogram of the counts, which has fewer than sqrt(2n) rows for n tokens."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, bin_sizes = (column.to_numpy() for column in histogram.columns)
    count_cutoff = int(frequencies[np.cumsum(bin_sizes) > limit].max(initial=0))
    is_common = (col("count") > count_cutoff) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    collected = counts.filter(is_common | (col("word") == END_WORD)).toArrow()
    end_count = collected.filter(pc.field("word") == END_WORD)["count"].to_numpy().sum()
    common = collected.filter(pc.field("word") != END_WORD).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([END_WORD], common["word"].type), *common["word"].chunks]
    )
    return Lexicon(
        words,
        np.append(end_count, common["count"].to_numpy()),
        int(frequencies @ bin_sizes),
        int(bin_sizes.sum()),
    )


def _symbols(token_ids: np.ndarray, num_symbols: int) -> np.ndarray:
    """Map lexicon indices to network symbols. All words without their own embedding share the last symbol."""
    return np.minimum(token_ids, num_symbols - 1).astype(
        np.min_scalar_type(num_symbols)
    )


def _encode(docs: DataFrame, lexicon_bc: Broadcast, num_symbols: int) -> DataFrame:
    """Encode each text as binary ``symbols``, with a ``draw`` hash that sets its training round, learner and order."""

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(*lexicon_bc.value)
        for tokens in map(_tokens, blocks):
            symbols = _symbols(lexicon.places(tokens.flatten()), num_symbols)
            yield pa.array(
                [
                    sequence.tobytes()
                    for sequence in np.split(symbols, tokens.offsets.to_numpy()[1:-1])
                ]
            )

    encoded_df = docs.select(
        "doc_id",
        map_text_blocks(encode_blocks, "text", "binary", _BLOCK_BYTES).alias("symbols"),
    )
    return encoded_df.select(xxhash64("doc_id", "symbols").alias("draw"), "symbols")


def _train_round(
    encoded_df: DataFrame,
    network: Network,
    num_learners: int,
    config: TrainingConfig,
    round_no: int,
) -> Network:
    """Train one learner per partition, then average their parameters using a tree aggregation with bounded fan-in."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, num_tokens = None, 0
        for batch in coalesce_batches(batches, _BLOCK_BYTES // 2):
            learner_id = batch["learner"][0].as_py()
            rng = np.random.default_rng([config.seed, round_no, learner_id])
            learner = learner or Learner(
                network, config.learning_rate / (1 + round_no), rng
            )
            symbols = np.frombuffer(
                b"".join(batch["symbols"].to_pylist()),
                np.min_scalar_type(len(network.priors)),
            )
            learner.learn(symbols)
            num_tokens += len(symbols)
        if learner:
            yield from _to_learner_result(
                learner_id, num_tokens, learner.network.parameters
            ).to_batches()

    def average_parameters(group: pa.Table) -> pa.Table:
        group = group.sort_by("learner")
        learner_params = [
            np.frombuffer(blob.as_buffer(), np.float32) for blob in group["parameters"]
        ]
        token_counts = group["tokens"].to_numpy()
        mean = sum(
            params * weight
            for params, weight in zip(learner_params, token_counts / token_counts.sum())
        )
        return _to_learner_result(group["parent"][0].as_py(), token_counts.sum(), mean)

    sharded_df = encoded_df.withColumn(
        "learner", pmod(xxhash64("draw"), lit(num_learners)).cast("int")
    )
    results_df = (
        sharded_df.repartitionById(num_learners, "learner")
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, _LEARNER_RESULT_SCHEMA)
    )
    while num_learners > 1:
        grouped = results_df.withColumn(
            "parent", floor(col("learner") / _NETWORKS_PER_AVERAGE)
        ).groupBy("parent")
        results_df = grouped.applyInArrow(average_parameters, _LEARNER_RESULT_SCHEMA)
        num_learners = math.ceil(num_learners / _NETWORKS_PER_AVERAGE)
    if not (rows := results_df.collect()):
        return network
    return replace(
        network,
        parameters=np.frombuffer(rows[0].parameters, np.float32).reshape(
            -1, config.dimensions
        ),
    )


def _to_learner_result(learner: int, tokens: int, parameters: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "learner": [learner],
            "tokens": [tokens],
            "parameters": [parameters.astype(np.float32).tobytes()],
        }
    )


class _Scorer:
    """Scores tokens by lexicon index within a task. Words missing from the lexicon are treated as unknown."""

    def __init__(self, lexicon: Lexicon, network: Network) -> None:
        self.lexicon = lexicon
        self._network = network
        num_embedded = len(network.priors) - 1
        self.log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
        self._log_shares = self.log_counts - np.log10(
            lexicon.symbol_masses(num_embedded)[-1]
        )
        self._log_shares[:num_embedded] = 0

    def by_model(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a concatenation of complete documents."""
        symbols = _symbols(token_ids, len(self._network.priors))
        symbol_log_probs = self._network.log_probabilities(
            symbols, self._network.contexts(symbols)
        )
        return symbol_log_probs / math.log(10) + self._log_shares[token_ids]

    def is_rare(self, token_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that must be looked up in the counts table."""
        return token_ids == len(self.lexicon.words)


def _score_by_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute per-document metrics with rare words treated as unknown, and return those words in ``rest``."""
    lexicon_bc, network = model.lexicon, model.network

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(*lexicon_bc.value)
        scorer = _Scorer(lexicon, network)
        smoothed_total = lexicon.tokens + lexicon.distinct + 1
        for tokens in map(_tokens, blocks):
            words = tokens.flatten()
            offsets = tokens.offsets.to_numpy()
            token_ids = lexicon.places(words)
            starts = offsets[:-1]
            doc_lengths = np.diff(offsets).astype(np.int64)
            log_counts = scorer.log_counts[token_ids]
            rare_indices = np.flatnonzero(scorer.is_rare(token_ids))
            metrics = {
                "n_tokens": doc_lengths,
                "n_known": np.add.reduceat(log_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(log_counts, starts)
                - doc_lengths * math.log10(smoothed_total),
                "score": np.add.reduceat(scorer.by_model(token_ids), starts),
                "rest": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, offsets), words.take(rare_indices)
                ),
            }
            yield pa.record_batch(metrics).to_struct_array()

    return_type = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double, rest: array<string>>"
    return docs.select(
        "doc_id",
        map_text_blocks(score_blocks, "text", return_type, _BLOCK_BYTES).alias("of"),
    ).select("doc_id", "of.*")
