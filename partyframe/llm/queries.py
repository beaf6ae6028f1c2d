"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)

from partyframe.llm import (
    byte_pairs,
    fill_in_middle,
    language_model,
    neighbours,
    secret_scan,
    toxicity,
)
from partyframe.llm.corpus import limit_arrow_batch_size, load_corpus_table
from partyframe.llm.decontamination import find_leaks
from partyframe.llm.line_dedup import dedup_lines
from partyframe.llm.sharding import assign_shards
from partyframe.llm.simhash import near_duplicate_groups
from partyframe.llm.token_counts import token_count
from partyframe.llm.vocabulary import load_vocabulary
from partyframe.operators.joins import join_lookup
from partyframe.sources.tables import ensure_parallelism

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 8


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_of_each_length(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and the maximum score and overlaps.

    ``leaked`` indicates whether the document overlaps with questions, answers or both.
    """
    leaks = find_leaks(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    maxima = [
        F.max(name).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    ]
    item_count = size(collect_set(struct("item_id"))).cast("bigint")
    summary = leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"), item_count.alias("n_items"), *maxima
    )
    leaked_parts = (
        when(col(f"{part}_overlap") > 0, part) for part in ("question", "answer")
    )
    summary = summary.withColumn("leaked", concat_ws(" and ", *leaked_parts))
    doc_ids = load_corpus_table(spark, data_dir, "documents").select("doc_id")
    return join_lookup(doc_ids, summary, ["doc_id"], "left").fillna(
        {"contaminated": False, "n_items": 0}
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_tokens = token_count(spark, "text", load_vocabulary(spark, COUNTING_VOCABULARY))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    counts = _load_documents(spark, data_dir).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return encode_and_decode(spark, _load_documents(spark, data_dir)).drop("token_ids")


def encode_and_decode(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids`` along with the columns reported by :func:`token_round_trips`."""
    vocabulary = load_vocabulary(spark, ENCODING_VOCABULARY)
    return docs.select(
        "doc_id", byte_pairs.round_trip(spark, "text", vocabulary).alias("tokens")
    ).select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        col("tokens.ids").alias("token_ids"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class, and whether it is in the held-out third."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored = _load_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier on the labelled documents in ``data_dir``, holding out a third for evaluation."""
    limit_arrow_batch_size(spark)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(load_corpus_table(spark, data_dir, "documents"), labels)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all findings, encoded or not."""

    def format_spans(column: str) -> Column:
        return array_join(
            transform(column, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda x: x.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "found", lambda x: (size(x.layers) == 0) & (x.kind != secret_scan.UNSCANNED)
    )
    scanned = _load_documents(spark, data_dir).select(
        "doc_id", secret_scan.detect_secrets("text").alias("found")
    )
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after the shuffle.

    Shards are balanced by bytes, so adding one moves every boundary and ``grown_shard`` is always null.
    """
    return assign_shards(
        load_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks that occur in earlier documents, returning each document's text and removed line count."""
    return dedup_lines(_load_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood by unigram counts and by a language model, holding out a seventh from both."""
    docs = _load_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored = language_model.score_documents(
        docs, language_model.train(docs.filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split, with digests of the transformed and restored text."""
    example = fill_in_middle.apply_fim("text", "doc_id").alias("example")
    return (
        _load_documents(spark, data_dir)
        .select("doc_id", example)
        .select(
            "doc_id",
            col("example.units").alias("n"),
            *(f"example.{name}" for name in ("form", "prefix_chars", "middle_chars")),
            sha2("example.text", 256).alias("output_sha256"),
            sha2(
                fill_in_middle.invert_fim(col("example.text"), col("example.form")), 256
            ).alias("restored_sha256"),
        )
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return ensure_parallelism(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
