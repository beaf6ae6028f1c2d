"""Tests for toxicity classifier training and held-out accuracy. The insults are synthetic words."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from partyframe.llm import queries, toxicity
from partyframe.llm.toxicity import remove_toxic, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    prose,
    words,
)
from tests.support import assert_same_rows, read_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(random, count, insults=("xyghwart", "xyghwarts", "quorjhick")):
    return " ".join(
        random.choice(insults) if i % 25 == 3 else word
        for i, word in enumerate(words(random, count))
    )


@pytest.fixture(scope="module")
def examples():
    rng = Random(0)
    return [
        (prose if doc_id % 5 else insulting)(rng, rng.randint(30, 300))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def labels():
    return [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark, examples, labels):
    return train(
        documents(spark, examples), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    y_true = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean, toxic = (
        [row.predicted for row in rows if row.held_out and y_true.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(toxic) >= 0.75 and np.mean(clean) <= 0.02


def test_removes_unseen_spellings_and_keeps_edge_case_texts(spark, model):
    rng = Random(1)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 200_000)]),
        (None, "fine"),
        (None, "fine"),
    ]
    toxic_at_end = f"{prose(rng, 80_000)} {insulting(rng, 4000)}"
    docs = documents(
        spark,
        [
            *clean_rows,
            (50, insulting(rng, 100, ["XYGHWARTING", "unquorjhik"])),
            (51, toxic_at_end),
        ],
    )
    assert_same_rows(
        remove_toxic(docs.selectExpr("*", "1 AS score"), model),
        [(*row, 1) for row in clean_rows],
    )


def test_detects_toxic_passage_at_any_offset_in_long_clean_text(spark, model):
    rng = Random(4)
    clean = prose(rng, 60_000)
    passage = insulting(rng, 100)
    offsets = [0, 400, 900, 24_000, toxicity._CHARS_AT_ONCE - 200, len(clean)]
    docs = documents(
        spark,
        [
            clean,
            passage,
            *(f"{clean[:offset]} {passage} {clean[offset:]}" for offset in offsets),
        ],
    )
    assert [row.doc_id for row in remove_toxic(docs, model).collect()] == [0]


def test_score_matches_reference_max_over_windows(spark, model):
    def compute_window_logits(text):
        ngrams = [
            pair
            for hashes in toxicity._hash_ngrams(text)
            for pair in enumerate(hashes.tolist())
        ]
        for size in toxicity.WINDOW_CHARS:
            for start in range(0, max(1, len(text) - size // 2), size // 2):
                ngram_counts = Counter(
                    ngram for offset, ngram in ngrams if start <= offset < start + size
                )
                total = sum(
                    weights.get(ngram, 0) * math.log1p(count)
                    for ngram, count in ngram_counts.items()
                )
                discount = toxicity.CHANCE_DISCOUNT * math.log(max(1, len(text) / size))
                yield total * (
                    1000 / (min(len(text), size) + 50)
                ) ** 0.25 - discount + model.intercept

    rng = Random(5)
    weights = dict(zip(model.grams.tolist(), model.weights))
    full_text = f"{prose(rng, 4000)} {insulting(rng, 30)} {prose(rng, 150)} xyghwart"
    texts = [
        "",
        *(
            full_text[-length:]
            for length in (1, 512, 1023, 1024, 1025, 1536, 1537, 5000, len(full_text))
        ),
    ]
    expected = [1 / (1 + math.exp(-max(compute_window_logits(text)))) for text in texts]
    assert collect_column_by_id(
        documents(spark, texts), model.score("text")
    ) == pytest.approx(expected, rel=1e-9)


def test_learns_rare_insult_from_three_examples(spark, examples, labels):
    rng = Random(3)
    rare_rows = [
        (doc_id, insulting(rng, 200, ["whyxqch"])) for doc_id in range(300, 304)
    ]
    labels_df = spark.createDataFrame(
        [*labels, (300, 1), (301, 1), (302, 1)], LABEL_SCHEMA
    )
    model = train(documents(spark, [*examples, *rare_rows]), labels_df)
    assert (
        collect_column_by_id(documents(spark, rare_rows[3:]), model.score("text"))[0]
        >= toxicity.THRESHOLD
    )


def test_duplicates_and_invalid_labels_do_not_change_model(
    spark, examples, labels, model
):
    docs = documents(
        spark,
        [
            *examples,
            *enumerate(examples[:40]),
            (None, "x"),
            (900, "y"),
            (901, examples[0]),
        ],
        5,
    )
    edge_case_labels = [(None, 1), (900, None), (900, 7), (901, 1), (902, 1), (0, 0)]
    retrained = train(
        docs,
        spark.createDataFrame([*labels, *labels[:9], *edge_case_labels], LABEL_SCHEMA),
    )
    assert np.array_equal(retrained.grams, model.grams) and np.array_equal(
        retrained.weights, model.weights
    )


def test_model_minimises_loss_with_reference_log_count_ratios(examples, labels, model):
    doc_counts = [
        Counter(np.concatenate(list(toxicity._hash_ngrams(text))).tolist())
        for text in examples
    ]
    y_true = np.array([label for _, label in labels])
    class_tfs = [Counter(), Counter()]
    for counts, label in zip(doc_counts, y_true):
        class_tfs[label].update(
            {
                ngram: round(16 * (1 + math.log2(count))) / 16
                for ngram, count in counts.items()
            }
        )
    totals = [tf.total() + 1 for tf in class_tfs]
    rates = [
        [(tf[ngram] + total / sum(totals)) / total for ngram in model.grams]
        for tf, total in zip(class_tfs, totals)
    ]
    log_ratios = np.log(rates[1]) - np.log(rates[0])

    scales = np.array([(1000 / (len(text) + 50)) ** 0.25 for text in examples])[:, None]
    features = (
        np.log1p([[counts[ngram] for ngram in model.grams] for counts in doc_counts])
        * scales
    )
    probabilities = 1 / (1 + np.exp(-features @ model.weights - model.intercept))
    errors = (probabilities - y_true) / np.where(
        y_true, 2 * y_true.mean(), 2 - 2 * y_true.mean()
    )
    gradient = [
        errors.sum(),
        *(
            errors @ features * log_ratios
            + toxicity.PENALTY * model.weights / log_ratios
        ),
    ]
    assert np.abs(log_ratios).min() >= math.log(2) and np.abs(gradient).max() < 1e-3


def test_small_max_examples_still_samples_both_classes(spark, examples, labels):
    docs = documents(spark, examples)
    scores = collect_column_by_id(
        docs,
        train(docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=60).score(
            "text"
        ),
    )
    assert (
        np.mean([(score >= 0.7) == label for score, (_, label) in zip(scores, labels)])
        >= 0.97
    )


@pytest.mark.parametrize(
    ("given", "score"), [([(0, 1), (1, 1)], 0), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_training_data_flags_no_documents(spark, given, score):
    docs = documents(spark, [None, "b"])
    assert (
        collect_column_by_id(
            docs, train(docs, spark.createDataFrame(given, LABEL_SCHEMA)).score("text")
        )
        == [score] * 2
    )


def test_chunking_preserves_ngram_hashes(monkeypatch):
    text = prose(Random(2), 50)
    expected = np.sort(np.concatenate(list(toxicity._hash_ngrams(text))))
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 7)
    assert np.array_equal(
        np.sort(np.concatenate(list(toxicity._hash_ngrams(text)))), expected
    )
    assert len(expected) == sum(
        len(text) + 3 - length for length in toxicity.NGRAM_LENGTHS
    )
