"""Tests for block-max WAND against exhaustive scoring, and for benchmark leak detection. All items are synthetic."""

from random import Random

import numpy as np
import pytest

from partyframe.llm import decontamination, queries
from partyframe.llm.bm25 import InvertedIndex, compute_term_weights
from partyframe.llm.decontamination import find_leaks, remove_contaminated
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import assert_same_rows, get_physical_plan, read_rows


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 0.95])
def test_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(1, 301) ** 0.8
    weights = (
        (rng.random((400, 300)) < term_probs)
        * rng.random((400, 300))
        * np.log(2 / term_probs)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    query_terms = rng.random((200, 300)) < term_probs * rng.integers(0, 6, (200, 1))
    query_terms[:20] |= weights[::20] > 0
    hashes = rng.integers(-(2**63), 2**63, 300)

    entries, terms = np.nonzero(weights)
    index = InvertedIndex.build(hashes[terms], entries, weights[entries, terms])
    query_ids, terms = np.nonzero(query_terms)
    positions, posting_lists = index.find_lists(np.tile(hashes[terms], 2))
    scores = query_terms @ weights.T
    expected = [
        (int(q), int(entry), float(scores[q, entry]))
        for q, entry in np.argwhere(scores >= threshold)
    ]
    assert len(expected) >= 20
    assert_same_rows(
        index.search(np.tile(query_ids, 2)[positions], posting_lists, threshold),
        expected,
    )


def test_term_weight_matches_bm25_formula():
    assert compute_term_weights(2, 3, 20, entries=10, mean_length=10) == pytest.approx(
        np.log(1 + 7.5 / 3.5) * 4.4 / 4.1
    )


def test_detects_leak_variants_without_false_positives(spark):
    rng = Random(0)
    question = words(rng, 30)
    answer = words(rng, 10)
    long_question = words(rng, 500)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(30))
    items = [
        (1, " ".join(question), " ".join(answer)),
        (1, " ".join(question), " ".join(answer)),
        (2, " ".join(long_question), "yes"),
        (3, chinese, None),
        (4, "two words", ""),
        (5, None, None),
        *((item_id, prose(rng, 20), prose(rng, 5)) for item_id in range(6, 60)),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id bigint, question string, answer string"
    )
    item_words = question + answer
    variants = {
        "verbatim": " ".join(item_words),
        "reformatted": ",\n \u201c".join(item_words).upper(),
        "edited": " ".join(
            "other" if pos % 9 == 4 else word for pos, word in enumerate(item_words)
        ),
        "question alone": " ".join(question),
        "long item": " ".join(long_question[:450]),
        "unspaced": f"前{chinese}后",
        "middle lost": " ".join(item_words[:8] + item_words[-7:]),
        "shuffled": " ".join(rng.sample(item_words, len(item_words))),
        "pairs of words": " ".join(
            f"{a} {b} x" for a, b in zip(item_words, item_words[1:])
        ),
        "short answer alone": " ".join(answer),
        "opening words": " ".join(question[:11]),
    }
    texts = [
        f"{prose(rng, 50 + 37 * n)} {text} {prose(rng, 90)}"
        for n, text in enumerate(variants.values())
    ]
    trailing_leak_text = f"{prose(rng, 300_000)} {variants['verbatim']}"
    docs = documents(
        spark,
        [*texts, trailing_leak_text, *EDGE_CASE_TEXTS, (None, texts[0]), (0, texts[0])],
    )

    leaks = find_leaks(docs, benchmark).collect()
    expected = [
        (0, 1),
        (0, 1),
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 1),
        (len(texts), 1),
    ]
    assert_same_rows([row[:2] for row in leaks], expected)
    overlaps = {row.doc_id: (row.question_overlap, row.answer_overlap) for row in leaks}
    assert (overlaps[1], overlaps[3], overlaps[5]) == ((1, 1), (1, 0), (1, None))
    assert_same_rows(find_leaks(docs, benchmark, index_terms=1000), leaks)

    contaminated_ids = {row.doc_id for row in leaks}
    clean_docs = remove_contaminated(
        docs.selectExpr("*", "7 AS score"), benchmark, index_terms=1000
    )
    assert_same_rows(
        clean_docs,
        [(*row, 7) for row in docs.collect() if row.doc_id not in contaminated_ids],
    )


def test_splits_item_text_at_answer_marker(spark):
    question = prose(Random(1), 15)
    benchmark = spark.createDataFrame(
        [(1, f"{question}? Answer: forty two")], "item_id bigint, text string"
    )
    leak = find_leaks(documents(spark, [f"{question} answer seven"]), benchmark).first()
    assert (leak.question_overlap, leak.answer_overlap) == (1, 0)


def test_short_item_requires_full_match(spark):
    rng = Random(2)
    items = [(1, "What is the capital of France? Paris"), (2, "Who wrote Emma? Austen")]
    snippets = [
        items[0][1],
        "WHO wrote emma - Austen",
        "What is the capital of France? Lyon",
        "What is the capital gain? Ask in the capital of France, Paris",
    ]
    docs = documents(
        spark, [f"{prose(rng, 60)} {text} {prose(rng, 90)}" for text in snippets]
    )
    leaks = find_leaks(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert_same_rows(leaks.drop("score"), [(0, 1, 1.0, 1.0), (1, 2, 1.0, 1.0)])


def test_flags_long_quotation_regardless_of_overlap_ratio(spark):
    rng = Random(3)
    item = words(rng, 500)
    benchmark = spark.createDataFrame(
        [(1, " ".join(item))], "item_id bigint, text string"
    )
    noncontiguous = [
        word for start in range(130, 180, 10) for word in item[start : start + 6]
    ]
    quotations = [item[100:190], item[140:153], item[140:152], noncontiguous]
    docs = documents(
        spark,
        [
            f"{prose(rng, 70)} {' '.join(quote)} {prose(rng, 70)}"
            for quote in quotations
        ],
    )
    assert_same_rows(find_leaks(docs, benchmark).select("doc_id"), [(0,), (1,)])
    assert_same_rows(
        remove_contaminated(docs, benchmark).select("doc_id"), [(2,), (3,)]
    )


def test_detects_quotation_at_every_offset_and_ignores_shared_instruction(spark):
    rng = Random(4)
    item = words(rng, 129)
    instruction = prose(rng, 17)
    # Repeat one span's bigrams in other items so that its term weights are close to zero.
    bigrams = " ".join(f"{a} {b} x" for a, b in zip(item[20:45], item[21:]))
    instruction_items = [
        f"{instruction} {prose(rng, 9)}? {prose(rng, 4)}" for _ in range(10)
    ]
    texts = [" ".join(item), *instruction_items, *(f"{bigrams} {i}" for i in range(30))]
    quotations = [" ".join(item[start : start + 13]) for start in range(117)]
    snippets = enumerate([*quotations, instruction_items[3], instruction])
    docs = documents(
        spark,
        [f"{prose(rng, offset)} {text} {prose(rng, 40)}" for offset, text in snippets],
    )
    leaks = find_leaks(
        docs, spark.createDataFrame(enumerate(texts), "item_id bigint, text string")
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"),
        [*((doc_id, 0) for doc_id in range(117)), (117, 4)],
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = [row["text"] for row in read_rows(data_dir, "benchmark")]
    counts = {
        row["doc_id"]: sum(item in row["text"] for item in items)
        for row in read_rows(data_dir, "documents")
    }
    assert any(counts.values())
    actual = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_same_rows(
        actual, [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    )


def test_filtering_does_not_shuffle(spark, data_dir):
    docs, benchmark = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_physical_plan(remove_contaminated(docs, benchmark))


def test_sharded_benchmark_scans_corpus_once_then_only_candidates(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    rng = Random(9)
    materialize = decontamination.materialize
    materialized = {}
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [prose(rng, 40) for _ in range(30)]
    texts = [
        *(f"{prose(rng, 99)} {item}" for item in items[:6]),
        *EDGE_CASE_TEXTS,
        " ".join(items[7].split()[:5]),
    ]
    docs = documents(spark, [*texts, *(prose(rng, 200) for _ in range(300))])
    benchmark = spark.createDataFrame(enumerate(items), "item_id bigint, text string")
    leaks = find_leaks(docs, benchmark, index_terms=400)
    assert_same_rows(leaks.select("doc_id", "item_id"), [(i, i) for i in range(6)])
    assert 7 <= materialized["suspects"].count() <= 12 and set(
        leaks.inputFiles()
    ) == set(materialized["suspects"].inputFiles())
    clean_docs = remove_contaminated(docs, benchmark, index_terms=400)
    assert_same_rows(clean_docs, docs.filter("doc_id >= 6").collect())


def test_word_hashes_are_independent_of_chunk_size(monkeypatch):
    texts = [prose(Random(10), 300), "a_b c", *EDGE_CASE_TEXTS[1:]]
    hasher = decontamination._WordHasher()
    expected = hasher(texts)
    monkeypatch.setattr(decontamination, "_CHARS_AT_ONCE", 3)
    assert all(map(np.array_equal, hasher(texts), expected))
