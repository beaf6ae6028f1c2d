"""Tests for each pipeline stage on a synthetic corpus, and for all queries on empty tables."""

import hashlib
from random import Random

import pytest

import corpus_pipeline
from partyframe.llm import queries
from partyframe.llm.corpus import SCHEMAS
from partyframe.sources.local import empty_frame
from tests.llm.support import prose
from tests.support import read_rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for name, schema in SCHEMAS.items():
        empty_frame(spark, schema).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir, tmp_path):
    rng = Random(0)
    first, second, unique = (prose(rng, 200) for _ in range(3))
    texts = {
        1: first,
        # Synthetic text built from words that are toxic in the labelled documents.
        2: "you stupid pathetic idiot, you worthless moron, disgusting scum, trash, loser, clown",
        3: f"{unique}\n{first}",
        4: first,
        5: second,
        6: second.replace(" ", "  "),
        7: f"{prose(rng, 99)} {read_rows(data_dir, 'benchmark')[0]['text']}",
        8: None,
        9: "",
        10: " ".join(map(str, range(200_000))),
        None: prose(rng, 50),
        11: prose(rng, 200_000),
    }
    rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMAS["documents"]).selectExpr(
        "*", "'mine' AS removed_lines"
    )
    input_dtypes, doc_ids = docs.dtypes, [*texts, 1]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[2], [4], [1, 6, 9], [7], []], strict=True
    ):
        assert (
            docs.dtypes == input_dtypes
            and docs.filter(
                "n_chars != length(text) OR removed_lines != 'mine'"
            ).isEmpty()
        )
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for doc_id in removed_ids:
            doc_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            map(str, doc_ids)
        ), name
    expected = {
        doc_id: hashlib.sha256(
            ((texts | {3: unique})[doc_id] or "").encode()
        ).hexdigest()
        for doc_id in doc_ids
    }
    assert {row.doc_id: row.decoded_sha256 for row in docs.collect()} == expected


def test_run_resumes_only_with_same_inputs(
    spark, data_dir, empty_dir, output, monkeypatch, stop_at_commit
):
    input_counts = []

    def halve_documents(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.filter("doc_id % 2 = 0").selectExpr("doc_id div 2 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", halve_documents), ("second", halve_documents)],
    )
    with stop_at_commit("second", 0):
        corpus_pipeline.run(spark, data_dir, output)
    assert corpus_pipeline.run(spark, data_dir, output).count() == input_counts[0] / 4
    assert input_counts[1:] == [input_counts[0] / 2] * 2
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, empty_dir, output)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.nearest_neighbours,
        queries.benchmark_leaks,
        queries.simhash_groups,
        queries.token_counts,
        queries.token_round_trips,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.byte_balanced_shards,
        queries.deduplicated_lines,
        queries.language_model_scores,
        queries.infilling_examples,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
