"""Test the wavelet matrix against brute-force counts, and fill-in-the-middle (FIM) against Python string slicing."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from partyframe.llm import queries
from partyframe.llm.fill_in_middle import InfillingRule, apply_fim, invert_fim
from partyframe.llm.wavelet_matrix import WaveletMatrix
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, get_physical_plan, read_rows

UNIT_STARTS = {
    "characters": "(?=.)",
    "words": r"^(?=.)|(?<=\s)(?=\S)",
    "lines": "^(?=.)",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, rule=InfillingRule()):
    text, digest = text or "", sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    boundaries = [
        *(
            match.start()
            for match in re.finditer(f"(?ams){UNIT_STARTS[rule.unit]}", text)
        ),
        len(text),
    ]
    if (
        not text
        or any(sentinel in text for sentinel in rule.sentinels)
        or draws[2] % 100 >= rule.percent
    ):
        return text, "plain", len(boundaries) - 1, None, None
    mid_start, mid_end = sorted(
        boundaries[draw % len(boundaries)] for draw in draws[:2]
    )
    parts = {
        "p": rule.prefix + text[:mid_start],
        "m": rule.middle + text[mid_start:mid_end],
        "s": rule.suffix + text[mid_end:],
    }
    form = "spm" if draws[3] % 100 < rule.suffix_first_percent else "psm"
    return (
        "".join(map(parts.get, form)),
        form,
        len(boundaries) - 1,
        mid_start,
        mid_end - mid_start,
    )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
def test_rank_and_select_match_brute_force(length):
    symbols = np.random.default_rng(length).integers(0, 8, length, np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    for targets in ([0], [5], [7], [1, 2, 6]):
        positions = np.flatnonzero(np.isin(symbols, targets))
        assert (
            matrix.rank(targets, np.arange(length + 1))
            == np.searchsorted(positions, np.arange(length + 1))
        ).all()
        ranks = np.arange(len(positions) + 1)
        assert matrix.select(
            targets, ranks, 0 * ranks, 0 * ranks + length
        ).tolist() == [*positions, length]


@pytest.mark.parametrize(
    "rule",
    [
        InfillingRule(),
        InfillingRule("words", 100, 50),
        InfillingRule("lines", 50, seed=7, prefix="«p»", middle="[m]"),
    ],
)
def test_fim_matches_reference_and_round_trips(spark, rule):
    rng = Random(0)
    fragments = [
        "<",
        "P",
        "S",
        "M",
        ">",
        "<S",
        " ",
        "\n",
        "\t",
        "é",
        "\U0001f331",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(600)]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS * 3, "a<P>b", "<M>", prose(rng, 400_000)], -5
        )
    )
    rows += [(None, "no id at all"), (3, "an id again"), rows[9], rows[9]]
    docs = documents(spark, rows).selectExpr("*", "1 AS form", "2 AS first")
    examples = docs.select(
        "doc_id", apply_fim("text", "doc_id", rule).alias("of")
    ).select("doc_id", "of.*")
    restored = examples.withColumn(
        "restored", invert_fim(col("text"), col("form"), rule)
    )
    assert_same_rows(
        restored,
        [
            (doc_id, *reference_fill_in_middle(doc_id, text, rule), text or "")
            for doc_id, text in rows
        ],
    )


def test_handles_batch_of_only_null_and_empty_texts(spark):
    examples = (
        documents(spark, [None, ""], partitions=1)
        .select(apply_fim("text", "doc_id").alias("of"))
        .select("of.*")
    )
    assert_same_rows(examples, [("", "plain", 0, None, None)] * 2)


@pytest.mark.parametrize(
    "options", [{"unit": "bytes"}, {"prefix": "##"}, {"prefix": "<S>x"}, {"middle": ""}]
)
def test_rejects_non_invertible_rules(options):
    with pytest.raises(ValueError):
        InfillingRule(**options)


def test_infilling_query_matches_reference_and_fim_does_not_shuffle(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "documents"):
        output, form, num_units, *lengths = reference_fill_in_middle(
            row["doc_id"], row["text"]
        )
        expected.append(
            (
                row["doc_id"],
                num_units,
                form,
                *lengths,
                sha256(output),
                sha256(row["text"]),
            )
        )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(queries.infilling_examples(spark, data_dir), expected)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(docs.select(apply_fim("text", "doc_id")))
