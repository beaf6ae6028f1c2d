"""Tests for patience diff and cross-document deduplication of line blocks."""

from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from partyframe.llm import corpus, queries
from partyframe.llm.line_dedup import DuplicateBlockRule, dedup_lines
from partyframe.llm.patience import align, common_blocks
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, read_rows

SEQUENCES = st.lists(st.integers(0, 9), max_size=30)


def lines(seed, count, length=25):
    rng = Random(seed)
    return [prose(rng, length) for _ in range(count)]


def run_line_dedup(spark, texts, **options):
    result = dedup_lines(
        documents(spark, ["\n".join(text) for text in texts]), **options
    )
    return [
        row.text.split("\n") if row.text else [] for row in sorted(result.collect())
    ]


def test_alignment_anchors_on_unique_lines():
    assert align("x}}}y", "z}x}w") == [(0, 2), (1, 3)]
    assert align("abcde", "cdeab") == [(2, 0), (3, 1), (4, 2)]
    assert list(common_blocks("abcde", "cdeab")) == [range(3), range(3, 5)]


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_monotonic_and_blocks_cover_all_common_lines(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(
        a < next_a and b < next_b
        for (a, b), (next_a, next_b) in zip(matches, matches[1:])
    )
    blocks = list(common_blocks(earlier, later))
    assert all(
        bytes(later[block.start : block.stop]) in bytes(earlier) for block in blocks
    )
    assert {pos for block in blocks for pos in block} == {
        b for b, line in enumerate(later) if line in earlier
    }


def test_removes_copied_moved_and_repeated_blocks_from_later_documents(spark):
    a = lines(0, 6)
    b = lines(1, 3)
    unique = lines(2, 9)
    cases = {
        "first": (a, a),
        "repeats itself": ([*b, "ok", *b], [*b, "ok", *b]),
        "exact copy": (a, []),
        "edited copy": ([*a[:2], unique[0], *a[3:]], [unique[0]]),
        "two sources": ([unique[1], *a[1:3], unique[2], *b], unique[1:3]),
        "moved and repeated": (
            [*a[4:], unique[3], *a[:2], unique[4], *a[:2]],
            unique[3:5],
        ),
        "other spacing": (
            [unique[5], "", f"  {a[0]}\r", "", "", a[1], unique[6]],
            [unique[5], "", unique[6]],
        ),
        "short line by chance": (
            [unique[7], "ok", unique[8], b[0]],
            [unique[7], "ok", unique[8]],
        ),
    }
    input_texts, expected = zip(*cases.values())
    assert dict(zip(cases, run_line_dedup(spark, input_texts))) == dict(
        zip(cases, expected)
    )


def test_deduplicates_high_frequency_boilerplate_and_passages(spark):
    footer = "all rights to this made-up page are reserved by nobody"
    rare_line = "a made-up line that two pages have in common"
    passage = lines(3, 30, length=2)
    unique = lines(4, 200)
    texts = [
        [line, *passage] if i % 2 else [line, footer] for i, line in enumerate(unique)
    ]
    expected = [text[:1] if i > 1 else text for i, text in enumerate(texts)]
    assert run_line_dedup(spark, [*texts, [rare_line, "x"], [rare_line, "y"]]) == [
        *expected,
        [rare_line, "x"],
        ["y"],
    ]


@pytest.mark.parametrize("holders", [32, 33, 3000])
def test_keeps_only_first_occurrence_regardless_of_document_frequency(spark, holders):
    line = "x" * DuplicateBlockRule.min_chars
    block = ["a short made-up line", "another short made-up line"]
    unique = [
        [f"{part} {i}" for part in ("head", "body", "foot")] for i in range(holders)
    ]
    texts = [[header, line, body, *block, footer] for header, body, footer in unique]
    assert run_line_dedup(spark, texts) == [texts[0], *unique[1:]]


def test_detects_block_whose_lines_first_appear_in_different_documents(spark):
    block = ["a short made-up line", "another short made-up line"]
    unique = lines(5, 4)
    texts = [
        [unique[0], block[0]],
        [unique[1], block[1]],
        [unique[2], *block],
        [unique[3], *block],
    ]
    assert run_line_dedup(spark, texts) == [*texts[:3], [unique[3]]]


def test_removes_short_trailing_line_when_previous_line_first_appears_elsewhere(spark):
    long_line, *unique = lines(9, 3)
    texts = [
        [long_line, "x"],
        [long_line, "end"],
        [long_line, "end"],
        [unique[0], long_line, "end", unique[1]],
    ]
    assert run_line_dedup(spark, texts) == [texts[0], ["end"], [], unique]


def test_removes_block_whose_lines_also_appear_separately_in_first_document(spark):
    block = ["a short made-up line", "another short made-up line"]
    unique = lines(10, 2)
    first_doc = [block[0], unique[0], *block, unique[1], block[1]]
    assert run_line_dedup(spark, [first_doc, block]) == [first_doc, []]


def test_dedup_matches_brute_force_block_comparison(spark):
    rng = Random(11)
    pool = [
        str(i).ljust(rng.choice([1, 5, 12, 19, 38, 39, 60, 120]), "x")
        for i in range(30)
    ]
    texts = [rng.choices(pool, k=rng.randint(1, 25)) for _ in range(300)]
    seen, expected = set(), []
    for text in texts:
        blocks = {
            range(*span): "\n".join([*text[slice(*span)], ""])
            for span in combinations(range(len(text) + 1), 2)
        }
        duplicate_positions = {
            pos
            for line_range, block in blocks.items()
            if block in seen
            for pos in line_range
        }
        expected.append(
            [line for pos, line in enumerate(text) if pos not in duplicate_positions]
        )
        seen.update(
            block
            for block in blocks.values()
            if len(block) >= DuplicateBlockRule.min_chars
        )
    assert run_line_dedup(spark, texts) == expected


def test_deduplicates_long_reordered_documents_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    long_doc, unique = lines(6, 5000), lines(7, 1)
    texts = [
        long_doc,
        [*long_doc[::-1], *unique],
        [long_doc[7]] * 3000,
        [*long_doc, "end"],
    ]
    assert run_line_dedup(spark, texts) == [long_doc, unique, [], ["end"]]


def test_handles_edge_case_rows(spark):
    text, other_text = lines(8, 2)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, text),
        (1, text),
        (1, text),
        (2, other_text),
    ]
    docs = documents(spark, [*unchanged, (2, text), (3, text), (3, text)]).selectExpr(
        "*", "1 AS _key", "2 AS lines"
    )
    expected = [(*row, 1, 2, 0) for row in unchanged] + [
        (doc_id, "", 1, 2, 1) for doc_id in (2, 3, 3)
    ]
    assert_same_rows(dedup_lines(docs), expected)


def test_dedup_query_keeps_new_lines_and_removes_duplicate_passages(spark, data_dir):
    results = {
        row.doc_id: row.text
        for row in queries.deduplicated_lines(spark, data_dir).collect()
    }
    seen = {""}
    for row in sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        before, after = (
            [line.strip() for line in text.split("\n")]
            for text in (row["text"], results[row["doc_id"]])
        )
        assert [line for line in after if line not in seen] == [
            line for line in before if line not in seen
        ]
        assert not [
            line
            for line in after
            if line in seen and len(line) >= DuplicateBlockRule.min_chars
        ]
        seen.update(before)
