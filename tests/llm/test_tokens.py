"""Tests for token counting, encoding and decoding, using the tokenizers and tiktoken libraries as references."""

import base64
import hashlib
import os
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit, struct
from tokenizers import Tokenizer

from partyframe.llm import queries, token_counts
from partyframe.llm.byte_pairs import Encoder, decode, encode
from partyframe.llm.token_counts import TokenCounter, TokenCountCache, token_count
from partyframe.llm.vocabulary import load_vocabulary, parse_ranks
from partyframe.llm.words import SPLIT_PATTERN, WordSplitter, build_character_classes
from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, documents, prose
from tests.support import get_physical_plan, read_rows

TEXTS = [*EDGE_CASE_TEXTS, prose(Random(0), 250_000)]


@pytest.fixture(scope="module")
def by_merges(spark):
    return load_vocabulary(spark, queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def by_ranks(spark):
    return load_vocabulary(spark, queries.ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_by_merges():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.COUNTING_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_by_ranks():
    return make_reference_encoder(
        (Path(os.environ["TOKENIZER_DIR"]) / queries.ENCODING_VOCABULARY).read_text()
    )


def make_reference_encoder(content):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_match_reference_for_edge_case_and_long_texts(
    spark, by_merges, ids_by_merges
):
    counts = collect_column_by_id(
        documents(spark, TEXTS), token_count(spark, "text", by_merges)
    )
    assert counts == [len(ids_by_merges(text)) for text in TEXTS]


def test_invalid_utf8_counts_as_replacement_character(spark, by_merges, ids_by_merges):
    count_col = token_count(spark, lit(b"made up \xff").cast("string"), by_merges)
    assert spark.range(1).select(count_col).first()[0] == len(
        ids_by_merges("made up \ufffd")
    )


def test_edge_case_and_long_texts_round_trip(spark, by_ranks, ids_by_ranks):
    encoded_df = documents(spark, TEXTS).withColumn(
        "ids", encode(spark, "text", by_ranks)
    )
    results = collect_column_by_id(
        encoded_df, struct("ids", decode(spark, "ids", by_ranks))
    )
    assert results == [(ids_by_ranks(text), (text or "").encode()) for text in TEXTS]


def test_encoder_and_counter_accept_both_vocabulary_formats(
    by_merges, by_ranks, ids_by_merges, ids_by_ranks
):
    texts = EDGE_CASE_TEXTS[1:]
    assert Encoder(by_merges).encode(pa.array(texts)).to_pylist() == list(
        map(ids_by_merges, texts)
    )
    assert TokenCounter(by_ranks).count(pa.array(texts)).to_pylist() == [
        len(ids_by_ranks(text)) for text in texts
    ]


def split(texts, special_tokens=()):
    words = WordSplitter(build_character_classes(), special_tokens)(pa.array(texts))
    return [
        [words.distinct[idx].decode() for idx in words.uses[start:end]]
        for start, end in pairwise(words.offsets)
    ]


def test_word_splitter_matches_regex_on_all_short_texts():
    characters = "'slre7. \n\xa0\u3000é"
    texts = [
        "".join(text)
        for length in range(6)
        for text in product(characters, repeat=length)
    ]
    Random(0).shuffle(texts)
    matches = map(regex.compile(SPLIT_PATTERN).findall, texts)
    assert [
        text
        for text, actual, expected in zip(texts, split(texts), matches)
        if actual != expected
    ] == []


def test_words_do_not_cross_text_boundaries():
    texts = ["a <e", "nd> it'", "s ", "b  <end>'s"]
    expected = [
        ["a", " <", "e"],
        ["nd", ">", " it", "'"],
        ["s", " "],
        ["b", "  ", "<end>", "'s"],
    ]
    assert split(texts, ["<end>"]) == expected


def test_encodes_random_punctuation_whitespace_and_special_tokens(
    by_merges, by_ranks, ids_by_merges, ids_by_ranks
):
    rng = Random(0)
    fragments = [*"'s's'tdl  \n\t\r.<|>_7é\xa0\x1f漢", "re", "ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(20_000)]
    for vocabulary, reference in ((by_merges, ids_by_merges), (by_ranks, ids_by_ranks)):
        assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
            map(reference, texts)
        )
        assert Encoder(vocabulary).encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_encoding_matches_reference_across_unicode_planes(
    by_merges, by_ranks, ids_by_merges, ids_by_ranks
):
    codes = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(code)}'s" for code in codes[start : start + 64])
        for start in range(0, len(codes), 64)
    ]
    for vocabulary, reference in ((by_merges, ids_by_merges), (by_ranks, ids_by_ranks)):
        encoded = Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
        assert [
            hex(ord(text[0]))
            for text, ids in zip(texts, encoded)
            if ids != reference(text)
        ] == []


@pytest.mark.parametrize("seed", range(8))
def test_handles_arbitrary_rank_order_and_tokens_unreachable_by_merges(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)
    content = "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    vocabulary = parse_ranks(content)
    texts = ["".join(rng.choices("ab", k=i % 40 + 1)) for i in range(400)]
    expected = list(map(make_reference_encoder(content), texts))
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected
    assert TokenCounter(vocabulary).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_token_count_cache_size_is_bounded(by_merges, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 10)
    cache = TokenCountCache(by_merges)
    assert [cache[b"%d" % number] for number in range(100)] == [1] * 100
    assert len(cache) <= 10


def test_decode_returns_null_for_invalid_ids(spark, by_merges):
    rows = list(enumerate([None, [], [64, None], [64, -1], [64, 10**6], [64, 50256]]))
    decoded = collect_column_by_id(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"),
        decode(spark, "ids", by_merges),
    )
    assert decoded == [None, b"", None, None, None, b"a<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(spark, name):
    with pytest.raises(ValueError):
        load_vocabulary(spark, name)


def test_tokenization_does_not_shuffle(spark, data_dir, by_merges):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_physical_plan(
        docs.select(
            token_count(spark, "text", by_merges), encode(spark, "text", by_merges)
        )
    )
    assert "Exchange" not in plan and "ReadSchema: struct<text:string>" in plan


def test_token_queries_match_reference(spark, data_dir, ids_by_merges, ids_by_ranks):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    counts = {doc_id: len(ids_by_merges(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, data_dir).collect()) == sorted(expected)
    encoded = {doc_id: ids_by_ranks(text) for doc_id, text in texts.items()}
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(texts[n]))
        for n, ids in encoded.items()
    ]
    assert sorted(queries.token_round_trips(spark, data_dir).collect()) == sorted(
        expected
    )
