"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa

from partyframe.llm.corpus import SCHEMAS
from partyframe.sources.local import empty_frame

SYLLABLES = [
    consonant + ending for consonant in "bdfgklmnprstvz" for ending in "aeiouéñ"
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "two words",
    "It's  they'll\tCAN'T\r\n  x  \n",
    "\x00\x1c\x1f\x85\xa0\u2028\u3000 \ufeff\u200b\u180e .",
    "İstanbul ΟΔΟΣ ß \u212a ſ e\u0301 ١٢٣ ½ Ⅷ",
    "漢字かな交じり文。 한국어 \U0001f331\U0001f469\u200d\U0001f52c",
    "x<|endoftext|> y <|endoftext|><|endoftext|>\n<|endof",
    "a" * 3001,
    "-" * 777 + " " * 1001 + "ab" * 900 + "0" * 333,
]


def words(random: Random, count: int) -> list[str]:
    """Generate random words of one to three syllables, skewed toward short words."""
    return [
        "".join(random.choices(SYLLABLES, k=random.choice([1, 1, 2, 2, 3])))
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(words(random, count))


def documents(spark, texts, partitions=3):
    """Build a ``doc_id``, ``text`` DataFrame from (id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    if not rows:
        return empty_frame(spark, SCHEMAS["documents"]).select("doc_id", "text")
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_column_by_id(docs, column):
    """Collect the values of a column expression, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            docs.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
