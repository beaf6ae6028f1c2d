"""Formatting conversations for training, with a mask over what the model should learn to write."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from partyframe.arrow import records_to_batches
from partyframe.llm.template_compiler import Template
from partyframe.operators.joins import join_lookup
from partyframe.operators.running import (
    RANGE_COLUMN,
    with_running_aggregate,
    with_range_id,
)
from partyframe.operators.skew import find_hot_keys, split_by_hot_keys

TURNS_PER_PART = 512
PART_BYTES = 8 << 20
_TURN_SORT_COLUMNS = ["lacks_turn", "turn", "role", "text"]
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A template, the strings by which it marks turns, and a pattern whose groups are one turn's role and text.

    The template sees each message's ``role`` and ``text``, and applies :meth:`escape` as the filter ``escape``.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash, and break each control string with one after its first character."""
        text = text.replace("\\", "\\\\")
        for control in self.control_strings:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPED.sub(r"\1", text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """The role and text of each turn of a formatted text."""
        turns = re.findall(self.turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


TAGGED_TURNS = ChatFormat(
    template="""
        {%- for message in messages -%}
            <turn>{{ message.role | escape }}<text>
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.text | escape }}{% endgeneration %}
            {%- else -%}
                {{ message.text | escape }}
            {%- endif -%}
            </turn>{{ '\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt -%} <turn>assistant<text> {%- endif -%}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
    turn_pattern="<turn>(.*?)<text>(.*?)</turn>",
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    part_turns: int = TURNS_PER_PART,
    add_generation_prompt: bool = False,
    **constants: object,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` by a template, which also sees the ``constants``.

    Returns ``conv_id``, ``part``, ``is_whole``, the formatted ``text``, and ``loss_spans``: the ``start`` and ``end``
    in code points of each ``generation`` block. A conversation is one row, unless it has more than ``part_turns``
    turns, where ``PART_BYTES`` of long turns count as that many. Then many tasks render it in parts, whose texts add up
    to the whole. A part has at most ``part_turns`` turns, and under ``PART_BYTES`` before its last. Their numbers rise
    from 0, and may skip some in a conversation of more than ``PART_BYTES``.

    Turns are ordered by ``turn``, null last, and then by role and text. A null role or text is empty, repeated rows are
    repeated turns, and the rows without a ``conv_id`` are one conversation.
    """
    constants = {"add_generation_prompt": add_generation_prompt, **constants}
    template = Template(chat_format.template, constants, {"escape": chat_format.escape})

    @arrow_udf("struct<text: string, loss_spans: array<struct<start: int, end: int>>>")
    def render(messages: pa.Array, first: pa.Array, total: pa.Array) -> pa.Array:
        spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        rendered = map(
            template.render,
            (part.as_py() for part in messages),
            first.to_pylist(),
            total.to_pylist(),
        )
        return pa.array(rendered, pa.struct({"text": pa.string(), "loss_spans": spans}))

    parts = _split_conversations(turns, part_turns).withColumn(
        "rendered", render("messages", "first", "total")
    )
    return parts.select("conv_id", "part", "is_whole", "rendered.*")


def parse_and_hash_conversations(
    formatted: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Parse the result of :func:`format_conversations` and digest it, to show that no text was lost or misplaced.

    Per conversation: ``n_turns``; ``turns_sha256`` of each turn's role and text, each with a line break after it;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``. A digest is
    sequential, so the parts of a long conversation stream through one task, which holds one batch of them at a time.
    """
    counts, digests = pa.int64(), pa.string()
    schema = pa.schema(
        {
            "conv_id": counts,
            "n_turns": counts,
            "turns_sha256": digests,
            "loss_chars": counts,
            "loss_sha256": digests,
            "formatted_chars": counts,
        }
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        return records_to_batches(
            (
                {"conv_id": key, **_hash_conversation(parts, chat_format)}
                for key, parts in conversations
            ),
            schema,
        )

    in_parts = (
        formatted.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    returns = from_arrow_schema(schema)
    return (
        formatted.where("is_whole")
        .mapInArrow(digest, returns)
        .union(in_parts.mapInArrow(digest, returns))
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Stretches of ordered ``messages``, with the place of the ``first`` among the conversation's ``total``."""
    filled = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        *filled,
    )
    messages = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("messages")

    size = (octet_length("role") + octet_length("text")).cast("bigint")
    hot = find_hot_keys(
        turns,
        ["conv_id"],
        part_turns * PART_BYTES,
        greatest(size * part_turns, lit(PART_BYTES)),
    )
    short, long = (turns, None) if hot is None else split_by_hot_keys(turns, hot)
    zero = lit(0).cast("bigint")
    whole = short.groupBy("conv_id").agg(messages, count("*").alias("total"))
    whole = whole.withColumns({"part": zero, "first": zero, "is_whole": lit(True)})
    if long is None:
        return whole

    def with_sum_before(
        rows: DataFrame, amount: Column, order: list[str], name: str
    ) -> DataFrame:
        summed = with_running_aggregate(
            rows.withColumn("amount", amount),
            F.sum,
            "amount",
            ["conv_id"],
            order,
            [col(RANGE_COLUMN)],
        )
        return summed.fillna(0, ["before"]).withColumnRenamed("before", name)

    ranged = with_range_id(long, ["conv_id", *_TURN_SORT_COLUMNS])
    placed = with_sum_before(
        ranged, lit(1).cast("bigint"), _TURN_SORT_COLUMNS, "turns_before"
    )
    placed = with_sum_before(placed, size, ["turns_before"], "bytes_before")
    part = floor(col("turns_before") / part_turns) + floor(
        col("bytes_before") / PART_BYTES
    )
    parts = placed.groupBy("conv_id", part.alias("part"))
    totals = ranged.groupBy("conv_id").agg(count("*").alias("total"))
    parts = join_lookup(
        parts.agg(messages, F.min("turns_before").alias("first")), totals, ["conv_id"]
    )
    return whole.unionByName(parts.withColumn("is_whole", lit(False)))


def _hash_conversation(parts: Iterable[dict], chat_format: ChatFormat) -> dict:
    of_turns = hashlib.sha256()
    of_loss = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in chat_format.read_turns(part["text"]):
            counts["n_turns"] += 1
            of_turns.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            masked = chat_format.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(masked)
            of_loss.update(masked.encode())
    return counts | {
        "turns_sha256": of_turns.hexdigest(),
        "loss_sha256": of_loss.hexdigest(),
    }
