"""Fill-in-the-middle (FIM): move the middle of a text to its end, so that an autoregressive model learns infilling.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each byte in a block of texts
is classified by the boundary it starts, and a wavelet matrix is built over the classes. Rank queries on the boundary
classes count the units in each text, and binary search over those ranks finds the byte offsets of both split points.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from partyframe.llm.corpus import BLOCK_BYTES, sanitize_text, slice_by_size
from partyframe.llm.wavelet_matrix import WaveletMatrix

# Byte classes: a UTF-8 continuation byte, or the first byte of a character, word or line.
_CONTINUATION, _CHARACTER, _WORD, _LINE = range(4)
_BOUNDARIES = {
    "characters": (_CHARACTER, _WORD, _LINE),
    "words": (_WORD, _LINE),
    "lines": (_LINE,),
}
_EXAMPLE_TYPE = "struct<text: string, form: string, units: bigint, prefix_chars: bigint, middle_chars: bigint>"


@dataclass(frozen=True)
class InfillingRule:
    """Configuration for splitting texts and adding FIM sentinel tokens.

    Attributes:
        unit: Split granularity. A word includes trailing whitespace on the same line, and a line includes its newline.
        percent: Percentage of texts to transform (the FIM rate).
        suffix_first_percent: Percentage of transformed texts that use suffix-prefix-middle (SPM) order.
        prefix, suffix, middle: Sentinel tokens placed before the three segments. They must not overlap each other.
    """

    unit: Literal["characters", "words", "lines"] = "characters"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _BOUNDARIES:
            raise ValueError(
                f"unknown unit {self.unit!r}; choose from {list(_BOUNDARIES)}"
            )
        endings = [
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        ]
        has_overlap = any(
            sentinel.startswith(ending)
            for sentinel, ending in product(self.sentinels, endings)
        )
        if has_overlap or any(a in b for a, b in permutations(self.sentinels, 2)):
            raise ValueError(
                "sentinels that overlap could not be told from the text beside them"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix, self.suffix, self.middle


def apply_fim(
    text: Column | str, doc_id: Column | str, rule: InfillingRule = InfillingRule()
) -> Column:
    """Build a document-level FIM struct with ``text``, ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain`` (untransformed). The two lengths are in code
    points and are null for plain examples. A text that is null, empty or contains a sentinel is always plain, and null
    becomes an empty string. The form and both split points are derived from a hash of the seed and the id, so results
    are deterministic across duplicate rows and task retries. A null id is hashed as an empty string. No shuffle is
    required.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = slice_by_size(
            batches, lambda rows: pc.binary_length(rows.field("text")), BLOCK_BYTES
        )
        return (_apply_fim_to_block(block, rule) for block in blocks)

    text = sanitize_text(text)
    digest = sha2(concat_ws("", lit(f"{rule.seed}:"), doc_id), 256)
    first, second, fim_draw, spm_draw = (
        conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    )
    is_plain = (text == "") | (fim_draw % 100 >= rule.percent)
    for sentinel in rule.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(spm_draw % 100 < rule.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    udf_input = struct(
        text.alias("text"),
        form.alias("form"),
        first.alias("first"),
        second.alias("second"),
    )
    return arrow_udf(transform_batches, _EXAMPLE_TYPE)(udf_input)


def invert_fim(
    text: Column, form: Column, rule: InfillingRule = InfillingRule()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by :func:`apply_fim`."""

    def extract_segments(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column]:
        context = substring_index(
            substring_index(text, rule.middle, 1), first_sentinel, -1
        )
        return substring_index(context, second_sentinel, 1), substring_index(
            context, second_sentinel, -1
        )

    def reassemble(prefix: Column, suffix: Column) -> Column:
        return concat(prefix, substring_index(text, rule.middle, -1), suffix)

    return (
        when(form == "psm", reassemble(*extract_segments(rule.prefix, rule.suffix)))
        .when(
            form == "spm",
            reassemble(*reversed(extract_segments(rule.suffix, rule.prefix))),
        )
        .otherwise(text)
    )


def _classify_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the boundary class of each byte in concatenated UTF-8 texts that begin at offsets ``starts``."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    classes = np.where(
        data & 0xC0 == 0x80, np.uint8(_CONTINUATION), np.uint8(_CHARACTER)
    )
    classes[1:] += is_space[:-1] & ~is_space[1:]
    classes[1:][data[:-1] == ord("\n")] = _LINE
    classes[starts[starts < len(data)]] = _LINE
    return classes


def _apply_fim_to_block(rows: pa.StructArray, rule: InfillingRule) -> pa.StructArray:
    texts, forms, *draws = rows.flatten()
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )
    starts, ends = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix(_classify_bytes(np.frombuffer(data, np.uint8), starts), 2)
    boundaries = _BOUNDARIES[rule.unit]

    unit_offsets = matrix.rank(boundaries, offsets)
    unit_counts = np.diff(unit_offsets)
    unit_splits = np.sort(
        [draw.to_numpy() % (unit_counts + 1) for draw in draws], axis=0
    )
    splits = matrix.select(
        boundaries,
        unit_offsets[:-1] + unit_splits,
        np.tile(starts, (2, 1)),
        np.tile(ends, (2, 1)),
    )
    lengths = np.diff(
        matrix.rank(_BOUNDARIES["characters"], np.vstack([starts, splits])), axis=0
    )

    prefix_token, suffix_token, middle_token = map(str.encode, rule.sentinels)
    outputs = []
    for form, start, first, second, end in zip(
        forms.to_pylist(), *np.vstack([starts, splits, ends]).tolist()
    ):
        if form == "plain":
            outputs.append(data[start:end])
        else:
            context = [
                prefix_token + data[start:first],
                suffix_token + data[second:end],
            ]
            outputs.append(
                b"".join(
                    [
                        *(context if form == "psm" else context[::-1]),
                        middle_token,
                        data[first:second],
                    ]
                )
            )
    is_plain = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
    prefix_chars, middle_chars = (pa.array(length, mask=is_plain) for length in lengths)
    fields = [
        pa.array(outputs, texts.type),
        forms,
        pa.array(unit_counts),
        prefix_chars,
        middle_chars,
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "form", "units", "prefix_chars", "middle_chars"]
    )
