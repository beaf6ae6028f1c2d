"""Patience diff: align two sequences of lines, anchored on the lines that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Lines = Sequence[Hashable]


def align(old_lines: Lines, new_lines: Lines) -> list[tuple[int, int]]:
    """Return ``(old index, new index)`` pairs of matching lines, increasing in both indices.

    The longest increasing subsequence of unique common lines is matched first, then each gap is aligned the same way.
    """
    matches = []
    gaps = [(range(len(old_lines)), range(len(new_lines)))]
    while gaps:
        old, new = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while old and new and old_lines[old[end]] == new_lines[new[end]]:
                matches.append((old[end], new[end]))
                old, new = old[rest], new[rest]
        if not (old and new):
            continue
        old_map, new_map = _index_line_positions(old_lines, old), _index_line_positions(
            new_lines, new
        )
        unique = [
            (old_map[line][0], pos[0])
            for line, pos in new_map.items()
            if len(pos) == 1 == len(old_map[line])
        ]
        if anchors := _longest_increasing_subsequence(unique):
            matches += anchors
            bounds = [(old.start - 1, new.start - 1), *anchors, (old.stop, new.stop)]
            gaps += [
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            ]
    return sorted(matches)


def common_blocks(old_lines: Lines, new_lines: Lines) -> Iterator[range]:
    """Yield the ranges of ``new_lines`` that occur in ``old_lines``: aligned blocks, then moved or duplicated ones."""
    is_aligned = [False] * len(new_lines)
    for _, run in groupby(
        enumerate(align(old_lines, new_lines)),
        lambda entry: [pos - entry[0] for pos in entry[1]],
    ):
        positions = [new_pos for _, (_, new_pos) in run]
        is_aligned[positions[0] : positions[-1] + 1] = [True] * len(positions)
        yield range(positions[0], positions[-1] + 1)

    old_map = _index_line_positions(old_lines, range(len(old_lines)))
    last_stop = 0
    for j, line in enumerate(new_lines):
        if j >= last_stop and not is_aligned[j] and line in old_map:
            block = max(
                (_extend_match(old_lines, new_lines, i, j) for i in old_map[line]),
                key=lambda run: run.stop,
            )
            last_stop = block.stop
            yield block


def _index_line_positions(lines: Lines, span: range) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[lines[pos]].append(pos)
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Use patience sorting: put each pair on the leftmost valid pile, with a backpointer to the previous pile's top."""
    pile_tops, backpointers = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        backpointers[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and backpointers[subsequence[-1]]:
        subsequence.append(backpointers[subsequence[-1]])
    return subsequence[::-1]


def _extend_match(
    old_lines: Lines, new_lines: Lines, old_pos: int, new_pos: int
) -> range:
    offset = old_pos - new_pos
    start = new_pos
    stop = new_pos + 1
    while (
        min(start, start + offset) > 0
        and new_lines[start - 1] == old_lines[start - 1 + offset]
    ):
        start -= 1
    while (
        stop < min(len(new_lines), len(old_lines) - offset)
        and new_lines[stop] == old_lines[stop + offset]
    ):
        stop += 1
    return range(start, stop)
