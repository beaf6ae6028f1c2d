"""Pairwise overlap between parties: the number of shared names and each party's mean score for them.

A self-join would produce a row for every pair of parties that share a name, and placeholder names appear in nearly
every party. The same sums can be expressed as products of a name-by-party matrix with itself, so the matrix is split
into blocks of bounded size, the blocks are multiplied in parallel, and only their totals are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from partyframe.functions.integers import exact_sum

PARTIES_PER_TILE = 256
ROWS_PER_BLOCK = 50_000
# Means are summed in three parts, the first two exactly, so that small values are not lost when large ones cancel.
_PARTS = ("high", "low", "fraction")
_LOW_BITS = 32
_PAIR_TOTALS_SCHEMA = (
    "party_a string, party_b string, shared_names bigint, "
    + ", ".join(f"{part}_{side} double" for part in _PARTS for side in "ab")
)


def compute_name_overlap(
    scores_df: DataFrame,
    parties_per_tile: int = PARTIES_PER_TILE,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return one row per pair of parties that share a name, with ``party_a`` sorting before ``party_b``.

    Scores are first averaged per party and name. ``mean_score_a`` and ``mean_score_b`` then average those means over
    the ``shared_names``. Rows with a null party, name or score are dropped.
    """
    scores_df = scores_df.select("party", "name", "score").dropna()
    num_rows, num_parties = scores_df.agg(
        count("*"), approx_count_distinct("party")
    ).first()
    num_tiles = max(1, math.ceil(num_parties / parties_per_tile))
    num_bands = max(1, math.ceil(num_rows / rows_per_block))

    # Hash parties into tiles and names into bands. Each block covers one band for one pair of tiles.
    cells_df = (
        scores_df.groupBy("name", "party")
        .agg(exact_sum(col("score")).alias("total"), count("*").alias("size"))
        .select("name", "party", *_split_mean_into_parts())
        .withColumn("tile", pmod(xxhash64("party"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
                "band": pmod(xxhash64("name"), lit(num_bands)),
            }
        )
    )
    totals_df = (
        cells_df.drop("partner")
        .groupBy("low_tile", "high_tile", "band")
        .applyInArrow(_multiply_block, _PAIR_TOTALS_SCHEMA)
    )
    return totals_df.groupBy("party_a", "party_b").agg(
        F.sum("shared_names").alias("shared_names"),
        *(
            (_sum_of_parts(side) / F.sum("shared_names")).alias(f"mean_score_{side}")
            for side in "ab"
        ),
    )


def _split_mean_into_parts() -> list[Column]:
    quotient = expr("total div size")
    remainder = (col("total") % col("size")).cast("double")
    parts = (
        shiftright(quotient, _LOW_BITS),
        quotient.bitwiseAND(2**_LOW_BITS - 1),
        remainder / col("size"),
    )
    return [part.alias(name) for part, name in zip(parts, _PARTS)]


def _sum_of_parts(side: str) -> Column:
    high, low, fraction = (col(f"{part}_{side}") for part in _PARTS)
    integer_sum = exact_sum(high) * 2**_LOW_BITS + exact_sum(low)
    return integer_sum.cast("double") + F.sum(fraction)


def _multiply_block(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    low_tile, high_tile, _ = key
    cells = cells.sort_by("party")
    parties = cells["party"].combine_chunks().dictionary_encode()
    names = cells["name"].combine_chunks().dictionary_encode()
    name_indices = names.indices.to_numpy()
    party_indices = parties.indices.to_numpy()

    incidence = np.zeros((len(names.dictionary), len(parties.dictionary)))
    scores = np.zeros_like(incidence)
    incidence[name_indices, party_indices] = 1.0
    shared_counts = incidence.T @ incidence

    pair_mask = np.triu(shared_counts > 0, k=1)
    if low_tile != high_tile:
        # Exclude same-tile pairs, which are counted in that tile's diagonal block.
        tiles = np.empty(len(parties.dictionary), dtype=np.int64)
        tiles[party_indices] = cells["tile"].to_numpy()
        pair_mask &= tiles[:, None] != tiles
    a, b = np.nonzero(pair_mask)
    ids = parties.dictionary.cast(pa.string())
    pairs = {
        "party_a": ids.take(a),
        "party_b": ids.take(b),
        "shared_names": shared_counts[a, b].astype(np.int64),
    }
    for part in _PARTS:
        scores[name_indices, party_indices] = cells[part].to_numpy()
        totals = scores.T @ incidence if scores.any() else np.zeros_like(shared_counts)
        pairs |= {f"{part}_a": totals[a, b], f"{part}_b": totals[b, a]}
    return pa.table(pairs)
