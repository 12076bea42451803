"""Packing tokenised documents into training sequences of one length.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths, which has a fixed size, goes to the driver, where column generation finds
how to combine lengths (see `cutting_stock`).  Every piece gets its rank among the
pieces of its length class, and that rank picks its place in the patterns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.cutting_stock import Pattern, patterns
from cadastra.llm.text import stored
from cadastra.operators.ordering import assign_dense_ids

#: Lengths are planned in classes of this many tokens; a piece wastes fewer.
LENGTH_STEP = 4


def cut(tokens: DataFrame, capacity: int = 2048) -> DataFrame:
    """Cut documents (doc_id, ids) into pieces of `capacity` tokens and a shorter rest.

    Returns doc_id, start, length, doc_tokens and ids, the piece's own ids as
    little-endian unsigned 32-bit integers."""

    size = F.floor(F.length("ids") / 4)
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1, F.lit(capacity).cast("bigint")))
    pieces = tokens.where(size > 0).select("doc_id", starts.alias("start"), size.alias("doc_tokens"), "ids")
    return pieces.select(
        "doc_id", "start", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("bigint").alias("length"),
        "doc_tokens", F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * capacity)).alias("ids"))


def _places(plan: list[tuple[Pattern, int]], first: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of places of one length class in one pattern: the rank at which it
    starts (over all classes, `first` being each class's first), the pattern's first
    sequence, and how many pieces of the class each of its sequences takes."""
    runs, sequence, taken = [], 0, dict(first)
    for pattern, times in plan:
        for length, n in pattern.items():
            runs.append((taken[length], sequence, n))
            taken[length] += n * times
        sequence += times
    runs.sort()
    return tuple(np.array(c, dtype=np.int64) for c in zip(*runs))


def pack(pieces: DataFrame, capacity: int = 2048, step: int = LENGTH_STEP) -> DataFrame:
    """Give every piece its sequence: all columns of `pieces`, sequence_id and offset.

    pieces: doc_id, start and length (1 to capacity), and any others, which travel
    along; columns already named sequence_id or offset are replaced.  Sequences are
    numbered from 0, hold at most `capacity` tokens, and have no gaps before their
    padding.  Repeated rows are pieces of their own.  No rows give no rows."""
    pieces = pieces.drop("sequence_id", "offset")
    # Ranking reads the rows twice, to find the ranges and to sort; stored, they are made once.
    pieces = stored(pieces, "pieces")
    ranked = assign_dense_ids(pieces.withColumn("_class", F.ceil(F.col("length") / step)),
                              ["_class", "doc_id", "start"], "_rank")
    counts = {r[0]: r[1] for r in ranked.groupBy("_class").count().collect()}  # capacity / step rows at most
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    lengths = sorted(counts)
    first = dict(zip(lengths, np.cumsum([0, *(counts[k] for k in lengths)]).tolist()))
    starts, sequences, each = _places(patterns(counts, capacity // step), first)

    @F.pandas_udf("bigint")
    def sequence_of(rank: pd.Series) -> pd.Series:
        run = np.searchsorted(starts, rank.to_numpy(), side="right") - 1
        return pd.Series(sequences[run] + (rank.to_numpy() - starts[run]) // each[run])

    before = Window.partitionBy("sequence_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("sequence_id", sequence_of("_rank"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("_class", "_rank"))
