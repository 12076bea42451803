"""Choosing documents that resemble a target, by importance resampling.

Features are single words and pairs of neighbours, hashed into buckets.  The buckets' counts
in the target and in all documents give each a gain, the log of the ratio of its
probabilities; a document weighs the mean gain of its features.  Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, with
probabilities that follow their weights.

New lines cut texts into lines.  The features of equal lines are found once and count as often as
the line occurs; pairs across lines are added separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches, slices
from cadastra.llm.terms import NEW_LINE, binary_array, buffers, terms
from cadastra.llm.text import stored
from cadastra.operators.ordering import assign_dense_ids

BUCKETS = 10_000

#: Rows and bytes of text whose lines are compared at a time.
ROWS_AT_ONCE, BYTES_AT_ONCE = 4096, 4 << 20


@dataclass
class Features:
    """The hashed features of some texts."""

    n_texts: int
    lines: np.ndarray  # of each line in the texts, which distinct line it is
    text_of_line: np.ndarray
    n_words: np.ndarray  # of each distinct line
    buckets: np.ndarray  # of the features within the distinct lines
    line_of_bucket: np.ndarray
    across: np.ndarray  # buckets of the pairs across lines
    text_of_across: np.ndarray

    def counts(self) -> np.ndarray:
        """How many features of all texts are in each bucket."""
        times = np.bincount(self.lines, minlength=len(self.n_words))
        return (np.bincount(self.buckets, times[self.line_of_bucket], BUCKETS) + np.bincount(self.across, minlength=BUCKETS)).astype(np.int64)

    def words(self) -> np.ndarray:
        """The words of each text."""
        return np.bincount(self.text_of_line, self.n_words[self.lines], self.n_texts).astype(np.int64)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """The sum of the gains of each text's features."""
        of_lines = np.bincount(self.line_of_bucket, gains[self.buckets], len(self.n_words))
        return (np.bincount(self.text_of_line, of_lines[self.lines], self.n_texts)
                + np.bincount(self.text_of_across, gains[self.across], self.n_texts)).astype(np.int64)


def features(texts: pa.Array) -> Features:
    """Find and hash all features of some texts; nulls have none."""
    data, ends = buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Features(len(texts), none, none, none, none, none, none, none)
    breaks = np.flatnonzero(data == NEW_LINE)
    cut = np.zeros(len(data) + 1, bool)
    cut[ends], cut[breaks], cut[breaks + 1] = True, True, True
    places = np.flatnonzero(cut)
    found = binary_array(data, places).dictionary_encode()
    lines, text_of_line = found.indices.to_numpy().astype(np.int64), np.searchsorted(ends, places[:-1], "right") - 1

    words, line = terms(*buffers(found.dictionary))
    code, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
    sums, spaced = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)), [b" " + x for x in distinct]

    def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The buckets of pairs of words: a checksum goes on from the first word's."""
        followed = map(zlib.crc32, map(spaced.__getitem__, second.tolist()), sums[first].tolist())
        return np.fromiter(followed, np.int64, len(first)) % BUCKETS

    within = np.flatnonzero(line[1:] == line[:-1])
    n_words = np.bincount(line, minlength=len(found.dictionary))
    until = np.cumsum(n_words)
    used = n_words[lines] > 0
    used_lines, used_texts = lines[used], text_of_line[used]
    next_ = np.flatnonzero(used_texts[1:] == used_texts[:-1])
    before, after = used_lines[next_], used_lines[next_ + 1]
    return Features(
        len(texts), lines, text_of_line, n_words, np.r_[sums[code] % BUCKETS, pairs(code[within], code[within + 1])], np.r_[line, line[within]],
        pairs(code[until[before] - 1], code[until[after] - n_words[after]]), used_texts[next_])


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The features of all texts in each bucket, counted on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in (part for batch in batches for part in slices(batch, "text", ROWS_AT_ONCE, BYTES_AT_ONCE)):
            total += features(part.column(0)).counts()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in map_batches(docs.select(F.col(text_col).alias("text")), count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(target: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its smoothed shares in the target and in all documents, in thousandths."""
    t, s = int(target.sum()) + BUCKETS, int(all_.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target.tolist(), all_.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw `percent` of the documents with `least_words` words or more, those that resemble the
    target more often than others.

    Returns every row's doc_id, n_features, weight and score (in thousandths), and rank, from 1 in
    the order of the draw; it is null for documents not drawn.  The noise comes from seed and id, so
    reruns agree.  A text without words weighs 0; a null id has the noise of an empty one and comes
    last of equal scores.  Repeated rows are documents of their own."""
    gain = gains(bucket_counts(target, target_col), bucket_counts(docs, text_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", ROWS_AT_ONCE, BYTES_AT_ONCE)):
            found = features(part.column(1))
            words = found.words()
            n = np.maximum(2 * words - 1, 0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words), pa.array(n), pa.array(found.sums(gain) // np.maximum(n, 1))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    weighed = map_batches(rows, weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance_scores")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = assign_dense_ids(scored.withColumns({"_short": ~eligible, "_low": -F.col("score"), "_null": F.col("doc_id").isNull()}),
                              ["_short", "_low", "_null", "doc_id"], "rank", start=1)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
