"""Scoring documents by the difference of two language models' cross-entropies.

A target model learns from chosen documents, a background model from all others.  Both are
bigram models with the same vocabulary, order and smoothing, so that losses compare word
by word.  A document that the target model predicts better than the background model has
a negative score and resembles the chosen ones.

Every word and every pair of neighbours has its own 64-bit key and is counted exactly.
Documents are handled in chunks.  A chunk sends each of its distinct keys once, with its
counts, to the part of the key range where all chunks' counts are added up, and gets the
sums back.  Most pairs occur in one chunk only, which then knows their sums itself; for these
it gets one bit.  So frequent words burden no single task, and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches
from cadastra.llm.text import stored, words

#: Words in a chunk, but for a longer document, which has its own; bounds a task's memory.
CHUNK = 1 << 19

#: The key range has at least LEAST_PARTS parts, and one for every PART words of the corpus.
LEAST_PARTS, PART = 64, 1 << 19

#: Weight of the pair's frequency; the rest is the word's own.
PAIR_WEIGHT = 0.6


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind)[:, 0]


def chunks(docs: DataFrame) -> DataFrame:
    """Rows of documents with the hashes of their words, lower-cased.  docs: doc_id and text.

    Returns chunk (a number), ids and sizes (words) of its documents, hashes (of its distinct
    words), codes (each word's place among these) and n_words."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            lists, at = batch.column(1), 0
            ends = lists.offsets.to_numpy()
            while at < batch.num_rows:
                until = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK, "right")) - 1)
                codes, hashes = pd.factorize(lists.slice(at, until - at).flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([batch.column(0).slice(at, until - at).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(ends[at:until + 1]).astype("<i4").tobytes()]), pa.array([hashes.tobytes()]), pa.array([packed(codes.astype("<i4"))]),
                    pa.array([len(codes)])], names=["chunk", "ids", "sizes", "hashes", "codes", "n_words"])
                number, at = number + 1, until

    hashed = docs.select("doc_id", F.transform(words(F.lower("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    return map_batches(hashed, gather, "chunk bigint, ids array<bigint>, sizes binary, hashes binary, codes binary, n_words bigint")


def ngrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk: the number of words and whether it is chosen for each document, the distinct
    keys in ascending order, and the places among them of each word and of each pair of
    neighbours in one document.  Keys of words are even, those of pairs odd."""
    sizes = np.frombuffer(row["sizes"], "<i4")
    chosen = np.zeros(len(sizes), bool)
    chosen[row["chosen"] or []] = True
    hashes = np.frombuffer(row["hashes"], "<u8")[unpacked(row["codes"], "<i4")]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[owner[1:] == owner[:-1]]
    codes, keys = pd.factorize(np.r_[hashes >> np.uint64(1) << np.uint64(1), pairs | np.uint64(1)])
    order, rank = np.argsort(keys), np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    keys, places = keys[order], rank[codes]
    return sizes, chosen, keys, places[:len(hashes)], places[len(hashes):]


def counts_of(sizes: np.ndarray, chosen: np.ndarray, at_words: np.ndarray, at_pairs: np.ndarray, n_keys: int) -> list[np.ndarray]:
    """How often a chunk's keys occur in its target and in its background documents."""
    target, places = np.r_[np.repeat(chosen, sizes), np.repeat(chosen, np.maximum(sizes - 1, 0))], np.r_[at_words, at_pairs]
    return [np.bincount(places[which], minlength=n_keys) for which in (target, ~target)]


def part_ends(keys: np.ndarray, parts: int) -> list[int]:
    """Where each part of the key range begins among sorted keys, and the last one's end."""
    return [0, *np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)).tolist(), len(keys)]


def key_counts(marked: DataFrame, parts: int) -> DataFrame:
    """How often each chunk's keys occur in all target and all background documents.

    Returns part, chunk, shared (a bit for each of the chunk's keys in the part: whether other
    chunks have it), target and background (counts of the shared keys in the chunk's order),
    and, once for each part, its numbers of distinct words, target and background words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            sizes, chosen, keys, at_words, at_pairs = ngrams(row)
            counts = [x.astype("<u4") for x in counts_of(sizes, chosen, at_words, at_pairs, len(keys))]
            ends = part_ends(keys, parts)
            used = [(i, a, b) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in used], pa.int32()), pa.array([row["chunk"]] * len(used), pa.int64()),
                *(pa.array([packed(x[a:b]) for _, a, b in used], pa.binary()) for x in (keys, *counts))], names=["part", "chunk", "keys", "target", "background"])

    def add(rows: pa.Table) -> pa.Table:
        keys = [unpacked(x, "<u8") for x in rows["keys"].to_pylist()]
        places, distinct = pd.factorize(np.concatenate(keys))
        is_word, ends, sums = distinct % np.uint64(2) == 0, np.cumsum([0, *map(len, keys)]).tolist(), []
        shared = np.bincount(places) > 1
        places = [places[a:b] for a, b in zip(ends[:-1], ends[1:])]
        among = [shared[x] for x in places]
        for name in ("target", "background"):
            total = np.zeros(len(distinct), np.int64)
            for at, counts in zip(places, rows[name]):
                total[at] += unpacked(counts.as_py(), "<u4")  # a chunk has each key once
            sums.append(total)
        once = lambda x: pa.array([int(x), *[0] * (len(keys) - 1)], pa.int64())
        back = [pa.array([packed(x[at[which]]) for at, which in zip(places, among)], pa.binary()) for x in sums]
        return pa.table([rows["part"], rows["chunk"], pa.array([np.packbits(x).tobytes() for x in among], pa.binary()), *back, once(is_word.sum()), *(once(x[is_word].sum()) for x in sums)],
                        names=["part", "chunk", "shared", "target", "background", "n_distinct", "n_target", "n_background"])

    return map_batches(marked, count, "part int, chunk bigint, keys binary, target binary, background binary").groupBy("part").applyInArrow(
        add, "part int, chunk bigint, shared binary, target binary, background binary, n_distinct bigint, n_target bigint, n_background bigint")


def own_counts(owner: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place, how often its document has it."""
    which, _ = pd.factorize(owner * (places.max(initial=0) + 1) + places)
    return np.bincount(which)[which]


def losses(follows: np.ndarray, word_counts: np.ndarray, pair_counts: np.ndarray, total: int) -> np.ndarray:
    """One model's loss in nats at each word.  follows: whether a word has one before it in its
    document; a first word is predicted by its frequency alone.  pair_counts: for those that
    follow.  total: the model's words and the vocabulary's, as each word counts once more."""
    found = (word_counts + 1) / total
    before = word_counts[np.flatnonzero(follows) - 1]
    together = np.clip(pair_counts, 0, before) / np.maximum(before, 1)
    found[follows] = np.where(before <= 0, found[follows], PAIR_WEIGHT * together + (1 - PAIR_WEIGHT) * found[follows])
    return -np.log(found)


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, n_words, target_loss and background_loss (nats per word) and score,
    their difference; the lower, the nearer to the target.

    target: the ids (doc_id) of chosen documents; the target model learns from all of them,
    the background model from all other documents.  A document's own words are taken off the
    counts of the model that learned from it, or it would seem familiar just because it was
    there.  Losses and score are null for null texts and texts without a word."""
    found = stored(chunks(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))), "word_chunks")
    places = found.select("chunk", F.posexplode("ids").alias("place", "doc_id")).join(target.select("doc_id"), "doc_id", "left_semi")
    chosen = stored(places.groupBy("chunk").agg(F.sort_array(F.collect_list("place")).alias("chosen")), "chosen_places")
    marked = found.join(chosen, "chunk", "left")
    parts = max(LEAST_PARTS, (found.agg(F.sum("n_words")).first()[0] or 0) // PART)
    counts = stored(key_counts(marked, parts), "key_counts")
    distinct, *totals = (x or 0 for x in counts.agg(F.sum("n_distinct"), F.sum("n_target"), F.sum("n_background")).first())

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        sizes, chosen, keys, at_words, at_pairs = ngrams(row)
        of_all, ends = counts_of(sizes, chosen, at_words, at_pairs, len(keys)), part_ends(keys, parts)
        for part, shared, *sums in zip(*(counts[c] for c in ("part", "shared", "target", "background"))):
            part = part.as_py()
            at = ends[part] + np.flatnonzero(np.unpackbits(np.frombuffer(shared.as_py(), np.uint8), count=ends[part + 1] - ends[part]))
            for of_keys, x in zip(of_all, sums):
                of_keys[at] = unpacked(x.as_py(), "<i8")
        owner, means = np.repeat(np.arange(len(sizes)), sizes), []
        follows = np.r_[False, owner[1:] == owner[:-1]][:len(owner)]
        own_words, own_pairs = own_counts(owner, at_words), own_counts(owner[follows], at_pairs)
        for of_keys, learned, total in zip(of_all, (chosen[owner], ~chosen[owner]), totals):
            loss = losses(follows, of_keys[at_words] - own_words * learned, of_keys[at_pairs] - own_pairs * learned[follows], total + distinct)
            means.append(np.bincount(owner, loss, len(sizes)) / np.maximum(sizes, 1))
        none = sizes == 0
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array(sizes.astype(np.int64)), *(pa.array(x, mask=none) for x in (*means, means[0] - means[1]))],
                        names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    return marked.groupBy("chunk").cogroup(counts.select("part", "chunk", "shared", "target", "background").groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, n_words bigint, target_loss double, background_loss double, score double")
