"""Near-duplicates by SimHash fingerprints, compared bit plane by bit plane.

A document's 64-bit fingerprint has each bit that over half of its shingles' hashes
have.  Fingerprints that differ in at most `radius` bits agree in all but `radius` of
any `radius + 3` groups of bits, so they meet under a key made of some three groups.
Those that share a key are compared in vertical layout: bit k of 64 fingerprints lies
in one machine word, and a few carry-save operations add it to 64 distances at once.
Blocks of fingerprints that are all beyond the radius are left early.  Linked
fingerprints then form components by repeated hooking to the smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches
from cadastra.llm.text import stored

#: Fingerprints of one key that one task compares; larger groups are dealt to several
#: tasks, every pair of their parts to one.
GROUP_SIZE = 1 << 14

#: Fingerprints that are looked up together.
QUERIES = 256


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, shingles of `shingle` words joined by
    spaces, repeats included.  Fewer words are one shingle; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    digest, count = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((digest(s, seed) for s in joined), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_key (a hash of the text) and fingerprint (a signed 64-bit integer) of
    every row.  A null text has fingerprint 0, as has one without words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, compute, "doc_id bigint, text_key bigint, fingerprint bigint")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Vertical layout: row k holds bit k of all fingerprints, 64 to a machine word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within(planes: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a value and a place whose fingerprint differs from it in at most `radius`
    bits.  A block is one machine word of 64 fingerprints; it is abandoned for a value once
    all 64 are beyond the radius."""
    levels, full = (radius + 1).bit_length(), np.uint64(0xFFFFFFFFFFFFFFFF)
    query = np.repeat(np.arange(len(values)), planes.shape[1])
    word = np.tile(np.arange(planes.shape[1]), len(values))
    counters, beyond = [np.zeros(len(word), np.uint64) for _ in range(levels)], np.zeros(len(word), np.uint64)
    for k in range(64):
        flip = np.where(values >> np.uint64(k) & np.uint64(1), full, np.uint64(0))
        carry = planes[k][word] ^ flip[query]
        for level in range(levels):  # carry-save: add one bit to 64 distances at once
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        over = full
        for level in range(levels):
            over = over & (counters[level] if radius + 1 >> level & 1 else ~counters[level])
        beyond |= over | carry
        if k % 8 == 7 and not (live := beyond != full).all():
            query, word, beyond, counters = query[live], word[live], beyond[live], [c[live] for c in counters]
            if not len(word):
                break
    bits = np.unpackbits((~beyond).view(np.uint8), bitorder="little")
    at = np.flatnonzero(bits)
    return query[at // 64], word[at // 64] * 64 + at % 64


def groups_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of some distinct fingerprints the first one that it is connected to by steps
    of at most `radius` bits."""
    planes, root = bit_planes(prints), np.arange(len(prints))
    for at in range(0, len(prints), QUERIES):
        i, j = within(planes, prints[at:at + QUERIES], radius)
        i, j = i[j < len(prints)] + at, j[j < len(prints)]
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while (root[root] != root).any():
                root = root[root]
    return root


def linked_pairs(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints just as all pairs that differ in at most
    `radius` bits do; under each key a fingerprint has one link at most.  distinct: one column, fingerprint, without repeats."""
    groups = radius + 3
    edges = [64 * i // groups for i in range(groups + 1)]
    masks = [sum((1 << edges[g + 1]) - (1 << edges[g]) for g in chosen) for chosen in combinations(range(groups), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / GROUP_SIZE).cast("int"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meeting = (keyed.join(sizes, ["mask", "key"]).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("mask", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint"))
    order = ["mask", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 5), np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not len(rows):
                return
            starts = np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
            out = []
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                if b - a > 1:
                    prints = np.ascontiguousarray(rows[a:b, 4])
                    root = groups_within(prints.view(np.uint64), radius)
                    linked = root != np.arange(len(root))
                    out.append(np.column_stack([prints[linked], prints[root[linked]]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns]).astype(np.int64).reshape(-1, 5)])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            yield from links(rows[:cut])
            rest = rows[cut:]
        yield from links(rest)

    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(meeting.repartition(parts, *order).sortWithinPartitions(*order), compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked value: node, and root, the smallest value that it
    reaches.  Values hook to the smallest value around them until nothing changes; the
    rounds grow with the logarithm of the longest chain."""

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(), "links")
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = both.join(smallest, "node").where("near > node").select(F.col("near").alias("high"), F.col("root").alias("low")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").select(F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("root").alias("low")),
                                                                  F.struct("high", F.col("root").alias("low")))).alias("e")).select("e.*")
        edges = stored(small.where("high <> low").distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per input row: doc_id, text_key, fingerprint (signed), component_id, the
    smallest id in its group, itself included, and root, a fingerprint that only this group
    has, which tells groups apart where different texts share an id.  Null ids take part and get the group's
    smallest other id, if there is one.  Equal texts always share a group; so do all texts
    without a word, whose fingerprint is 0."""
    prints = stored(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(linked_pairs(distinct.select("fingerprint"), radius))
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = stored(member, "fingerprint_roots")
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = first.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")
