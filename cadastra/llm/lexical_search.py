"""Ranked search for texts in an inverted index, best documents first.

The index holds blocks of documents.  In a block each term has a posting list, with the
documents in ascending order of length, and a sparse table over the list gives the greatest
impact in any interval of documents.  The sum of these over a query's terms bounds every
score in the interval.  The search takes the intervals with the highest bounds, scores the
document with the greatest impact in each, splits the interval there, and ends when no bound
reaches the k-th best score.  So it is exact without scoring all documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches, slices
from cadastra.llm.terms import buffers, terms
from cadastra.llm.text import stored

#: Documents in a block, and bytes of their texts; a longer text has its own block.
BLOCK_ROWS, BLOCK_BYTES = 4096, 8 << 20

#: Terms of the queries that go over the index at a time.
QUERY_TERMS = 1 << 18

#: Intervals that a step of the search splits.
INTERVALS = 64

INDEX = ("ids array<bigint>, n_terms binary, terms array<binary>, starts binary, places binary, counts binary, "
         "n_documents bigint, n_all_terms bigint")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents, stored in the cluster's shared folder: a row for each block.

    ids and n_terms (32-bit integers) are those of its documents.  The postings of the i-th of
    its terms are at starts[i] to starts[i + 1] of places (of documents) and counts.  Documents
    without a term, such as null texts, aren't in it.  Repeated rows are documents of their own."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", BLOCK_ROWS, BLOCK_BYTES)):
            found, owner = terms(*buffers(part.column(1)))
            sizes = np.bincount(owner, minlength=part.num_rows)
            order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0):]
            place = np.zeros(part.num_rows, np.int64)
            place[order] = np.arange(len(order))
            pairs, counts = np.unique(found.indices.to_numpy().astype(np.int64) * max(1, len(order)) + place[owner], return_counts=True)
            term, places = np.divmod(pairs, max(1, len(order)))
            starts = np.searchsorted(term, np.arange(len(found.dictionary) + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column(0).take(pa.array(order)).to_pylist()], pa.list_(pa.int64())), pa.array([sizes[order].astype("<i4").tobytes()]),
                pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary), *(pa.array([x.astype("<i4").tobytes()]) for x in (starts, places, counts)),
                pa.array([len(order)], pa.int64()), pa.array([len(owner)], pa.int64())], names=[x.split()[0] for x in INDEX.split(", ")])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(map_batches(rows, index, INDEX), "lexical_index")


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every query's distinct terms: item_id and term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            found, owner = terms(*buffers(part.column(1)))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), found.cast(pa.binary())], names=["item_id", "term"])

    rows = queries.select(F.col(id_col).cast("bigint").alias("item_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(rows, split, "item_id bigint, term binary").distinct()


@dataclass
class Postings:
    """The postings of some terms in one block: where each term's begin (and the last one's
    end), the places of their documents and their impacts."""

    starts: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    documents: int

    def __post_init__(self):
        self.keys = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)) * self.documents + self.places
        self.greatest = [np.arange(len(self.impacts))]  # for each power of two, the place of the greatest from each posting on
        for i in range(int(np.diff(self.starts).max(initial=1)).bit_length() - 1):
            a, b = self.greatest[-1][:-(1 << i)], self.greatest[-1][1 << i:]
            longer = np.full(len(self.impacts), len(self.impacts) - 1)
            longer[:len(a)] = np.where(self.impacts[a] >= self.impacts[b], a, b)
            self.greatest.append(longer)
        self.greatest = np.array(self.greatest)

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the greatest impacts from `low` to before `high`, and these; 0 if there are none."""
        some = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        a = self.greatest[level, np.where(some, low, 0)]
        b = self.greatest[level, np.where(some, high - (1 << level), 0)]
        at = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return at, np.where(some, self.impacts[at], 0)

    def search(self, of: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
        """The places and scores of all documents that can be among the k best for the terms
        numbered `of`, if their score is at least `least`."""
        low, high, found = self.starts[of][None], self.starts[of + 1][None], []
        at, top = self.peaks(low, high)
        best: list[int] = []
        while len(low):
            bound = top.sum(axis=1)
            open_ = bound >= least
            low, high, at, top, bound = (x[open_] for x in (low, high, at, top, bound))
            if not len(low):
                break
            chosen = np.argpartition(-bound, INTERVALS)[:INTERVALS] if len(bound) > INTERVALS else np.arange(len(bound))
            a, b = low[chosen], high[chosen]
            place = self.places[at[chosen, top[chosen].argmax(axis=1)]]
            split = np.clip(np.searchsorted(self.keys, of * self.documents + place[:, None]), a, b)
            hit = (split < b) & (self.places[np.minimum(split, len(self.places) - 1)] == place[:, None])
            scores = np.where(hit, self.impacts[np.minimum(split, len(self.impacts) - 1)], 0).sum(axis=1)
            for one in zip(place.tolist(), scores.tolist()):
                if one[1] >= least:
                    found.append(one)
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, one[1])
                    least = max(least, best[0]) if len(best) == k else least
            halves = np.concatenate([a, split + hit]), np.concatenate([split, b])
            rest = np.delete(np.arange(len(low)), chosen)
            more = self.peaks(*halves)
            low, high, at, top = (np.concatenate([x[rest], y]) for x, y in zip((low, high, at, top), (*halves, *more)))
        return [x for x in found if x[1] >= least]


def best(found: DataFrame, k: int) -> DataFrame:
    """Each item's k best rows with their rank; equal scores by ascending doc_id, null last.  Parts of an
    item's rows are thinned first, so that no task sorts all of them."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_tie")]
    found = found.withColumn("_tie", F.monotonically_increasing_id()).withColumn("_part", F.pmod("_tie", F.lit(61)))
    for keys in (["item_id", "_part"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The k highest-scoring documents of each query: item_id, rank from 1, doc_id and score.

    With N documents that hold a term and L terms in all, a term in df documents weighs
    floor(1000 ln((2N + 2) / (2df + 1))).  Its impact on a document of n terms that holds it tf
    times is weight * (10^9 tf div (1000 tf + 8m)), where m = 10 + 90nN div L; a score sums the
    impacts of the query's distinct terms.  Rows of one query id are one query.  Documents
    with score 0 aren't found, so queries without a known term get no rows.

    Queries go over the index in parts of about QUERY_TERMS terms, which also bounds what the
    driver holds."""
    wanted = stored(query_terms(queries, id_col, text_col), "query_terms")
    documents, all_terms = (x or 0 for x in index.agg(F.sum("n_documents"), F.sum("n_all_terms")).first())
    parts, out = wanted.count() // QUERY_TERMS + 1, None
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        found = search_part(index, rows, documents, all_terms, k)
        out = found if out is None else out.union(found)
    return best(out, k)


def search_part(index: DataFrame, wanted: pd.DataFrame, documents: int, all_terms: int, k: int) -> DataFrame:
    """The best documents of each partition of the index for some queries.  wanted: item_id and term."""
    codes, names = pd.factorize(wanted["term"].map(bytes))
    names = pa.array(list(names), pa.binary())
    items = [(None if pd.isna(item) else int(item), np.sort(codes[rows])) for item, rows in wanted.groupby("item_id", dropna=False).indices.items()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(len(names), np.int64)
        for block in blocks(batches):
            number, sizes, _ = known(block)
            frequency[number] += sizes
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(names))), pa.array(frequency)], names=["term", "documents"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield {name: batch.column(name)[i] for name in batch.schema.names}

    def known(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the queries' terms are in a block, how many postings they have and where these begin."""
        at = pc.index_in(names, value_set=block["terms"].values)
        number = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
        at, starts = at.drop_null().to_numpy(), np.frombuffer(block["starts"].as_buffer(), "<i4").astype(np.int64)
        return number, starts[at + 1] - starts[at], starts[at]

    frequency = np.zeros(len(names), np.int64)
    for row in map_batches(index.select("terms", "starts"), count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents")).collect():
        frequency[row[0]] = row[1]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [[] for _ in items]  # (score, -doc_id) of the best so far, null ids lowest
        for block in blocks(batches):
            number, sizes, starts = known(block)
            if not len(number):
                continue
            rows = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            n_terms, places, tf = (np.frombuffer(block[x].as_buffer(), "<i4").astype(np.int64) for x in ("n_terms", "places", "counts"))
            places, tf = places[rows], tf[rows]
            m = 10 + 90 * n_terms * documents // all_terms
            impacts = np.repeat(weight[number], sizes) * (10**9 * tf // (1000 * tf + 8 * m[places]))
            postings, ids = Postings(np.r_[0, np.cumsum(sizes)], places, impacts, len(n_terms)), block["ids"].values
            for heap, (_, of) in zip(heaps, items):
                here = np.searchsorted(number, of)
                here = here[(here < len(number)) & (number[np.minimum(here, len(number) - 1)] == of)]
                if not len(here):
                    continue
                for place, score in postings.search(here, heap[0][0] if len(heap) == k else 1, k):
                    doc_id = ids[place].as_py()
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -math.inf if doc_id is None else -doc_id))
        found = [(item, None if i == -math.inf else -i, score) for heap, (item, _) in zip(heaps, items) for score, i in heap]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], names=["item_id", "doc_id", "score"])

    return map_batches(index.select("ids", "n_terms", "terms", "starts", "places", "counts"), find, "item_id bigint, doc_id bigint, score bigint")
