"""Nearest neighbours by a block matrix join of small integers.

Queries and candidates are rounded to 8 bits and dealt into blocks, and each pair of blocks is
one tile.  A tile's products give every cosine up to a proven error.  Only pairs whose upper
bound reaches the k-th best lower bound meet their original vectors, so the result is exact.
Heaps merge the tiles' best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches, ship_library
from cadastra.llm.text import stored

#: Vectors in a block, and queries of it that are multiplied at a time.
BLOCK, QUERIES_AT_ONCE = 4096, 256

#: Components whose 8-bit products a 32-bit float sums up exactly.
EXACT = (1 << 24) // 127**2

ROUNDED = "id bigint, key bigint, size int, small binary, scale double, error double"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of length 1 as 8-bit integers, their scales, and the lengths of the errors."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1)


def tile(queries: tuple[np.ndarray, ...], vectors: tuple[np.ndarray, ...], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that can be among the k nearest of a block: the places of query and vector, and the
    lower and upper bound of their cosine.  Both sides: ids, 8-bit vectors, scales and errors.
    Equal ids don't match."""
    ids, small, scale, error = vectors
    small = small.astype(np.float32)
    for at in range(0, len(queries[0]), QUERIES_AT_ONCE):
        query_ids, query_small, query_scale, query_error = (x[at:at + QUERIES_AT_ONCE] for x in queries)
        cosines = sum((query_small[:, i:i + EXACT].astype(np.float32) @ small[:, i:i + EXACT].T).astype(np.float64) for i in range(0, small.shape[1], EXACT))
        cosines *= query_scale[:, None] * scale
        slack = query_error[:, None] + (1 + query_error[:, None]) * error + 1e-12
        cosines[query_ids[:, None] == ids] = -np.inf
        floor = np.partition(cosines - slack, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        query, vector = np.nonzero((cosines + slack >= floor) & (cosines > -np.inf))
        yield query + at, vector, cosines[query, vector] - slack[query, vector], cosines[query, vector] + slack[query, vector]


def with_small_vectors(df: DataFrame) -> DataFrame:
    """Vectors (id, key, v) as 8-bit integers with their scale and the length of the error."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                matrix = part.column("v").flatten().to_numpy().reshape(part.num_rows, size)
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # so that no square overflows
                small, scale, error = rounded(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), pa.array(np.full(part.num_rows, size, np.int32)),
                                                  pa.array([x.tobytes() for x in small], pa.binary()), pa.array(scale), pa.array(error)],
                                                 names=[x.split()[0] for x in ROUNDED.split(", ")])

    return map_batches(df, shrink, ROUNDED)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            block: int = BLOCK) -> DataFrame:
    """The k nearest vectors of each query by cosine: query_id, rank from 1, vec_id, score.

    Rows of a query's own id are no candidates, and equal cosines go by the smaller id.  Rows that
    repeat both id and vector count once, as queries and as candidates; one id's different vectors
    are separate candidates.  Vectors that are null, zero or hold null or non-finite components,
    and rows without an id, take no part, and only vectors of one length are compared.  Each 8-bit
    vector is sent once for every block of queries and each query once for every block of vectors."""
    ship_library(vectors.sparkSession)
    pick = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & usable(F.col("v"))).withColumn("key", F.xxhash64("v"))
    sides = pick(queries), pick(vectors)
    sizes = [max(1, -(-side.count() // block)) for side in sides]
    own = lambda n: F.pmod(F.xxhash64("id", "key"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    small = [with_small_vectors(side.select("id", "key", "v")) for side in sides]
    dealt = small[0].select(F.lit(True).alias("query"), "*", own(sizes[0]).alias("row"), every(sizes[1]).alias("column")).unionByName(
        small[1].select(F.lit(False).alias("query"), "*", own(sizes[1]).alias("column"), every(sizes[0]).alias("row")))

    def compare(rows: pa.Table) -> pa.Table:
        is_query, pairs = rows["query"].to_numpy(), []
        columns = {c: rows[c].to_numpy() for c in ("id", "key", "scale", "error")}
        matrix = np.frombuffer(b"".join(rows["small"].to_pylist()), np.int8).reshape(len(is_query), -1)
        sides = []
        for side in (np.flatnonzero(is_query), np.flatnonzero(~is_query)):
            side = side[np.unique(np.column_stack([columns["id"][side], columns["key"][side]]), axis=0, return_index=True)[1]] if len(side) else side
            sides.append((side, (columns["id"][side], matrix[side], columns["scale"][side], columns["error"][side])))
        (query_rows, of_queries), (vector_rows, of_vectors) = sides
        if len(query_rows) and len(vector_rows):
            for query, vector, low, high in tile(of_queries, of_vectors, k):
                query, vector = query_rows[query], vector_rows[vector]
                pairs.append([columns["id"][query], columns["key"][query], columns["id"][vector], columns["key"][vector], low, high])
        return pa.table([pa.array(np.concatenate(x), t) for x, t in zip(zip(*pairs), types)] if pairs else [pa.array([], t) for t in types], names)

    names = ["query_id", "query_key", "vec_id", "vec_key", "low", "high"]
    types = [pa.int64()] * 4 + [pa.float64()] * 2
    found = dealt.groupBy("row", "column", "size").applyInArrow(compare, "query_id bigint, query_key bigint, vec_id bigint, vec_key bigint, low double, high double")

    def keep_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs, sorted by query and falling upper bound, that reach the query's k-th best lower bound so far."""
        query, lows = None, []
        for batch in batches:
            kept = []
            for i, (one, key, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("query_id", "query_key", "low", "high")))):
                if (one, key) != query:
                    query, lows = (one, key), []
                if len(lows) < k or high >= lows[0]:
                    kept.append(i)
                    (heapq.heappush if len(lows) < k else heapq.heappushpop)(lows, low)
            yield batch.take(pa.array(kept, pa.int64())).select(names[:4])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_query = found.repartition(parts, "query_id").sortWithinPartitions("query_id", "query_key", F.desc("high"))
    possible = stored(map_batches(by_query, keep_possible, "query_id bigint, query_key bigint, vec_id bigint, vec_key bigint"), "possible_neighbours")
    original = [side.join(possible.select(F.col(f"{name}_id").alias("id"), F.col(f"{name}_key").alias("key")).distinct(), ["id", "key"], "left_semi")
                .dropDuplicates(["id", "key"]).toDF(f"{name}_id", f"{name}_key", name) for name, side in zip(("query", "vec"), sides)]
    pairs = possible.join(original[1], ["vec_id", "vec_key"]).join(original[0], ["query_id", "query_key"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                score = float((a * b).sum() / (np.linalg.norm(a) * np.linalg.norm(b)))
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
        rows = [(q, rank, -other, score) for q, heap in heaps.items() for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                             names=["query_id", "rank", "vec_id", "score"])

    scored = pairs.select("query_id", "vec_id", "query", "vec").repartition(parts, "query_id")
    return map_batches(scored, merge, "query_id bigint, rank int, vec_id bigint, score double")
