"""Mixing sources to target weights by repeating and thinning documents.

Word counts of the sources give each source's target; target over size is its
repetition rate.  A document is emitted floor(rate) times, and once more if a uniform
number made from its id, its text and a seed is below the rate's fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.text import stored, word_count
from cadastra.operators.ordering import assign_dense_ids


def with_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target` to a table of (source, source_size).

    Sources in order of code points, null last, take the weights in turn.  All targets
    sum to `share` of all sizes.  None exceeds `most` times its source's size: the
    excess goes to the others by weight, again and again until none is above."""
    turn = assign_dense_ids(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_turn")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_turn") % len(weights) + 1).cast("int"))
    weighed = stored(turn.select("source", "source_size", weight.cast("double").alias("_weight")), "source_weights")
    limit = F.col("source_size") * most
    each, full = 0.0, -1  # words for a unit of weight; sources at their limit
    while True:
        above = limit < F.col("_weight") * each
        found = weighed.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("full"),
                            F.sum(F.when(above, limit)).alias("given"), F.sum(F.when(~above, F.col("_weight"))).alias("open")).first()
        if found["full"] == full or not found["open"]:
            break
        full, each = found["full"], (found["all"] * share - (found["given"] or 0.0)) / found["open"]
    return weighed.select("source", "source_size", F.least(limit, F.col("_weight") * each).alias("target"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """How often to emit a document: the rate's floor, or one more with the probability
    of its fraction.  Equal keys and seeds give equal results."""
    uniform = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("bigint")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every document's part in the mix.

    Returns doc (a struct of all of the document's columns), size (its words), source_size,
    target and copies.  A null text has size 0; a null source is a source of its own; a
    source without words has target 0.  Rows with one id and text are emitted equally often."""
    sized = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_targets(stored(sources, "source_sizes"), weights, share, most)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (sized.alias("d").join(stored(targets, "source_targets").alias("t"), F.expr("d.source <=> t.source"))
            .select("doc", "size", "source_size", "target", copies(rate, F.struct(f"doc.{id_col}", f"doc.{text_col}"), seed).alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the documents with all their columns, each as often as `mix` says."""
    taken = mix(docs, **settings).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*")
