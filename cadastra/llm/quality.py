"""Quality rules for documents: fixed rules on repetition, then a likelihood ratio.

The likelihood ratio compares two multinomials over hashed word n-grams: one of
trusted documents, one of the whole corpus.  A document's score is the mean log ratio
of its n-grams, so its length doesn't count, and it is kept from a fixed score on.
Everything is built from Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.text import WORD, sample_of_ids, stored, words

#: Number of n-gram classes; the model's size depends on nothing else.
CLASSES = 1 << 16

#: Added to every class's count, so that a class must be seen often to count much.
SMOOTHING = 4.0

#: Mean log ratio from which a document is kept.
LEAST_SCORE = -0.15


def bound(value: Column, use) -> Column:
    """`use` of a value that is computed once, however often `use` names it, also after the
    optimizer has moved the expression into a filter."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(found: Column) -> Column:
    """Words in 3-word windows that occur twice or more in the text, each word once.

    Texts whose windows all differ end there.  In others, windows sorted by hash stand
    beside their repeats; the repeated windows' places, sorted, tell how many words they
    cover."""
    hashes = bound(found, lambda f: F.transform(F.slice(f, 1, F.greatest(F.size(f) - 2, F.lit(0))),
                                                lambda w, i: F.xxhash64(w, F.get(f, i + 1), F.get(f, i + 2))))

    def places(w: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(w, i + step).h == x.h, F.lit(False))
        again = F.transform(w, lambda x, i: F.when(same(x, i, 1) | same(x, i - 1, 0), x.i))
        return F.sort_array(F.array_compact(again))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0).cast("bigint"), lambda a, x: a + x)

    def count(h: Column) -> Column:
        windows = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(h)) < F.size(h)
        return F.when(repeats, bound(windows, lambda w: bound(places(w), covered))).otherwise(F.lit(0).cast("bigint"))

    return bound(hashes, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def word_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts and the fixed rules for every document.

    Returns doc (a struct of all of the document's columns), found (its words), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed, which is true for
    documents of under 50 words and those of which over half are repeated windows.
    A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")).select("doc", "text", words(text).alias("found"))
    counted = rows.select(
        "doc", "found", F.size("found").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("found", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("found")).cast("bigint").alias("n_repeat_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def ngram_classes(found: Column) -> Column:
    """The class of every word and of every pair of neighbouring words."""
    of = lambda *words: F.pmod(F.xxhash64(*words), F.lit(CLASSES))
    return bound(found, lambda f: F.concat(F.transform(f, lambda w: of(w)), F.transform(
        F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))), lambda w, i: of(F.get(f, i), w))))


def log_ratios(rows: DataFrame) -> DataFrame:
    """One row with one array: each class's log of its count in trusted documents over the
    count to expect there from its share in all documents.  rows: found (words) and trusted.
    Smoothing keeps rare classes near 0, and all are 0 if there are no documents."""
    grams = rows.select("trusted", F.explode(ngram_classes(F.col("found"))).alias("class"))
    counts = grams.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.count_if("trusted").alias("t"))
    every = rows.sparkSession.range(CLASSES).withColumnRenamed("id", "class").join(counts, "class", "left").fillna(0)
    packed = every.agg(F.array_sort(F.collect_list(F.struct("class", "n", "t"))).alias("c"),
                       F.coalesce(F.try_divide(F.sum("t"), F.sum("n")), F.lit(0.0)).alias("share"))
    return packed.select(F.transform("c", lambda x: F.log((x.t + SMOOTHING) / (x.n * F.col("share") + SMOOTHING))).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, most_trusted: int = 20_000,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document: the columns of `word_rules` but the words, score and kept.

    trusted: the ids (doc_id) of documents known to be good; the trusted multinomial learns
    from up to `most_trusted` of them, the other from all documents.  kept is false for documents
    that fail the fixed rules and for those whose score is below `least_score`.  Rows that
    repeat a document get equal results."""
    known = sample_of_ids(trusted, most_trusted).withColumnRenamed("doc_id", "_known")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    marked = rows.join(known, F.col("_id") == F.col("_known"), "left").select(
        words(F.col("text")).alias("found"), F.col("_known").isNotNull().alias("trusted"))
    ratios = stored(log_ratios(marked), "ngram_ratios").scalar()
    ruled = word_rules(docs, text_col).withColumn("_ratios", ratios)
    sums = F.aggregate(ngram_classes(F.col("found")), F.lit(0.0), lambda a, c: a + F.element_at("_ratios", c.cast("int") + 1))
    scored = ruled.withColumn("score", F.coalesce(F.try_divide(sums, F.greatest(2 * F.col("n_words") - 1, F.lit(1))), F.lit(0.0)))
    return scored.drop("found", "_ratios").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
