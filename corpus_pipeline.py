"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns the pieces of the packed sequences.  `run` applies them to
a whole table and stores every stage's rows, so that a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.language import UNKNOWN, identify, learn_profiles
from cadastra.llm.mixing import mixed_documents
from cadastra.llm.near_duplicates import near_duplicates
from cadastra.llm.packing import cut, pack
from cadastra.llm.quality import judge
from cadastra.llm.queries import good_documents
from cadastra.llm.text import noting_folders, remove_folders, stored, table
from cadastra.llm.tokens import tokenizer_path, with_token_ids

#: Cosine with the nearest language profile below which a text counts as no language, if it
#: has at least so many letters.  Shorter texts have few trigrams and so low cosines in any
#: language; clean ones of 100 letters have 0.3 and more.
LEAST_COSINE, LEAST_LETTERS = 0.25, 100


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but those in `rejected`, by doc_id and text_key, a hash of the text."""
    docs, rejected = docs.alias("d"), rejected.select("doc_id", "text_key").alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_key"))
    return docs.join(rejected, same, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the documents' own labels teach: those
    without a letter, null texts too, and those long enough to tell that resemble no language."""
    found = identify(docs, learn_profiles(docs))
    unlike = (F.col("score") < LEAST_COSINE) & (F.col("n_letters") >= LEAST_LETTERS)
    return without(docs, stored(found.where((F.col("lang_pred") == UNKNOWN) | unlike), "foreign_documents"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or resemble no documents found good.  Null and
    empty texts have no words and so go; without labels the word rules alone decide."""
    return judge(docs, good_documents(spark, sf_dir)).where("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of rows with
    one id the one with the smallest text_key.  Rows that repeat both id and text stay once,
    and documents without an id all stay."""
    found = stored(near_duplicates(docs, shingle=3, radius=2).where("doc_id is not null"), "near_duplicates")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    others = found.join(first, "root").where(F.struct("doc_id", "text_key") != F.col("first"))
    kept = without(docs, stored(others.select("doc_id", "text_key").distinct(), "later_duplicates"))
    repeated = stored(found.groupBy("doc_id", "text_key").count().where("count > 1"), "repeated_documents")
    once = kept.alias("d").join(repeated.alias("r"), (F.col("d.doc_id") == F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_key")), "left_semi")
    return without(kept, repeated).union(once.dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their target weights.  A null source
    is one of its own; texts without a word stay with their source's rate."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048: a row for each piece.  A null or empty
    text has its end token only; no documents have no rows."""
    pieces = cut(with_token_ids(docs, tokenizer_path(), end_id=1))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` under `sf_dir`.

    Once a stage's rows are stored, all that it read and wrote on the way is removed from the
    shared folder, so that the corpus is there twice at most, and only the result remains."""
    docs, read = table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with noting_folders() as made:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        remove_folders(spark, [*read, *made[:-1]])
        read = made[-1:]
    return docs
