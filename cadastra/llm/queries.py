"""The operators applied to whole tables, `<root>/<name>.parquet`.

Each function returns a compact result: ids, counts and checksums in place of texts,
token ids and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.archives import read_archives, write_archives
from cadastra.llm.cross_entropy import score_documents
from cadastra.llm.importance import resample
from cadastra.llm.language import identify, learn_profiles
from cadastra.llm.lexical_search import build_index, search
from cadastra.llm.main_text import extract_main_text
from cadastra.llm.mixing import mix
from cadastra.llm.near_duplicates import near_duplicates
from cadastra.llm.neighbours import nearest
from cadastra.llm.packing import cut, pack
from cadastra.llm.quality import judge
from cadastra.llm.text import table
from cadastra.llm.token_files import read_token_files, write_token_files
from cadastra.llm.tokens import tokenizer_path, with_token_ids
from cadastra.llm.url_trust import judge_pages

#: Verdict, host and path of the url rules; a rule holds for subdomains, too.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with end id 1: a row per piece."""
    pieces = cut(with_token_ids(table(spark, root, "documents"), tokenizer_path(), end_id=1))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def write_documents_as_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token files, with end id 0, and read these back."""
    files = write_token_files(table(spark, root, "documents"), tokenizer_path(), end_id=0)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources by the weights 5, 2, 1 to 1.5 times their words, none beyond twice its own."""
    mixed = mix(table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that reviewers found good."""
    return table(spark, root, "labels").where("quality = 1").select("doc_id")


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by the word rules and by likeness to those found good."""
    judged = judge(table(spark, root, "documents").select("doc_id", "text"), good_documents(spark, root))
    return judged.select("doc.doc_id", *judged.drop("doc").columns)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages by the url rules, and the others by their hosts' links."""
    return judge_pages(table(spark, root, "pages"), URL_RULES)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents from profiles of those not held out."""
    docs = table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints of 3-word shingles differ in 2 bits or less."""
    found = near_duplicates(table(spark, root, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal ones once, and read the archives back."""
    return read_archives(write_archives(table(spark, root, "pages"))).drop("payload", "url")


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors for every 50th of all vectors."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def score_by_language_models(spark: SparkSession, root: str) -> DataFrame:
    """How much better all documents fit those found good than the rest."""
    return score_documents(table(spark, root, "documents"), good_documents(spark, root))


def find_benchmark_texts(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return search(build_index(table(spark, root, "documents")), table(spark, root, "benchmark"), k=10)


def extract_page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, root, "pages"))


def draw_documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of all documents, those that resemble the benchmark more often."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=25)
