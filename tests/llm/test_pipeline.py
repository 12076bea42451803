"""The corpus pipeline from a folder of tables to packed pieces, stage by stage, on invented documents."""

from __future__ import annotations

import glob
import random
import tempfile

import pytest

import corpus_pipeline
from cadastra.session import shared_dir

LETTERS = {"en": "the and ing er on re is".split(), "fr": "que ère eau ouï ment les çon".split()}


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(1, 3))) for _ in range(n)) + "."


def made_up() -> list[tuple]:
    rng = random.Random(11)
    rows = [(i, text(rng, ("en", "fr")[i % 2], 150), ("en", "fr")[i % 2], "web" if i % 3 else "books") for i in range(90)]
    copies = [(100 + i, rows[5][1], "fr", "web") for i in range(4)]
    bad = [(200, None, "en", "web"), (201, "", "en", None), (202, "12 ... !!", None, "web"), (203, "too short", "en", "web"), (204, "again and again " * 80, "en", "web")]
    return rows + copies + bad + rows[:2]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    columns = "doc_id bigint, text string, lang string, source string, _id string, _key string, sequence_id int"
    spark.createDataFrame([(*r, "x", "y", 1) for r in made_up()], columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in (*range(60), *range(100, 104))], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents(spark, root):
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    clean = set(range(90))
    assert clean <= set(kept["language identification"]) and not {200, 201, 202} & set(kept["language identification"])
    assert clean <= set(kept["quality rules"]) <= clean | set(range(100, 104))
    assert sorted(kept["near-duplicates"]) == sorted(clean)
    assert set(kept["source mixing"]) <= clean and len(kept["source mixing"]) > 100


def test_run_packs_all_that_is_mixed(spark, root):
    folders = lambda: set(glob.glob(shared_dir(spark).removeprefix("file:") + "/cadastra/*/*"))
    before = folders()
    pieces = corpus_pipeline.run(spark, root).collect()
    assert len(folders() - before) == 1 and before <= folders()  # only the result stays
    assert {r.doc_id for r in pieces} <= set(range(90)) and len(pieces) > 100
    used = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= 2048


def test_run_without_documents(spark, root):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
