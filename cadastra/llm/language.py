"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds those of its
letters, each permuted by its place, by multiplication; a text's vector bundles those of
its trigrams by addition, and a language's profile those of its texts.  A text gets the
language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches, slices

DIMENSIONS = 512
LETTERS = 256
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """One random vector for each letter class; class 0 stands between words."""
    return np.random.default_rng(2024).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of each character: 0 for all but letters; those of the first 256 code
    points, which hold most European letters, each have their own."""
    return np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled trigram vector of each text, and its number of letters."""
    points = [np.frombuffer(f" {x.lower()} ".encode("utf-32-le", "replace"), "<u4") for x in texts]
    letters = letter_classes()[np.concatenate(points)]
    text = np.repeat(np.arange(len(texts)), [len(x) for x in points])
    inner = np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0) | (text[1:] != text[:-1])]  # one gap between words, and two between texts
    letters, text = letters[inner], text[inner]
    present = np.flatnonzero(np.bincount(letters, minlength=LETTERS))
    dense = np.zeros(LETTERS, np.int64)
    dense[present] = np.arange(len(present))
    a, b, c = (dense[letters[i:len(letters) - 2 + i]] for i in range(3))
    whole = (text[2:] == text[:-2]) & (letters[1:-1] != 0)
    grams, owner = ((a * len(present) + b) * len(present) + c)[whole], text[2:][whole]
    used = np.flatnonzero(np.bincount(grams, minlength=1))
    place = np.zeros(used[-1] + 1 if len(used) else 1, np.int64)
    place[used] = np.arange(len(used))
    counts = np.bincount(owner * len(used) + place[grams], minlength=len(texts) * len(used)).reshape(len(texts), -1)
    vectors, (ab, c) = letter_vectors()[present], np.divmod(used, len(present))
    a, b = np.divmod(ab, len(present))
    bound = np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]
    return counts.astype(np.float32) @ bound, counts.sum(axis=1)  # each letter is the middle of one trigram


@dataclass
class Profiles:
    """Languages in order of their names and their profiles, scaled to length 1."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Bundle the texts of each language; rows with a null text or language are left out.

    Tasks send one vector for each language, so the profiles on the driver take
    languages x dimensions numbers, whatever the number of texts."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts, langs = (c.to_pylist() for c in part.columns)
                vectors, _ = text_vectors(texts)
                names, which = np.unique(np.array(langs, object), return_inverse=True)
                for i, name in enumerate(names):
                    sums[name] = sums.get(name, 0) + vectors[which == i].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sums = map_batches(known, bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    found = sums.toPandas().pivot(index="lang", columns="i", values="x").sort_index()
    vectors = found.to_numpy(float).reshape(len(found), DIMENSIONS)
    return Profiles(list(found.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12))


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's doc_id, text_key (a hash of the text), lang_pred, score (the cosine from
    0 to 1) and n_letters.  A null text, one without a letter, and any text if there are no profiles
    get `und` and 0.  Of equal cosines the first language by name wins."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                vectors, letters = text_vectors(part.column(2).to_pylist())
                best, score = np.full(len(vectors), len(names) - 1), np.zeros(len(vectors))
                if profiles.languages:
                    cosines = vectors @ profiles.vectors.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
                    best = np.where(letters > 0, cosines.argmax(axis=1), best)
                    score = np.where(letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                                                  pa.array(letters, pa.int64())], names=["doc_id", "text_key", "lang_pred", "score", "n_letters"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(rows, predict, "doc_id bigint, text_key bigint, lang_pred string, score double, n_letters bigint")
