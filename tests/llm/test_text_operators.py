"""Tokens, packing, mixing, quality, language, near-duplicates and model scores against
plain Python over small made-up documents, odd rows included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cadastra.llm import cross_entropy, language, mixing, near_duplicates, packing, quality, token_files, tokens
from cadastra.llm.cutting_stock import patterns

WORDS = "the of and to in river stone light water green field under over again never always small large early late".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, sequence_id string, kept int, _class string, copies int"


def made_up(n: int = 60, seed: int = 1) -> list[tuple]:
    """Invented documents: null, empty, blank, very long and repeated texts, odd white space, a
    hot source, and columns named like those that the operators add."""
    rng = random.Random(seed)
    texts = [None, "", "  \n ", "one", "a b", "x" * 70_000, "word " * 9000, "a\n\n  b \n c  ", "é  ü  \x1c z", "<|endoftext|> <|endoftext|>",
             "don't  stop   now \n\n\n go ", " lead", "trail ", "\tTab\tTab", "same line\nsame line\n\nsame line"]
    texts += [" ".join(rng.choices(WORDS, k=rng.randint(1, 400))) for _ in range(n)]
    texts += texts[-20:]
    return [(i, t, "en", None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", "x", 1, "y", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in made_up()}


def test_token_ids_equal_those_of_whole_texts(docs, expected_ids):
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokens.with_token_ids(docs, tokens.tokenizer_path(), 7).collect()}
    assert found == {k: [*v, 7] for k, v in expected_ids.items()}


def test_packing_places_every_token_once(docs, expected_ids):
    rows = packing.pack(packing.cut(tokens.with_token_ids(docs, tokens.tokenizer_path(), 1), 256), 256).collect()
    texts, sequences = {}, {}
    for r in rows:
        texts.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in texts.items()} == {k: [*v, 1] for k, v in expected_ids.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) < 1.04 * sum(r.length for r in rows) / 256 + 1


def test_packing_no_rows(docs):
    assert packing.pack(packing.cut(tokens.with_token_ids(docs.limit(0), tokens.tokenizer_path(), 1))).count() == 0


@pytest.mark.parametrize("n", [1, 7, 3000])
def test_patterns_hold_every_piece(n):
    histogram = dict(Counter(np.random.default_rng(n).integers(1, 65, n).tolist()))
    found, held = patterns(histogram, 64), Counter()
    for pattern, times in found:
        assert sum(k * v for k, v in pattern.items()) <= 64
        held.update({k: v * times for k, v in pattern.items()})
    assert held == histogram
    assert sum(t for _, t in found) <= 1.02 * sum(k * v for k, v in histogram.items()) / 64 + 2


def test_token_files_round_trip(docs, expected_ids):
    files = token_files.write_token_files(docs, tokens.tokenizer_path(), end_id=0)
    rows, start = sorted(token_files.read_token_files(files).collect()), 0
    assert [r.doc_id for r in rows] == sorted(expected_ids)
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, [*expected_ids[r.doc_id], 0])
        start += r.n_tokens
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), tokens.tokenizer_path())).count() == 0


def test_token_files_keep_null_ids(spark):
    frame = spark.createDataFrame([(None, "one"), (3, "two"), (None, None)], "doc_id bigint, text string")
    rows = token_files.read_token_files(token_files.write_token_files(frame, tokens.tokenizer_path(), end_id=0)).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, None, 3]


def test_mixing_of_documents_without_ids(spark):
    rows = [(None, f"{i} " + "word " * 9, "a" if i % 3 else "b") for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    for r in mixed.groupBy("doc.source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.06 * r.target


def test_mixing_reaches_targets(spark, docs):
    rows = mixing.mix(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", F.col("copies")).collect()
    texts = {r[0]: r[1] for r in made_up()}
    assert all(r["size"] == len((texts[r.doc_id] or "").encode().split()) for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in rows}
    names = sorted((s for s in sources if s is not None)) + [None]
    weight, total = dict(zip(names, [5, 2, 1] * 9)), sum(s for s, _ in sources.values())
    target, free = {}, set(names)
    while True:  # give the excess of capped sources to the others
        unit = (1.5 * total - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * unit > 2 * sources[s][0]}
        if not above:
            break
        target |= {s: 2.0 * sources[s][0] for s in above}
        free -= above
    target |= {s: weight[s] * unit for s in free}
    assert {s: t for s, (_, t) in sources.items()} == pytest.approx(target)
    assert all(r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) for r in rows)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_bernoulli_copies_have_the_rates_fraction(spark):
    mean = spark.range(40_000).select(F.avg(mixing.copies(F.lit(1.3), F.col("id"), 7))).first()[0]
    assert mean == pytest.approx(1.3, abs=0.01)


def counted(text: str | None) -> tuple:
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_word_rules_equal_plain_counts(docs):
    found = quality.word_rules(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {r[0]: counted(r[1]) for r in made_up()}


def test_quality_keeps_what_resembles_trusted_texts(spark):
    rng = random.Random(5)  # invented texts: plain prose, and words strewn with symbols
    rows = [(i, " ".join(w if i % 4 else w + rng.choice(["***", "$$$"]) for w in rng.choices([a + b for a in WORDS for b in WORDS], k=300))) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    trusted = spark.createDataFrame([(i,) for i in range(100) if i % 4] + [(None,)], "doc_id bigint")
    kept = {r[0]: r[1] for r in quality.judge(frame, trusted).select("doc.doc_id", "kept").collect()}
    assert kept == {i: bool(i % 4) for i in range(200)}
    assert quality.judge(frame.limit(0), trusted).count() == 0
    assert quality.judge(frame, trusted.limit(0)).where("kept is null").count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words of different letter pairs.
    rng, parts = random.Random(3), {"aa": "ka lo mi nu".split(), "bb": "sch tz en ei".split(), "cc": "éa où çi ré".split()}
    rows = [(i, lang, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(30))) for i in range(90) for lang in parts]
    frame = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    profiles = language.learn_profiles(frame.where("doc_id % 3 > 0").union(spark.createDataFrame([(0, None, "x"), (0, "aa", None)], frame.schema)))
    found = language.identify(frame.where("doc_id % 3 = 0"), profiles).join(frame.select(F.xxhash64("text").alias("text_key"), "lang"), "text_key")
    assert found.where("lang = lang_pred and score between 0 and 1").count() == found.count() == 90
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "k")], "doc_id bigint, text string").coalesce(1)
    assert [(r.doc_id, r.lang_pred == "und") for r in sorted(language.identify(odd, profiles).collect())] == [(1, True), (2, True), (3, True), (4, False)]
    assert language.identify(odd, language.learn_profiles(frame.limit(0))).where("lang_pred = 'und'").count() == 4


def test_short_texts_pass_the_language_stage(spark):
    # Made-up texts: a known language, short texts in it, one in no known language, none.
    known, foreign = "the river and the stone of the light " * 9, "zzq xvvk qqj wxz kkv jjq zvx " * 9
    rows = [(1, known, "en"), (2, known, "en"), (3, "by sea", None), (4, "k", None), (5, foreign, None), (6, "12 !?", None), (7, None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]


def test_repeated_rows_cost_no_other_text_of_the_same_id(spark):
    texts = [" ".join(random.Random(i).choices([a + b for a in WORDS for b in WORDS], k=200)) for i in range(3)]  # made up
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2])]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted(rows[1:])


def test_text_vectors_do_not_depend_on_other_texts():
    texts = ["a", "", " b ", "one two", "12", "  three  ", "A."]
    together, alone = language.text_vectors(texts)[0], [language.text_vectors([x])[0][0] for x in texts]
    assert np.array_equal(together, alone)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(spark, docs):
    rng, base = random.Random(2), " ".join(random.Random(9).choices([a + b for a in WORDS for b in WORDS], k=300)).split()
    rows = [(r[0], r[1]) for r in made_up()]
    for i in range(60):  # near copies of one text: one word changed each
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        rows.append((1000 + i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = {k: plain_fingerprint(t) for k, t in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 2)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [16, near_duplicates.GROUP_SIZE])
def test_links_between_close_fingerprints(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "GROUP_SIZE", size)
    rng = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):  # chains of fingerprints, one to three bits from one to the next
        at = rng.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            for b in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << b
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint bigint")
    groups = {r.node: r.root for r in near_duplicates.components(near_duplicates.linked_pairs(frame)).collect()}
    assert {s: groups.get(s, s) for s in signed.values()} == plain_components({s: p for p, s in signed.items()}, 2)


def test_bit_planes_find_all_within_the_radius():
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    prints[::50] = prints[0] ^ (np.uint64(1) << rng.integers(0, 64, 180, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 180, dtype=np.uint64))
    planes, values = near_duplicates.bit_planes(prints), prints[[0, 50, 51]]
    for radius in (0, 1, 2, 3, 5):
        expected = {(q, i) for q, v in enumerate(values.tolist()) for i, p in enumerate(prints.tolist()) if (p ^ v).bit_count() <= radius}
        assert {(q, i) for q, i in np.column_stack(near_duplicates.within(planes, values, radius)).tolist() if i < len(prints)} == expected


def test_model_scores_tell_held_out_texts_apart(spark, docs):
    rng = random.Random(6)  # two made-up topics with common words and some of their own
    rows = [(i, " ".join(rng.choices(WORDS[:12] if i % 2 else WORDS[8:], k=80))) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id bigint")
    scores = {r.doc_id: r.score for r in cross_entropy.score_documents(frame, target).collect()}
    assert max(scores[i] for i in range(201, 300, 2)) < min(scores[i] for i in range(200, 300, 2))
    odd = {r.doc_id: r for r in cross_entropy.score_documents(docs, target).collect()}
    assert len(odd) == len(made_up()) and odd[0].score is None and odd[2].n_words == 0 and odd[4].score is not None
    assert cross_entropy.score_documents(docs.limit(0), target).count() == 0


def plain_scores(texts: dict[int, str], target: set[int]) -> dict[int, float]:
    grams = {i: [*(w := t.lower().split()), *zip(w, w[1:])] for i, t in texts.items()}
    counts = [Counter(g for i, found in grams.items() if (i in target) == chosen for g in found) for chosen in (True, False)]
    vocabulary, means = len({g for c in counts for g in c if isinstance(g, str)}), {}
    for i, text in texts.items():
        found, own, means[i] = text.lower().split(), Counter(grams[i]), []
        for model, chosen in zip(counts, (True, False)):
            left = lambda g: model[g] - own[g] * ((i in target) == chosen)
            total, loss = sum(n for g, n in model.items() if isinstance(g, str)) + vocabulary, 0.0
            for before, word in zip([None, *found], found):
                p = (left(word) + 1) / total
                if before is not None and left(before) > 0:
                    p = 0.6 * left((before, word)) / left(before) + 0.4 * p
                loss -= np.log(p)
            means[i].append(loss / len(found))
    return {i: a - b for i, (a, b) in means.items()}


@pytest.mark.parametrize("chunk", [1000, cross_entropy.CHUNK])
def test_model_scores_equal_exact_counts(spark, monkeypatch, chunk):
    monkeypatch.setattr(cross_entropy, "CHUNK", chunk)
    rng = random.Random(7)  # made-up texts: common words among many that occur once or twice
    texts = {i: " ".join(rng.choice(WORDS) if rng.random() < 0.5 else f"Rare{rng.randrange(40_000)}" for _ in range(rng.randint(1, 600))) for i in range(120)}
    target = set(range(0, 120, 3))
    found = cross_entropy.score_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), spark.createDataFrame([(i,) for i in target], "doc_id bigint"))
    assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(plain_scores(texts, target), abs=1e-6)


def test_all_chosen_documents_teach_the_target_model(spark):
    frame = spark.range(20_600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20_500, "river stone").otherwise("green field").alias("text"))
    found = cross_entropy.score_documents(frame, frame.where("doc_id < 20500").select("doc_id"))
    losses = found.groupBy((F.col("doc_id") < 20_500).alias("chosen")).agg(F.min("background_loss"), F.max("background_loss")).collect()
    unseen = -np.log(1 / (200 + 4))  # the background has 200 words, none of them a chosen document's
    assert {r.chosen: tuple(r)[1:] for r in losses}[True] == pytest.approx((unseen, unseen))


def test_checksums_are_zlibs(docs, expected_ids):
    found = tokens.with_token_ids(docs, tokens.tokenizer_path(), 1).select("doc_id", F.crc32("ids").alias("c")).collect()
    assert {r.doc_id: r.c for r in found} == {k: zlib.crc32(np.array([*v, 1], "<u4").tobytes()) for k, v in expected_ids.items()}
