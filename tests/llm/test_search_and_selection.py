"""Lexical search, importance resampling and main texts of pages against plain Python over
small made-up documents and pages, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cadastra.llm import importance, lexical_search
from cadastra.llm.main_text import extract_main_text, main_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "The of AND river stone light été Ünder field-path don't 42 x1 漢字 over again never always small large early late".split()
SCHEMA = "doc_id bigint, text string, rank int, score string, _part int, term string"


def term_list(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def made_up(n: int, seed: int) -> list[tuple]:
    """Invented texts: null, empty, without a term, very long, with repeated lines, copies that
    tie, a repeated row, a null id, and columns named like those that the operators add."""
    rng = random.Random(seed)
    texts = [None, "", " .,;\n\n! ", "river", "same line here\n" * 9 + "\n same line here", "stone " * 30_000, "a\n\nb\nc d\n"]
    texts += ["".join(rng.choice(WORDS) + rng.choice([" ", "  ", ", ", "\n", ".\n\n"]) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    texts += texts[-15:]
    ids = [*range(len(texts)), len(texts) - 1, None]
    return [(i, texts[min(at, len(texts) - 1)], 1, "x", 2, "y") for at, i in enumerate(ids)]


def by_id(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("intervals, terms_at_once", [(64, 1 << 18), (2, 8)])
def test_search_equals_brute_force(spark, monkeypatch, intervals, terms_at_once):
    monkeypatch.setattr(lexical_search, "INTERVALS", intervals)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms_at_once)
    docs, rng = made_up(150, 3), random.Random(4)
    queries = [(i, " ".join(rng.choices(WORDS, k=1 + i % 7))) for i in range(20)] + [(90, None), (91, "..."), (92, "unknownword"), (93, "RIVER river"), (93, "river"), (None, "stone")]
    index = lexical_search.build_index(spark.createDataFrame(docs, SCHEMA).repartition(3))
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id bigint, text string"), k=10)

    bags = [(r[0], Counter(term_list(r[1]))) for r in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    documents, all_terms, frequency = len(bags), sum(n for *_, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    wanted, expected = {}, []
    for item, text in queries:
        wanted.setdefault(item, set()).update(term_list(text))
    for item, terms in wanted.items():
        scores = []
        for i, bag, n in bags:
            m = 10 + 90 * n * documents // all_terms
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms if bag[t])
            scores += [(-score, i is None, i)] if score else []
        expected += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:10], 1)]
    assert by_id(tuple(r) for r in found.collect()) == by_id(expected)


def test_search_without_documents_or_queries(spark):
    docs, queries = spark.createDataFrame(made_up(5, 1), SCHEMA), spark.createDataFrame([(1, "river")], "item_id bigint, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), queries.limit(0)).count() == 0


def test_resampling_equals_brute_force(spark):
    docs, target = made_up(120, 5), [("river stone light\nover again",), (None,), ("River of light",)]

    def hashed(text):
        words = term_list(text)
        return [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)

    all_, near = Counter(b for r in docs for b in hashed(r[1])[0]), Counter(b for (text,) in target for b in hashed(text)[0])
    s, t = all_.total() + 10_000, near.total() + 10_000
    rows = []
    for i, text, *_ in docs:
        buckets, n_words = hashed(text)
        weight = sum(math.floor(1000 * math.log((near[b] + 1) * s / ((all_[b] + 1) * t))) for b in buckets) // max(1, len(buckets))
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    drawn = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(drawn[:25 * len(drawn) // 100], 1):
        row[4] = rank
    found = importance.resample(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(target, "text string"))
    assert by_id(tuple(r) for r in found.collect()) == by_id(tuple(r[:5]) for r in rows)


def test_resampling_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.resample(none, none).count() == 0


#: Made-up pages and the texts that readers would call their articles.
PAGES = {
    "article": ("<nav><a href=/>Home</a></nav><div class=ad>Buy our long and very good things today, all of them</div><article><h1>A &amp; B</h1><p><b>One"
                "<br>two\n  three<p>Fo<i>u</i>r.</article><footer>&copy; all of us</footer>", "A & B One two three Four."),
    "cut off": ("<html><body><nav>Menu<article><h1>Title</h1><p>The page ends within a sen", "Title The page ends within a sen"),
    "no article": ("<body class=no-sidebar><div class=top><a href=1>One</a> <a href=2>Two</a></div><div id=story><h1>Head</h1><p>A paragraph of many words, which is long enough."
                   "<p>Short.<p>Another paragraph of many words, which is long enough.</div><div><a href=3>Three</a> <a href=4>Four</a></div><div>Imprint</div>",
                   "Head A paragraph of many words, which is long enough. Short. Another paragraph of many words, which is long enough."),
    "comments": ("<main><article class='post comments-open'><p>Text.</p></article><section id=comments><article class=comment>I think that this is a very good text, "
                 "thank you.</article></section></main>", "Text."),
    "scripts": ("<script>var a = '<p>no</p>';</script><style>p {}</style><article>yes<!-- no --><form><label>Name</label><input></form></article>", "yes"),
    "in a form": ("<form id=all><div>The whole page is a form.</div></form>", "The whole page is a form."),
    "menu only": ("<nav><ul><li>One</ul></nav>", ""),
    "plain": ("no markup, 1 < 2", "no markup, 1 < 2"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_article_is_taken_whole():
    paragraphs = [f"Paragraph {i} " + "word " * (i * 37 % 211) for i in range(3000)]
    assert main_text("<article>" + "".join(f"<p>{x}</p>" for x in paragraphs) + "</article>") == " ".join(" ".join(paragraphs).split())


def test_main_text_of_a_table(spark):
    rows = [(1, "u", "<p>été</p>", "x"), (1, "u", "<p>été</p>", "x"), (2, None, None, "x"), (None, "v", "", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))
    assert by_id(map(tuple, found.collect())) == by_id([(1, "u", "été", 3), (1, "u", "été", 3), (2, None, "", 0), (None, "v", "", 0)])
    assert found.limit(0).count() == 0
