"""Url rules and host trust, archives, and nearest neighbours against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np

from cadastra.llm import archives, neighbours, url_trust

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "spam.net", "/")]


def test_url_rules_and_host_trust(spark):
    link = '<a class="k" href="{}">x</a>'.format
    rows = [  # invented pages: linker links to a blocked host, friend is linked from an allowed one
        (1, "http://A.Org/p?q", link("https://friend.com/a") + "<a href='/local'>y</a>"), (2, "https://www.bad.org/x/1#t", ""),
        (3, "http://spam.net/s", ""), (4, "http://linker.com", link("//SPAM.net/")), (5, "http://friend.com/z", None),
        (6, None, link("http://spam.net/")), (7, "no scheme", ""), (8, "http://org/x", ""), (9, "http://notorg/x", ""), (9, "http://notorg/x", "")]
    frame = spark.createDataFrame([(*r, 0.5) for r in rows], "page_id bigint, url string, html string, trust double")
    found = {r.page_id: tuple(r)[1:5] for r in url_trust.judge_pages(frame, RULES).collect()}
    assert found == {
        1: ("a.org", "/p", "org/", "allow"), 2: ("www.bad.org", "/x/1", "bad.org/x/", "block"), 3: ("spam.net", "/s", "spam.net/", "block"),
        4: ("linker.com", "", None, "block"), 5: ("friend.com", "/z", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("org", "/x", "org/", "allow"), 9: ("notorg", "/x", None, "allow")}
    assert url_trust.judge_pages(frame, RULES).count() == len(rows)
    assert url_trust.judge_pages(frame.limit(0), RULES).count() == 0


def test_host_trust_equals_power_iteration(spark):
    """Against a dense matrix, on invented links with a cycle, a dead end and a host apart."""
    hosts = ["a", "b", "c", "d", "e", "f"]
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 1), ("e", "d", 5)]
    seeds = [("a", 2, 0), ("e", 1, 0), ("d", 0, 3), ("f", 1, 1)]
    found = url_trust.propagate(spark.createDataFrame(links, "source string, target string, links bigint"),
                                spark.createDataFrame(seeds, "host string, trusted bigint, blocked bigint"), damping=0.7, least=1e-4)
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    sent = np.zeros((6, 6))
    for source, target, n in links:
        sent[hosts.index(source), hosts.index(target)] = n
    for side, ways in enumerate((sent, sent.T)):
        ways = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        start = np.array([dict((s[0], s[1 + side]) for s in seeds).get(h, 0) for h in hosts], float)
        start /= start.sum()
        rank = start
        for _ in range(200):
            rank = start + 0.7 * rank @ ways
        assert np.allclose([found.get(h, (0, 0))[side] for h in hosts], 0.3 * rank, atol=1e-4)


def test_archives_round_trip(spark):
    same, long = "<p>équal</p>" * 20, "long " * 300_000
    rows = [(5, "http://a/5", same), (3, "http://a/3 4\n", same), (9, None, same), (4, "u", None), (6, "u", ""), (7, "u", "tiny"), (8, "u", "tiny"),
            (10, "u", long), (11, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 9)] + [(20 + i, "u", f"<h1>{i}</h1>" * (i + 1)) for i in range(60)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(2)
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(frame)).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, first = (html or "").encode(), 3 if html == same and page != 3 else None
        r = found[page]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)
        assert r.payload == (None if first else payload)
    assert found[3].url == "http://a/3%204%0A" and found[9].url is None
    assert archives.read_archives(archives.write_archives(frame.limit(0))).count() == 0


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 24)).astype(np.float32)
    vectors[100:130] = vectors[50]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1050, [0.0] * 24, "x"), (1100, [None] + [1.0] * 23, "x"), (1150, [float("nan")] * 24, "x"), (1200, [float("inf")] * 24, "x"), (1250, [], "x"), (None, [1.0] * 24, "x"), (1300, [1.0] * 7, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score string")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(frame.where("vec_id % 50 = 0"), frame, k=5, block=64).collect()}
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert len(found) == 8 * 5
    for q in range(0, 400, 50):
        cosines = np.round(exact @ exact[q], 12)
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-cosines[i], i))[:5]
        assert [found[q, k][0] for k in range(1, 6)] == best
        assert np.allclose([found[q, k][1] for k in range(1, 6)], cosines[best], atol=1e-11)
    few = frame.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, few).count() == 6 and neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_nearest_of_long_vectors(spark):
    """Vectors whose 8-bit products a 32-bit float can't sum up at once."""
    vectors = np.random.default_rng(5).normal(size=(60, 2500))
    vectors[:, 0] += 40
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = neighbours.nearest(frame.where("vec_id < 3"), frame, k=4, block=16).collect()
    for q in range(3):
        best = [int(i) for i in np.argsort(-(unit @ unit[q])) if i != q][:4]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    plain = neighbours.nearest(frame.where("vec_id = 0"), frame, k=5).collect()
    twice = neighbours.nearest(frame.where("vec_id = 0").union(frame.where("vec_id = 0")), frame.union(frame), k=5).collect()
    assert [r.vec_id for r in sorted(twice, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5] and sorted(twice) == sorted(plain)
