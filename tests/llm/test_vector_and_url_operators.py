"""Vector searches and URL verdicts against brute-force versions on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm import top_matches, url_filter, vector_links
from starforge.llm.components import components

VECTORS = "vec_id long, embedding array<float>"
ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]]


def test_components_equal_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    links += [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 900)]
    low = {x: x for pair in links for x in pair}
    for _ in range(100):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    rows = links + [(None, 3), (7, 7)]
    found = components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {a: b for a, b in low.items() if a != b}


@pytest.mark.parametrize("groups", [1, 3])
def test_top_matches_equal_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(top_matches, "QUERIES_PER_GROUP", 40 // groups)
    monkeypatch.setattr(top_matches, "CANDIDATES_PER_GROUP", 400 // groups)
    draw = np.random.default_rng(3)
    rows = draw.integers(-4, 5, (300, 10)).astype(float)
    rows[50:80] = rows[50]  # ties
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    vectors = spark.createDataFrame(data, VECTORS)
    found = top_matches.top_matches(vectors.where("vec_id % 10 = 0"), vectors, 7).collect()
    expected = []
    for q in range(0, 300, 10):
        scores = sorted((-float(rows[q] @ rows[c]), c) for c in range(300) if c != q)[:7]
        expected += [(q, i + 1, c, -s) for i, (s, c) in enumerate(scores)]
    assert sorted(map(tuple, found)) == expected


def test_top_matches_with_few_candidates(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], VECTORS)
    assert {(r["query_id"], r["vec_id"]) for r in top_matches.top_matches(few, few).collect()} == {
        (0, 1), (1, 0)}
    assert top_matches.top_matches(few.limit(0), few).count() == 0


def brute_near(rows, cosine):
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    low = np.arange(len(rows))
    while True:
        following = np.where(near, low[None, :], len(rows)).min(1)
        if (following == low).all():
            return near.sum(1) - 1, low
        low = following


@pytest.mark.parametrize("block", [4096, 300])
def test_near_vectors_reach_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_links, "SHARD_ROWS", 150)
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(1200, 32))
    rows[300:500] = rows[0] + 0.08 * draw.normal(size=(200, 32))    # one large group
    rows[500:700] = rows[100:300] + 0.1 * draw.normal(size=(200, 32))
    rows[700:760] = rows[1]                                         # equal copies
    rows = rows.astype(np.float32).astype(float)
    data = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(5000 + i, v) for i, v in enumerate(ODD + [[0.0] * 32])]
    found = vector_links.near_vectors(spark.createDataFrame(data + odd, VECTORS)).collect()
    links, low = brute_near(rows, 0.95)
    by_id = {r["vec_id"]: r for r in found}
    assert len(found) == len(data) + len(odd)
    counted = np.array([by_id[i]["n_links"] for i in range(1200)])
    assert (counted <= links).all()
    assert counted.sum() >= 0.97 * links.sum()
    assert np.mean([by_id[i]["component_id"] == low[i] for i in range(1200)]) >= 0.98
    for i, _ in odd:
        assert tuple(by_id[i]) == (i, 0, i, True)


def test_near_vectors_of_odd_tables(spark):
    few = spark.createDataFrame([(3, [1.0, 0.0]), (2, [2.0]), (9, [3.0]), (9, [3.0])], VECTORS)
    assert sorted(map(tuple, vector_links.near_vectors(few).collect())) == [
        (2, 3, 2, True), (3, 3, 2, False), (9, 3, 2, False), (9, 3, 2, False)]
    assert vector_links.near_vectors(few.limit(0)).count() == 0
    assert vector_links.near_vectors(spark.createDataFrame([(1, None)], VECTORS)).first()["kept"]


# --- URLs

def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r.host + r.path for r in url_filter.RULES
            if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.COM/en/x?y#z", "http://example.com",
            "http://example.com/en/", "http://www.example.com/en/1", "http://x.www.example.com/en/",
            "http://notexample.com/en/", "x://y://z/a", "http://a.net/es/1", "http://a.net/de/",
            "http://com/", "http://É.NET/fr/\nx", "http://a.net?/es/", "http://a.net#/es/",
            "http://a.net/es/1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    verdicts = {r.host + r.path: r.verdict for r in url_filter.RULES}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == plain_verdict(url), url
        assert found[i]["verdict"] == verdicts.get(found[i]["rule"], found[i]["verdict"])
        assert found[i]["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_models_learn_from_ruled_urls(spark):
    rng = random.Random(4)

    def url(letters, end):
        return "http://" + "".join(rng.choices(letters, k=12)) + end

    rows = [url("abcd", ".com/") for _ in range(60)] + [url("wxyz", ".net/es/") for _ in range(60)]
    good, bad = [url("abcd", ".org/") for _ in range(20)], [url("wxyz", ".org/") for _ in range(20)]
    pages = spark.createDataFrame([(u,) for u in rows + good + bad], "url string")
    found = {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert Counter(found[u] for u in good)["allow"] >= 19
    assert Counter(found[u] for u in bad)["block"] >= 19


def test_log_ratios_equal_the_recursion(spark):
    rng = random.Random(6)
    grams = {"".join(rng.choices("ab", k=url_filter.ORDER)): (rng.randrange(5), rng.randrange(5))
             for _ in range(40)}
    counts = spark.createDataFrame([(g, *n) for g, n in grams.items()],
                                   "gram string, allowed long, blocked long")

    def chance(gram, side):
        ending = [(g, n[side]) for g, n in grams.items() if g.endswith(gram)]
        context = [n[side] for g, n in grams.items()
                   if g[url_filter.ORDER - len(gram):-1] == gram[:-1]]
        below = (chance(gram[1:], side) if len(gram) > 1 else 1 / len({g[-1] for g in grams}))
        return ((sum(n for _, n in ending) + url_filter.SMOOTHING * below)
                / (sum(context) + url_filter.SMOOTHING))

    for r in url_filter.log_ratios(counts).collect():
        assert r["ratio"] == pytest.approx(math.log(chance(r["gram"], 0) / chance(r["gram"], 1)))
