"""Sharding, vectors and URL rules against plain versions on rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from clickpulse.llm.cap_filters import MARGIN, ProductCaps, codes_for, near_duplicate_vectors
from clickpulse.llm.hash_ring import assign_shards
from clickpulse.llm.linking import components
from clickpulse.llm.url_rules import GlobAutomaton, Rule, judge_urls


def test_shards_are_balanced_and_gapless(spark):
    for ids in ([*range(1003), None, 5, 5], [7] * 300, [1], []):
        got = assign_shards(spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string"), "doc_id", 8).collect()
        sizes = Counter(r.shard for r in got)
        assert len(got) == len(ids) and max(sizes.values(), default=0) - min((sizes[s] for s in range(8)), default=0) <= 1
        assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_rows_that_share_a_key_are_numbered_in_parts(spark):
    rows = spark.createDataFrame([(7, "x", 1)] * 400 + [(i, "y", 2) for i in range(200)], "id long, text string, Shard int")
    got = assign_shards(rows, "id", 8, part_rows=50)
    assert got.columns == ["id", "text", "shard", "slot"]
    got = got.collect()
    assert Counter(r.id for r in got) == Counter([7] * 400 + [*range(200)])
    assert sorted((r.shard, r.slot) for r in got) == [(s, n) for s in range(8) for n in range(75)]


def test_filters_grow_with_the_vectors():
    # Pairs with a cosine of exactly 0.9 are the hardest to find.
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for vectors in (1000, 50_000, 2_000_000):
        caps = ProductCaps(64, MARGIN, codes_for(vectors))
        assert vectors <= caps.codes**3
        found = [set(zip(*(x.tolist() for x in caps.decode(side)))) for side in (a, b)]
        assert len({row for row, _ in found[0] & found[1]}) >= 0.93 * len(a)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 64))
    good = np.concatenate([base, base * 3, base + 0.2 * rng.standard_normal(base.shape)])
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i].n_links for i in range(len(good))])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum() > 0
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(200, 260)] + [(300, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {got[i] for i in range(100, 181)} == {100} and {got[i] for i in range(200, 260)} == {5}


def test_globs_match_like_regular_expressions():
    globs = ["a*b**", "*.x/**", "abc", "**c", "a/*/b", "x" * 70 + "*"]
    texts = ["", "abc", "ab", "a/b", "q.x/y/z", "q/.x/y", "a/zz/b", "a/z/z/b", "x" * 75, "x" * 69, "zzc"]
    plain = [re.compile("".join(".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.split(r"(\*\*|\*)", g))) for g in globs]
    want = [next((i for i, p in enumerate(plain) if p.fullmatch(t)), -1) for t in texts]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == want


def test_the_longest_rule_decides(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/")]
    urls = {"http://A.Example.ORG/es/1?q": "example.org/es/", "http://example.org/ES/": "org/", "http://org": None, "http://notorg/": None,
            "http://b.com/x.example.org/es/": None, None: None, "example.org/es/": None, "http://example.org/" + "y" * 9000: "org/"}
    pages = spark.createDataFrame([(i, u, i) for i, u in enumerate(urls)], "id long, url string, rule long")
    judged = judge_urls(pages, rules)
    assert judged.columns == ["id", "url", "host", "path", "rule", "verdict"]
    got = judged.collect()
    assert {r.url: r.rule for r in got} == urls
    assert all(r.verdict == ("block" if r.rule == "example.org/es/" else "allow") for r in got)
