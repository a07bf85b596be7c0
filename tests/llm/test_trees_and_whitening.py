"""Conversation prefixes, URL templates and whitening against plain computations, odd rows among them."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daylake.llm import prefix_tree, url_filter, whitening
from daylake.llm.radix import RadixTree
from daylake.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def test_radix_tree_has_every_start_once():
    chance = random.Random(1)
    keys = {bytes(chance.choice((chance.randrange(256), 7)) for _ in range(3 * chance.randrange(6))) for _ in range(3000)}
    keys |= {bytes([1, b, 0]) for b in range(256)}  # all layouts of a node
    tree = RadixTree()
    for key in (order := sorted(keys, key=lambda k: hashlib.md5(k).digest())):
        tree.insert(key)
    parent, depth, sample, ends = tree.steps(3)
    starts = [order[s][:3 * d] for s, d in zip(sample, depth)]
    assert sorted(starts) == sorted({k[:i] for k in keys for i in range(0, len(k) + 1, 3)})
    assert all(p < i and (starts[i][:-3] == starts[p] if i else p == -1) for i, p in enumerate(parent))
    assert [starts[e] for e in ends] == order


def _nodes(conversations):
    """What the tree returns, node by node."""
    members, ends, below = (collections.defaultdict(list) for _ in range(3))
    for number, turns in conversations:
        said = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or ())
        for d in range(len(said) + 1):
            members[said[:d]].append(number)
        ends[said].append(number)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = own + sum(saved[x] for x in below[node])
    return sorted(str((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
                       hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())) for n, m in members.items())


@pytest.mark.parametrize("task_turns", [500_000, 20])
def test_shared_beginnings_match_brute_force(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_tree, "TASK_TURNS", task_turns)
    monkeypatch.setattr(prefix_tree, "NUMBERS", 16)
    chance = random.Random(task_turns)
    # Made-up chats: many copies of one, a long one, shared beginnings, and odd ones.
    common = [("user", "Hello é"), ("assistant", "Hi")]
    chats = [common * chance.randrange(3) + [("user", chance.choice("ab"))] * chance.randrange(4) for _ in range(80)]
    chats += [common] * 60 + [common * 150, [], None, [(None, None)], [("", "")], [None], [("user", None), ("us", "er")]]
    rows = [*enumerate(chats), (3, chats[3]), (-7, common)]
    schema = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
    found = prefix_tree.shared_beginnings(spark.createDataFrame([(*r, "x") for r in [*rows, (None, common)]], schema)).collect()
    assert sorted(str(tuple(r)) for r in found) == _nodes(rows)
    assert prefix_tree.shared_beginnings(spark.createDataFrame([], schema)).count() == 0


RULES = {"net/": "block", "good.net/en/": "allow", "org/fr/": "allow"}


def test_hosts_paths_and_rules(spark):
    urls = {"http://A.B.Net/x?y#z": ("a.b.net", "/x", "net/"), "x://good.NET/en/?": ("good.net", "/en/", "good.net/en/"), "https://notgood.net/en/a": ("notgood.net", "/en/a", "net/"),
            "https://net": ("net", "", None), "a://b://c/d": ("b:", "//c/d", None), "no address": ("", "", None), None: ("", "", None), "": ("", "", None),
            "http://É.org/fr/é#/": ("É.org", "/fr/é", "org/fr/"), "http://x.organ/fr/": ("x.organ", "/fr/", None), "h\n://q\nr/s\n": ("q\nr", "/s\n", None),
            "http://long.org/" + "a/" * 50_000: ("long.org", "/" + "a/" * 50_000, None)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.url: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in found.items()} == urls
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in found.values())
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(pages, {}).where("verdict = 'allow'").count() == len(urls)


def test_templates_with_bad_labels_are_rejected(spark):
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i * 7919 % 99991))
    rows = [(f"http://a.com/tag/{word(i)}", True) for i in range(60)] + [(f"http://a.com/news/{i}.html", False) for i in range(60)]
    rows += [(f"http://a.com/{part}/{i}", bad) for part, bad in (("ad", True), ("promo", True), ("text", False)) for i in range(3)]
    new = {"http://a.com/tag/unseen": "block", "http://a.com/news/4711.html": "allow", "http://a.com/text/9": "allow", "http://a.com/other": "allow",
           "http://b.com/news/5.html": "allow", "http://a.com/ad/77": "block", "http://a.com/promo/8": "block"}
    pages = spark.createDataFrame([*rows, *((u, None) for u in new)], "url string, bad boolean")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages, {}, F.col("bad"), least_purity=0.8).collect()}
    assert {u: found[u] for u in new} == new


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_matches_numpy(spark, by_copies):
    chance = np.random.default_rng(3)
    x = chance.integers(-300, 300, (80, 6)) @ np.diag([9, 5, 3, 2, 1, 1])
    x = np.concatenate([x, np.repeat(x[:1], 40, 0)])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(None, None, "x"), (200, [], "x"), (201, [None] * 6, "x"), (202, [1, 2], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, whitened string")
    found, model = whitening.whiten(frame, 4, by_copies)
    fit = x if by_copies else np.unique(x, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    got = np.array([r.whitened for r in sorted(found.collect(), key=lambda r: r.vec_id)])
    assert np.allclose(np.abs(got), np.abs(expected)) and np.allclose(model.explained, variance[::-1][:4] / variance.sum())
    assert model.moments.weight == len(fit) and model.moments.sums.tolist() == fit.sum(0).tolist() and model.identity_error < 1e-9


def test_whitening_of_hardly_any_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema))[0].count() == 0
    one, model = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema))
    assert [r.whitened for r in one.collect()] == [[], []] and not len(model.variance)
    line, model = whitening.whiten(spark.createDataFrame([(1, [0, 0]), (2, [3, 4])], schema))
    assert sorted(abs(r.whitened[0]) for r in line.collect()) == pytest.approx([1, 1]) and model.explained == pytest.approx([1])
