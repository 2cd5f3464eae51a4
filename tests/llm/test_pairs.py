"""Joins and duplicate searches against brute-force versions, on texts and vectors made up for the tests."""

import random

import numpy as np
import pytest

from refundlens.llm import embedding_dedup, links, ngram_join
from refundlens.llm.components import connected_components

WORDS = [f"w{k}" for k in range(400)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [_text(rng, 80) for _ in range(12)]
    rows = base + [_changed(rng, t, k % 4) for t in base for k in range(5)] + [base[0].upper(), base[0], "w1 w2", "W1 w2", "", None, "w3 " * 3000]
    return list(enumerate(rows))


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, class string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()}
    sets = {i: _shingles(t) for i, t in texts}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = dict(zip(sets, sets))
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in sets}
    assert got == {i: (label[i], len(links[i])) for i in sets}


def test_large_groups_give_few_edges_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_ROWS", 4)
    monkeypatch.setattr(links, "MAX_TASKS", 3)
    edges = {}
    for n in (40, 80):
        members = spark.createDataFrame([(k % 2, bytes([k]), 1 + k % 3, bytes([k // 10])) for k in range(n)], "grp int, node binary, copies long, payload binary")
        found = links.linked_members(members, lambda a, b: np.array([[x == y for y in b] for x in a])).collect()
        total = {k: sum(r.links for r in found if r.node == bytes([k])) for k in range(n)}
        assert total == {k: sum(1 + j % 3 for j in range(n) if j != k and j % 2 == k % 2 and j // 10 == k // 10) for k in range(n)}
        pairs = {(r.node[0], r.root[0]) for r in found if r.root is not None and r.root != r.node}
        edges[n] = len(pairs)
        group = list(range(n))
        for _ in range(n):
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        assert all(group[k] == k // 10 * 10 + k % 2 for k in range(n))
    assert edges[80] <= 3 * edges[40]


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string")
    kept = [r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()]
    classes = {r.class_id for r in ngram_join.near_duplicates(docs).collect()}
    assert sorted(kept) == sorted(classes)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [*base, *(base[k % 8] + rng.normal(size=16) * 0.02 * (k % 20) for k in range(300)), base[0], np.zeros(16)]
    rows = [v.tolist() for v in rows] + [None, [1.0, None], [float("nan")] * 16, [1.0, 2.0]]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    x = np.array(rows[:341])
    x = x[:341] / np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    label = np.arange(341)
    for _ in range(341):
        label = np.where(close, label[None, :], 999).min(1)
    missed = [i for i in range(341) if got[i][0] != close[i].sum() - 1]
    assert len(missed) <= 3 and all(got[i][0] <= close[i].sum() - 1 for i in missed)
    assert [got[i][1] for i in range(341)] == label.tolist()
    assert all(got[i] == (0, i, True) for i in range(341, len(rows)))


def test_large_groups_take_few_candidate_edges(spark):
    rng = random.Random(3)
    keys = {(f"c{i:04}", rng.randrange(5) + 10 * band) for i in range(300) for band in range(25)} | {("d1", 990), ("d2", 990), ("e", 991)}
    edges = ngram_join.candidate_edges(spark.createDataFrame(sorted(keys), "class string, key int"))
    assert edges.count() <= 2 * 300 + 1
    found = {r.node: r.component for r in connected_components(edges, "class", "head").collect()}
    assert found == {f"c{i:04}": "c0000" for i in range(300)} | {"d1": "d1", "d2": "d1"}
