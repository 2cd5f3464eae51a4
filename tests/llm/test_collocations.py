"""Phrase mining against a plain Python version, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from refundlens.llm import collocations


def _counts(rows, longest=4):
    found = defaultdict(Counter)
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            found[lang][""] += len(words)
            for n in range(1, longest + 1):
                found[lang].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def _expected(rows, least, top):
    out = []
    for lang, f in _counts(rows).items():
        many = {p: a for p, a in f.items() if " " in p and a >= least}
        ranked = []
        for p, a in many.items():
            if any(f" {p} " in f" {q} " and 100 * b >= 80 * a for q, b in many.items() if q.count(" ") > p.count(" ")):
                continue
            w = p.split(" ")
            score, _, l, r = min((2_000_000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k, f[" ".join(w[:k])], f[" ".join(w[k:])])
                                 for k in range(1, len(w)))
            ranked.append((-score, -a, p.encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, f[""], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "city", "hall", "é", "the", "of", "a\x01b", "x" * 300, *(f"w{k}" for k in range(25))]
    texts = []
    for _ in range(300):
        line = [rng.choice(["new York City Hall", "new york", "the of the", *words]) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(60)]
        texts.append("".join(line))
    texts += ["again " * 4000, "", None, " \n", texts[0], texts[0]]
    data = [(k, t, rng.choice(["en", "en", "en", "de", None, "und", ""])) for k, t in enumerate(texts)]
    return [*data, data[0], (None, texts[1], "en")]


def test_phrases_equal_plain_python(spark, rows):
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, lang string, n string, row int")
    got = [tuple(r) for r in collocations.collocations(docs, least=10, top=40).collect()]
    assert sorted(got) == sorted(_expected(rows, 10, 40))


def test_colliding_fingerprints_are_told_apart(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {(r.lang, r.phrase): r.n for r in collocations.frequent_phrases(docs, least=10, bits=9).collect()}
    assert got == {(lang, p): a for lang, f in _counts(rows).items() for p, a in f.items() if a >= 10}


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_every_pass_counts_its_own_share_of_the_phrases():
    batch = pa.record_batch([pa.array([7]), pa.array([" ".join(f"w{k}" for k in range(200))]), pa.array([1], pa.int32())], names=["seed", "text", "row"])
    known = SimpleNamespace(value=np.full(1 << (collocations.FILTER_BITS - 6), (1 << 64) - 1, np.uint64))
    shares = [{p for part in collocations._count_runs(iter([batch]), 2, known, share, 64) for p in part.column(0).to_pylist()}
              for share in range(collocations.PASSES)]
    assert len(set.union(*shares)) == sum(map(len, shares)) == 199
    assert max(map(len, shares)) < 150
