"""Operators on single texts against plain Python versions, exact round trips and held-out accuracy.

All texts, labels, insults and chats are made up for the tests.
"""

import os
import random
import re
import struct

import pytest
from pyspark.sql import functions as F

from refundlens.llm import attention, bpe, chat_format, decontamination, lm_scoring, quality, toxicity, url_filter
from refundlens.llm.columns import fold

ODD = ["", None, "Don't 've IT'S 'sabc ''s 12ab!!'s", "ΑΣ Σ İ e\u0301 ǅ \u00a0x\u3000y", "<|endoftext|>a<|startoftext|>", "a" * 5000, "\n \t", "中文 🙂🙂 a_b"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("max_words", [1 << 22, 3])
def test_bpe_equals_the_tokenizers_library(spark, max_words):
    from tokenizers import Tokenizer

    content = bpe.load_default()
    library = Tokenizer.from_str(content)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD + ODD[2:4])], "doc_id long, text string, word int")
    encoded = bpe.encode(docs, content, decoded="back", max_words=max_words)
    again = {r.doc_id: r.decoded for r in bpe.decode(encoded, content).collect()}
    for r in encoded.collect():
        ids = library.encode((ODD + ODD[2:4])[r.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) == ids
        assert r.back == again[r.doc_id] == library.decode(ids, skip_special_tokens=False)


def test_contamination_equals_window_search(spark):
    rng = random.Random(4)
    words = [f"{c}{k}" for c in "abé" for k in range(9)]
    items = [" ".join(rng.choices(words, k=n)) for n in (3, 12, 13, 14, 40, 60)] + ["the " * 20, "", None]
    docs = [" ".join(rng.choices(words, k=30)) + ", " + " - ".join((items[k % 6].split())[: 8 + k]).upper() + " end" for k in range(40)] + ["the " * 50, "", None]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    plain = {c: c + 32 for c in range(65, 91)}
    windows = {}
    for i, item in enumerate(items):
        w = find((item or "").translate(plain))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    got = decontamination.scan(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), ["doc_id"]).collect()
    assert len(got) == len(docs)
    for r in got:
        w = find((docs[r.doc_id] or "").translate(plain))
        hit, found = set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
        assert sum(len(find(docs[r.doc_id][s.start : s.end].translate(plain))) for s in r.spans) == len(hit)


def test_url_filter_is_exact(spark):
    pages = [(k, f"http://H{k % 50}.example.net/p{k}?q", "x" * (k % 7)) for k in range(3000)]
    pages += [(9000, None, "x"), (9001, "no scheme", None), (9002, "http://a.EXAMPLE.org/es/1#f", "x"), (9003, "x://b.org", ""), (9004, "http://org/", ""),
              (9005, "http://forg/a", "")]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), F.length("html") == 3).collect()}
    assert len(got) == len(pages)
    assert all(got[k].verdict == ("block" if k % 7 == 3 else "allow") for k in range(3000))
    assert got[0].host == "h0.example.net" and got[0].path == "/p0"
    assert (got[9000].host, got[9001].path) == ("", "")
    assert [(got[k].rule, got[k].verdict) for k in (9002, 9003, 9004, 9005)] == [("example.org/es/", "block"), (None, "allow"), ("org/", "allow"), (None, "allow")]


def _labelled(spark, bad):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(20, 200))
        rows.append((i, " ".join(bad(rng, text) if i % 4 == 0 else text), int(i % 4 == 0)))
    return spark.createDataFrame([*rows, (5000, "", 0), (5001, None, 0)], "doc_id long, text string, bad int")


def _accuracy(scored, truth, threshold):
    rows = scored.join(truth.select("doc_id", "bad"), "doc_id").where(fold("doc_id", 4) == 2).collect()
    return sum((r.score >= threshold) == bool(r.bad) for r in rows) / len(rows)


def test_toxicity_finds_unseen_spellings(spark):
    docs = _labelled(spark, lambda rng, text: [*text[:10], "dumbhead" + rng.choice(["s", "ed", "y", "xx", "ing", str(rng.random())]), *text[10:]])
    model = toxicity.train(docs, docs.select("doc_id", F.col("bad").alias("toxic")))
    assert _accuracy(toxicity.score(docs, model, ["doc_id"]), docs, toxicity.THRESHOLD) > 0.95


def test_quality_is_learnt_without_negatives(spark):
    docs = _labelled(spark, lambda rng, text: [w.upper() + "!!" for w in text])
    good = docs.where("bad = 0").select("doc_id", F.lit(1).alias("quality"))
    model = quality.train(docs, good)
    scored = quality.score(docs, model, ["doc_id"]).withColumn("score", 1 - F.col("score"))
    assert _accuracy(scored, docs, 1 - quality.THRESHOLD) > 0.95


def test_the_class_prior_needs_no_negatives():
    import numpy as np

    rng = np.random.default_rng(6)
    good, bad = (lambda n: rng.normal(0, 1, (n, 6))), (lambda n: rng.normal(1.5, 1, (n, 6)))
    for share in (0.2, 0.5, 0.9):
        mixed = np.concatenate([good(int(4000 * share)), bad(4000 - int(4000 * share))])
        assert abs(quality.estimate_prior(good(2000), mixed) - share) < 0.08


def test_no_labels_reject_no_document(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (2, None, 8), (3, "", 9)], "doc_id long, text string, score int")
    for labels in ([], [(1, 0), (2, None), (None, 1)]):
        kept = quality.drop_low_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert sorted(kept.collect()) == sorted(docs.collect())


def test_attention_windows_score_each_position_once():
    import numpy as np

    lengths = np.array([1, 31, 32, 33, 56, 57, 500])
    start, left, first = attention.cut_windows(lengths)
    seen = np.zeros(lengths.sum(), int)
    for s, n, f in zip(start, left, first):
        seen[s + f : s + min(n, attention.WINDOW)] += 1
    assert (seen == 1).all()


def test_attention_learns_a_pattern():
    import numpy as np

    ids = np.tile(np.arange(10), 300)
    x, lengths = np.roll(ids, 1), np.array([3000])
    model = attention.train(x, ids, lengths, steps=200)
    assert np.exp(model.log_probabilities(x, ids, lengths)).mean() > 0.9


def test_word_scores_ignore_the_table_size(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = _labelled(spark, lambda rng, text: text).select("doc_id", "text").limit(150)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.TOKENIZER_FILE), encoding="utf-8") as file:
        content = file.read()
    whole, part = ({r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 4)) for r in lm_scoring.score(docs, *lm_scoring.learn(docs, content, max_words=m)).collect()}
                   for m in (1 << 22, 20))
    assert whole == part and len(whole) == 150


def test_attention_learns_from_every_document(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.TOKENIZER_FILE), encoding="utf-8") as file:
        content = file.read()
    docs = spark.range(1600).select(F.col("id").alias("doc_id"), F.lit("one two three four five").alias("text"))
    last = docs.orderBy(F.desc(F.xxhash64(F.lit(5), "doc_id"))).first().doc_id
    turned = docs.withColumn("text", F.when(F.col("doc_id") == last, "five four three two one").otherwise(F.col("text")))
    a, b = (lm_scoring.learn(d, content)[0].attention.weights for d in (docs, turned))
    assert any((a[name] != b[name]).any() for name in a)


def test_roles_are_recovered(spark):
    turns = [("system", "Be brief."), ("user", "What is up?\nTell me."), ("assistant", "Nothing much."), ("user", "Really?")]
    names = {"system": "System: ", "user": "Human: ", "assistant": "AI: "}
    rows = [(k, [(r, (names[r] if (k + j) % 5 else "") + t) for j, (r, t) in enumerate(turns)]) for k in range(40)]
    labelled = spark.createDataFrame(rows, "id long, turns array<struct<role: string, text: string>>")
    model = chat_format.train(labelled)
    raw = labelled.select("id", F.array_join(F.transform("turns", lambda t: t["text"]), "\n\n").alias("transcript"))
    for r in chat_format.format_chats(raw.union(spark.createDataFrame([(99, None), (98, " \n")], raw.schema)), model).collect():
        assert [(t.role, t.text) for t in r.turns] == (turns if r.id < 50 else [])
        assert r.formatted == "".join(f"<|{t.role}|>\n{t.text}\n<|end|>\n" for t in r.turns)
