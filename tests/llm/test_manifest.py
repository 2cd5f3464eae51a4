"""The Merkle manifest against a plain Python version, on rows made up for the tests."""

import hashlib
import random
from zlib import crc32

import pytest

from refundlens.llm import merkle


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes, arity=3):
    """Root and, for every leaf, its list of (before, after)."""
    paths = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        up, members = [], []
        for s in range(0, len(nodes), arity):
            run = nodes[s : s + arity]
            for k in range(len(run)):
                for one in below[s + k]:
                    paths[one].append(("".join(run[:k]), "".join(run[k + 1 :])))
            up.append(_h(*run))
            members.append(sum(below[s : s + arity], []))
        nodes, below = up, members
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for doc, text, lang, source, n in rows:
        groups.setdefault(source, []).append((doc, _leaf(doc, source, lang, n, text), text, lang, n))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subs = {s: _tree([x[1] for x in sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for s in names}
    root, crown = _tree([subs[s][0] for s in names])
    out = []
    for s, upper in zip(names, crown):
        for (doc, leaf, text, lang, n), lower in zip(sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1])), subs[s][1]):
            path = lower + upper
            node = leaf
            if doc is not None and crc32(str(doc).encode()) % 2 == 0 and text is not None:
                node = _leaf(doc, s, lang, n, text.replace("\n", ""))
            for before, after in path:
                node = _h(before, node, after)
            out.append((doc, leaf, subs[s][0], root, _h(*(b + a for b, a in path)), node, node == root))
    return out


@pytest.mark.parametrize("rows", [0, 1, 2, 4, 130])
def test_proofs_equal_plain_python(spark, tmp_path, rows):
    rng = random.Random(rows)
    texts = ["a\nb", "", None, "é\n\n", "x" * 100_000, "plain", "\n"]
    data = [(k, rng.choice(texts), rng.choice(["en", None, ""]), rng.choice(["s"] * 6 + [None, "", "t", "ü", "S", "u1", "u2", "u3"]), k % 5 or None)
            for k in range(rows)]
    if rows > 100:
        data += [data[3], (None, "no id", None, "s", 1), (None, "no id", None, "s", 1), (data[5][0], "same id", "en", "s", 1)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, merkle.document_proofs(spark, str(tmp_path)).collect()), key=str)
    assert got == (sorted(_expected(data), key=str) if data else [])


def test_binary_trees_and_clashing_columns(spark):
    leaves = spark.createDataFrame([(k, "g", _h(str(k)), "kept") for k in range(11)], "k long, grp string, node string, i string")
    with_binary = merkle.prove(leaves, ["k"], arity=2).collect()
    assert {r.i for r in with_binary} == {"kept"}
    root, paths = _tree([_h(str(k)) for k in range(11)], 2)
    assert {r.subroot for r in with_binary} == {root}
    assert {r.k: [tuple(s) for s in r.path] for r in with_binary} == dict(enumerate(paths))
