"""Find benchmark passages in documents with one Aho-Corasick automaton.

A document word is hit when it lies in an occurrence of any 13 consecutive
words of a benchmark item (of the whole item, if it is shorter).  Any such
window contains seven item words that start at a multiple of seven, so the
automaton holds only these anchors and stays as small as the benchmark itself.
Each text is scanned once; an anchor found is extended both ways to the full
run of equal words.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.columns import append_from_text
from refundlens.llm.textarrays import ALNUM, lower_ascii, ragged_take, span_hashes, text_blocks, word_spans

WINDOW_WORDS = 13
ANCHOR_WORDS = (WINDOW_WORDS + 1) // 2
#: Share of hit words from which a document counts as contaminated: one in twenty.
CONTAMINATED_PART = 20
#: The automaton is sent to every executor, so the benchmark's size is checked first.
MAX_BENCHMARK_CHARS = 50_000_000

_FOUND = (("n_words", "long"), ("n_hit", "long"), ("item_ids", "array<string>"), ("spans", "array<struct<start: int, end: int>>"))


@dataclass
class Benchmark:
    automaton: ahocorasick.Automaton
    ids: list[str | None]
    words: list[np.ndarray]


def _joined(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[str, np.ndarray]:
    """The words of a block with single spaces around them and a line break between rows, and where each word starts."""
    length = ends - starts
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.cumsum(length + 1) - length + 2 * row
    out = np.full(int(at[-1] + length[-1]) + 1 if len(at) else 0, 32, np.uint8)
    out[np.repeat(at - (np.cumsum(length) - length), length) + np.arange(length.sum())] = ragged_take(codes, starts, length)
    breaks = at[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(at))]] - 2
    out[breaks] = 10
    return out.tobytes().decode("latin-1"), at


def build_automaton(ids: list[str | None], texts: list[str]) -> Benchmark:
    """Index the anchors of every item; texts without words are left out."""
    anchors: dict[str, list[tuple[int, int]]] = defaultdict(list)
    kept, words = [], []
    for item, text in zip(ids, texts):
        for _, codes, rows in text_blocks(pa.array([text])):
            codes = lower_ascii(codes)
            starts, ends, _ = word_spans(ALNUM[codes], rows)
            if len(starts) == 0:
                continue
            size = ANCHOR_WORDS if len(starts) >= WINDOW_WORDS else len(starts)
            pieces = [codes[a:b].tobytes().decode("latin-1") for a, b in zip(starts, ends)]
            for k in range(0, len(pieces) - size + 1, size):
                anchors[f" {' '.join(pieces[k : k + size])} "].append((len(kept), k))
            kept.append(item)
            words.append(span_hashes(codes, starts, ends))
    automaton = ahocorasick.Automaton()
    for anchor, places in anchors.items():
        automaton.add_word(anchor, (anchor.count(" ") - 1, places))
    if anchors:
        automaton.make_automaton()
    return Benchmark(automaton, kept, words)


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def find_passages(column: pa.Array, bench: Benchmark) -> list[pa.Array]:
    """Number of words and of hit words, item ids and character spans of the hits of every text."""
    n_words, n_hit, items, spans = [], [], [], []
    for _, codes, rows in text_blocks(column):
        low = lower_ascii(codes)
        starts, ends, first = word_spans(ALNUM[low], rows)
        hit = np.zeros(len(starts) + 1, np.int64)
        found: dict[int, set[int]] = defaultdict(set)
        if len(starts) and len(bench.automaton):
            words = span_hashes(low, starts, ends)
            text, at = _joined(low, starts, ends, first)
            done: dict[tuple[int, int], int] = {}
            for end, (size, places) in bench.automaton.iter(text):
                last = int(np.searchsorted(at, end)) - 1
                word = last - size + 1
                row = int(np.searchsorted(first, word, "right")) - 1
                for item, k in places:
                    if done.get((item, word - k), -1) > word:
                        continue
                    own = bench.words[item]
                    ahead = _equal_run(words[word : first[row + 1]], own[k:])
                    back = _equal_run(words[first[row] : word][::-1], own[:k][::-1])
                    done[item, word - k] = word + ahead
                    if ahead + back >= min(WINDOW_WORDS, len(own)):
                        hit[word - back] += 1
                        hit[word + ahead] -= 1
                        found[row].add(item)
        inside = np.cumsum(hit[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(inside)])
        n_words.append(np.diff(first))
        n_hit.append(total[first[1:]] - total[first[:-1]])
        for row in range(len(rows) - 1):
            if row not in found:
                items.append([])
                spans.append([])
                continue
            lo, hi = first[row], first[row + 1]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], inside[lo:hi], [0]])))
            chars = np.concatenate([[0], np.cumsum((codes[rows[row] : rows[row + 1]] & 0xC0) != 0x80)])
            items.append(sorted({bench.ids[i] for i in found[row] if bench.ids[i] is not None}))
            spans.append([{"start": int(chars[starts[lo + a] - rows[row]]), "end": int(chars[ends[lo + b - 1] - rows[row]])}
                          for a, b in zip(edge[::2], edge[1::2])])
    flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_hit)]
    return [pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64()), pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def scan(docs: DataFrame, benchmark: DataFrame, keep: list[str], prefix: str = "") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``prefix`` goes before the names of the new columns.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``.  Null
    and empty texts have no words.  ``item_ids`` are distinct and sorted as
    strings; an item without id marks words but is not listed.  ``spans`` are
    character offsets in the original text.  A document is contaminated when at
    least one in twenty of its words is hit.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; scan it in parts of at most {MAX_BENCHMARK_CHARS}")
    rows = items.collect()
    bench = docs.sparkSession.sparkContext.broadcast(build_automaton([r[0] for r in rows], [r[1] for r in rows]))
    found = append_from_text(docs, lambda column: find_passages(column, bench.value),
                             ", ".join(f"`{prefix}{name}` {kind}" for name, kind in _FOUND), keep)
    hit, words = F.col(f"`{prefix}n_hit`"), F.col(f"`{prefix}n_words`")
    return found.withColumn(f"{prefix}contaminated", (hit > 0) & (CONTAMINATED_PART * hit >= words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns kept."""
    verdict = scan(docs, benchmark, docs.columns, "__found_")
    return verdict.where("not __found_contaminated").select(*(F.col(f"`{c}`") for c in docs.columns))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark contamination of every document: counts, a digest of the items found, and the verdict."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
