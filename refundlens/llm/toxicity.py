"""Toxicity from character n-grams: subword vectors averaged into a linear softmax.

Every n-gram of a word (word ends included) has a vector; the vectors of a
short passage are averaged and a linear softmax tells toxic from clean.
Vectors and softmax are trained jointly.  A misspelt or inflected insult shares
most n-grams with known ones, so it needs no training example of its own.  A
document is as toxic as its most toxic passage, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.columns import append_from_text
from refundlens.llm.textarrays import VISIBLE, lower_ascii, ragged_take, span_hashes, text_blocks, word_spans
from refundlens.llm.training import held_out, lowest_hashes, texts_of

THRESHOLD = 0.3
#: Most labelled documents fetched to fit the model, for each class.
SAMPLE_ROWS = 4_000
PASSAGE_WORDS = 3
GRAMS = (3, 4, 5, 6)
BUCKETS, WIDTH = 1 << 18, 8
#: N-grams of fewer training texts have no weight: they would only tell these texts apart.
LEAST_TEXTS = 5
#: Texts of average toxicity added to those of every n-gram before its log odds are taken.
PRIOR_TEXTS = 100
#: Share of the toxic texts in the training loss.
TOXIC_SHARE = 0.3
#: Vectors begin at this multiple of their n-gram's log odds.
FIRST_MARGIN = 3.0
RATE = 0.03

_MIX = np.uint32(2654435761)


def subwords(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the given words, and the index of the word each belongs to.

    A word stands between two marks, so its first and last n-grams differ from inner ones.
    """
    size = ends - starts + 2
    word = np.repeat(np.arange(len(size)), size)
    total = len(word)
    line = np.full(total + max(GRAMS), 32, np.uint8)
    at = np.cumsum(size) - size
    inner = np.ones(total, bool)
    inner[at] = inner[at + size - 1] = False
    line[:total][inner] = codes[np.arange(total)[inner] - np.repeat(at + 1 - starts, size)[inner]]
    left = np.repeat(at + size, size) - np.arange(total)
    buckets, owner = [], []
    value = np.zeros(total, np.uint32)
    for k in range(max(GRAMS)):
        value = (value ^ line[k : k + total]) * _MIX
        if k + 1 in GRAMS:
            fits = left > k
            h = value[fits]
            buckets.append(((h ^ (h >> np.uint32(15))) * _MIX) >> np.uint32(14))
            owner.append(word[fits])
    return np.concatenate(buckets), np.concatenate(owner)


@dataclass
class Passages:
    """Texts cut into passages of words, with the n-grams of each distinct word held once."""

    texts: int
    word: np.ndarray  # distinct word of every place
    begin: np.ndarray  # first place of every passage
    text: np.ndarray  # text of every passage
    hashes: np.ndarray  # distinct words
    buckets: np.ndarray  # n-grams of the distinct words, word by word
    size: np.ndarray  # n-grams of each distinct word

    def sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the weights of all n-grams of every passage, and how many these are."""
        owner = np.repeat(np.arange(len(self.size)), self.size)
        each = np.bincount(owner, weights[self.buckets], len(self.size))
        return np.add.reduceat(each[self.word], self.begin), np.add.reduceat(self.size[self.word], self.begin)


def passages(column: pa.Array) -> Iterator[Passages]:
    """Blocks of texts, cut every few words."""
    for _, codes, rows in text_blocks(column):
        codes = lower_ascii(codes)
        starts, ends, first = word_spans(VISIBLE[codes], rows)
        count = np.diff(first)
        pieces = -(-count // PASSAGE_WORDS)
        text = np.repeat(np.arange(len(count)), pieces)
        begin = first[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PASSAGE_WORDS
        hashes, one, word = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        buckets, owner = subwords(codes, starts[one], ends[one]) if len(one) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        order = np.argsort(owner, kind="stable")
        yield Passages(len(count), word.astype(np.int32), begin, text, hashes, buckets[order], np.bincount(owner, minlength=len(one)))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # softmax margin of every bucket's vector
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the most toxic passage; an empty text has the probability of an empty passage."""
        out = []
        for block in passages(column):
            margin = np.full(block.texts, -np.inf)
            if len(block.text):
                total, many = block.sums(self.weights)
                np.maximum.at(margin, block.text, total / many)
            out.append(np.where(np.isinf(margin), 0, margin) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out) if out else np.zeros(0), -30, 30)))


def _texts_with(block: Passages, toxic: np.ndarray) -> np.ndarray:
    """Clean and toxic texts of a block that hold each n-gram."""
    if not len(block.text):
        return np.zeros((2, BUCKETS))
    owner = np.repeat(block.text, np.diff(np.append(block.begin, len(block.word))))
    owner, words = np.divmod(np.unique(owner * len(block.size) + block.word), len(block.size))
    grams = ragged_take(block.buckets, (np.cumsum(block.size) - block.size)[words], block.size[words])
    text, gram = np.divmod(np.unique(np.repeat(owner, block.size[words]) * BUCKETS + grams), BUCKETS)
    return np.stack([np.bincount(gram[toxic[text] == kind], minlength=BUCKETS) for kind in (False, True)])


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 15, seed: int = 11) -> ToxicityModel:
    """Train n-gram vectors and softmax together on the currently most toxic passage of every text.

    The vectors start from the log odds of the texts that hold the n-gram, so
    the first passages chosen are already the telling ones.  A text takes four
    bytes a word; n-grams are kept once for each distinct word of a block.
    """
    rng = np.random.default_rng(seed)
    blocks, row, held = [], 0, np.zeros((2, BUCKETS))
    for block in passages(texts):
        blocks.append((row, block))
        held += _texts_with(block, toxic[row : row + block.texts])
        row += block.texts
    share = toxic.mean()
    odds = np.log((held[1] + PRIOR_TEXTS * share) / share) - np.log((held[0] + PRIOR_TEXTS * (1 - share)) / (1 - share))
    known = held.sum(0) >= LEAST_TEXTS
    softmax = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    apart = softmax[:, 1] - softmax[:, 0]
    vectors = rng.normal(0, 0.01, (BUCKETS, WIDTH)) + np.outer(FIRST_MARGIN * odds, apart / (apart @ apart))
    vectors = np.where(known[:, None], vectors, 0).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares, softmax_squares = np.full(BUCKETS, 1e-6, np.float32), 1e-6
    weight = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / (~toxic).sum()) * len(toxic)
    for _ in range(epochs):
        for k in rng.permutation(len(blocks)):
            row, block = blocks[k]
            if not len(block.text):
                continue
            total, many = block.sums(vectors @ (softmax[:, 1] - softmax[:, 0]))
            best = np.lexsort((total / many, block.text))
            best = best[np.append(block.text[best][1:] != block.text[best][:-1], True)]
            length = np.diff(np.append(block.begin, len(block.word)))[best]
            words = block.word[ragged_take(np.arange(len(block.word)), block.begin[best], length)]
            size = block.size[words]
            owner = np.repeat(np.repeat(np.arange(len(best)), length), size)
            grams = ragged_take(block.buckets, (np.cumsum(block.size) - block.size)[words], size)
            mean = np.stack([np.bincount(owner, vectors[grams, d], len(best)) for d in range(WIDTH)], 1) / many[best][:, None]
            z = mean @ softmax + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(best)), toxic[row + block.text[best]].astype(int)] -= 1
            p *= weight[row + block.text[best]][:, None]
            back = (p @ softmax.T / many[best][:, None]).astype(np.float32)
            used, at = np.unique(grams, return_inverse=True)
            grad = np.stack([np.bincount(at, back[owner, d], len(used)) for d in range(WIDTH)], 1)
            squares[used] += (grad**2).mean(1)
            vectors[used] -= RATE * known[used, None] * grad / np.sqrt(squares[used])[:, None]
            grad = mean.T @ p
            softmax_squares += (grad**2).mean()
            softmax -= (0.1 * grad / np.sqrt(softmax_squares)).astype(np.float32)
            bias -= (0.02 * p.mean(0)).astype(np.float32)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Fit on at most ``sample_rows`` toxic and as many clean documents, none of them held out; None if a class is missing."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sample = (lowest_hashes(known.where("toxic"), sample_rows, 3).union(lowest_hashes(known.where("not toxic"), sample_rows, 4)))
    rows = texts_of(docs, sample).select("doc_id", "toxic", "text").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = np.array(rows["toxic"], bool)
    return fit(rows["text"], toxic) if toxic.any() and not toxic.all() else None


def score(docs: DataFrame, model: ToxicityModel | None, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the probability that each text is toxic (0.5 without a model)."""
    def compute(column):
        return [pa.array(model.score(column) if model else np.full(len(column), 0.5), pa.float64())]
    return append_from_text(docs, compute, f"{name} double", keep)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
