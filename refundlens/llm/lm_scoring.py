"""Score documents by a self-attention language model and by word frequencies.

Everything is learnt from all training documents.  Each distinct word is cut
into subword ids once, which gives the ids' counts.  The attention model is
fitted in rounds: groups of documents improve the same weights side by side,
and the next round starts from the mean of what they found.  Documents are scored in
overlapping windows, each id once.  A word's probability is the mean of what
attention gives its ids and of the word's share of the training tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from refundlens.llm import attention
from refundlens.llm.columns import fold
from refundlens.llm.textarrays import VISIBLE, lower_ascii, ragged_take, span_hashes, text_blocks, word_spans
from refundlens.llm.word_table import MAX_WORDS, WordIds, find, frequent, gather
from refundlens.session import materialize, parallelism, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END = "<|endoftext|>"
#: Training documents are those outside this fold.
FOLDS, HELD_OUT = 10, 0
#: Rounds of training, each on another part of the documents.
ROUNDS = 8
#: Ids of the documents that improve the weights in one group, over all rounds.
GROUP_IDS = 1 << 23
#: Windows that training reads at least; fewer than that are read again and again.
LEAST_WINDOWS = 192_000
#: Added to every count.
SMOOTHING = 0.1
#: Weight of the attention model; the rest goes to a word's share of the training tokens.
ATTENTION_SHARE = 0.5


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _subwords(words: list[str], content: str) -> list[np.ndarray]:
    """Ids of words that follow a space."""
    return [np.array(e.ids, np.uint32) for e in _tokenizer(content).encode_batch_fast([" " + w for w in words], add_special_tokens=False)]


def _blocks(column: pa.Array):
    for _, codes, rows in text_blocks(column):
        codes = lower_ascii(codes)
        starts, ends, first = word_spans(VISIBLE[codes], rows)
        yield codes, starts, ends, span_hashes(codes, starts, ends), first


def _text(codes: np.ndarray, start: int, end: int) -> str:
    return codes[start:end].tobytes().decode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[int, str] = {}
        parts = []
        for codes, starts, ends, hashes, _ in _blocks(batch.column(0)):
            values, at, n = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((values, n))
            for h, k in zip(values.tolist(), at.tolist()):
                if h not in words:
                    words[h] = _text(codes, starts[k], ends[k])
        values, at = np.unique(np.concatenate([v for v, _ in parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([c for _, c in parts] or [np.zeros(0)]), len(values)).astype(np.int64)
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array([words[h] for h in values.tolist()], pa.string()), pa.array(n)],
                              names=["hash", "word", "n"])


def _cut(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [i.tobytes() for i in _subwords(batch.column(1).to_pylist(), content)]
        yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)], names=["hash", "ids", "n"])


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.frombuffer(i, np.uint32) for i in batch.column(0).to_pylist()]
        n = np.bincount(np.concatenate(ids or [np.zeros(0, np.int64)]).astype(np.int64), np.repeat(np.array(batch.column(1)), [len(i) for i in ids]))
        used = np.flatnonzero(n)
        yield pa.record_batch([pa.array(used), pa.array(n[used].astype(np.int64))], names=["id", "n"])


@dataclass
class LanguageModel:
    """What scoring needs: counted words with their ids, totals, classes and weights."""

    words: WordIds
    tokens: int
    distinct: int
    texts: int
    end: int
    classes: np.ndarray
    within: np.ndarray
    attention: attention.AttentionModel
    tokenizer: str

    @property
    def kind(self) -> str:
        """The type in which ids are packed."""
        return "uint16" if len(self.classes) <= 1 << 16 else "uint32"

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))

    def ids(self, codes, starts, ends, hashes, at, known) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words of a block, and how many each word has; unknown words are cut here, each once."""
        sizes = np.where(known, self.words.sizes[at] if len(self.words.sizes) else 0, 0)
        begin = np.where(known, self.words.starts[at] if len(self.words.starts) else 0, 0).astype(np.int64)
        table = self.words.ids
        if not known.all():
            _, first, back = np.unique(hashes[~known], return_index=True, return_inverse=True)
            cut = _subwords([_text(codes, starts[k], ends[k]) for k in np.flatnonzero(~known)[first]], self.tokenizer)
            length = np.array([len(c) for c in cut])
            sizes[~known] = length[back]
            begin[~known] = (np.cumsum(length) - length)[back]
            extra = np.concatenate(cut)
            out = np.zeros(int(sizes.sum()), np.int64)
            mine = np.repeat(known, sizes)
            out[mine] = ragged_take(table, begin[known], sizes[known])
            out[~mine] = ragged_take(extra, begin[~known], sizes[~known])
            return out, sizes
        return ragged_take(table, begin, sizes).astype(np.int64), sizes

    def sequences(self, codes, starts, ends, hashes, first, at, known) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each closed by the end id, their lengths, and the ids of each token."""
        ids, sizes = self.ids(codes, starts, ends, hashes, at, known)
        total = np.concatenate([[0], np.cumsum(sizes)])[first]
        return np.insert(ids, total[1:], self.end), np.diff(total) + 1, np.insert(sizes, first[1:], 1)

    def log_probability(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token: attention over its ids, mixed with its share ``counts`` of the training tokens.

        Where the count is 0, this is the part of attention alone.
        """
        y = self.classes[ids]
        begin = np.cumsum(lengths) - lengths
        x = np.concatenate([[0], y[:-1]])
        x[begin] = self.classes[self.end]
        each = self.attention.log_probabilities(x, y, lengths) + self.within[ids]
        spelt = np.add.reduceat(each.astype(np.float64), np.cumsum(sizes) - sizes)
        spelt += np.log(ATTENTION_SHARE)
        with np.errstate(divide="ignore"):
            whole = np.log((1 - ATTENTION_SHARE) * counts / max(1, self.tokens))
        return np.logaddexp(spelt, whole) / np.log(10)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    for batch in batches:
        n_tokens, n_known, base, score, missing = [], [], [], [], []
        for codes, starts, ends, hashes, first in _blocks(batch.column(0)):
            at, known = find(model.words.hashes, hashes)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            counts = np.where(known, model.words.counts[at] if len(at) and len(model.words.counts) else 0, 0)
            n_tokens.append(np.diff(first) + 1)
            n_known.append(np.bincount(owner, known, len(first) - 1).astype(np.int64) + (model.texts > 0))
            base.append(np.bincount(owner, model.base(counts), len(first) - 1) + model.base(np.array(model.texts)))
            ids, lengths, sizes = model.sequences(codes, starts, ends, hashes, first, at, known)
            each = model.log_probability(ids, lengths, sizes, np.insert(counts, first[1:], model.texts))
            score.append(np.add.reduceat(each, first[:-1] + np.arange(len(first) - 1)))
            if len(model.words.hashes) < model.distinct - 1:
                words = np.delete(each, first[1:] + np.arange(len(first) - 1))
                missing += [[{"hash": h, "spelt": p} for h, p in zip(hashes[a:b][~known[a:b]].view(np.int64).tolist(), words[a:b][~known[a:b]].tolist())]
                            for a, b in zip(first[:-1], first[1:])]
            else:
                missing += [None] * (len(first) - 1)
        join = lambda parts, kind: pa.array(np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind))
        yield pa.record_batch([*batch.columns[1:], join(n_tokens, np.int64), join(n_known, np.int64), join(base, np.float64), join(score, np.float64),
                               pa.array(missing, pa.list_(pa.struct([("hash", pa.int64()), ("spelt", pa.float64())])))], names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "missing"])


def _encode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The subword ids of every text, closed by the end id, packed as 32-bit integers, or 16-bit ones for a small vocabulary."""
    model: LanguageModel = shared.value
    for batch in batches:
        packed = []
        for block in _blocks(batch.column(1)):
            ids, lengths, _ = model.sequences(*block, *find(model.words.hashes, block[3]))
            ids, ends = ids.astype(model.kind), np.cumsum(lengths)
            packed += [ids[end - n : end].tobytes() for n, end in zip(lengths, ends)]
        yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["doc", "ids"])


def _neighbours(batches: Iterator[pa.RecordBatch], kind: str, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(place) * 2 * attention.NEIGHBOURS, np.int64)
    for batch in batches:
        attention.count_neighbours(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), place, counts)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


#: Weights are added up as integers of this scale, so their mean does not depend on the order.
_SCALE = 1e7


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.reshape(-1) for w in weights.values()])


def _improver(model: attention.AttentionModel, classes: np.ndarray, end: int, kind: str, number: int, passes: int):
    """A function that improves ``model`` on one group of documents and returns its weights times the number of ids."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("ids", "ascending")])
        texts = table.column("ids").to_pylist()
        lengths = np.array([len(t) for t in texts]) // np.dtype(kind).itemsize
        y = classes[np.frombuffer(b"".join(texts), kind)]
        x = np.concatenate([[0], y[:-1]])
        x[np.cumsum(lengths) - lengths] = classes[end]
        better = attention.improve(model, x, y, lengths, passes, number / ROUNDS, 1 / ROUNDS, number)
        total = np.round(_flat(better.weights).astype(np.float64) * _SCALE).astype(np.int64) * len(y)
        return pa.table({"place": np.arange(len(total)), "total": total, "n": np.full(len(total), len(y))})

    return run


def fit_attention(encoded: DataFrame, classes: np.ndarray, counts: np.ndarray, end: int, kind: str) -> attention.AttentionModel:
    """The attention model learnt from all texts of ``encoded`` (``doc``, ``ids``), whose ids occur ``counts`` times."""
    total = int(counts.sum())
    groups = max(1, -(-total // GROUP_IDS))
    windows = total // attention.WINDOW + int(counts[end])
    passes = max(1, -(-LEAST_WINDOWS // max(1, windows)))
    dealt = encoded.withColumn("round", F.pmod(F.xxhash64("doc"), F.lit(ROUNDS))).withColumn("part", F.pmod(F.hash("doc"), F.lit(groups)))
    model = attention.untrained(np.bincount(classes, counts, attention.CLASSES))
    for number in range(ROUNDS):
        improved = (dealt.where(F.col("round") == number).select("part", "doc", "ids").repartition(4 * parallelism(encoded.sparkSession), "part").groupBy("part")
                    .applyInArrow(_improver(model, classes, end, kind, number, passes), "place long, total long, n long"))
        mean = improved.groupBy("place").agg((F.sum("total") / F.sum("n") / _SCALE).alias("mean")).orderBy("place").toArrow().column("mean").to_numpy()
        if len(mean):
            cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
            model = attention.AttentionModel({name: part.astype(np.float32).reshape(w.shape)
                                              for (name, w), part in zip(model.weights.items(), np.split(mean, cuts))})
    return model


def learn(docs: DataFrame, tokenizer: str, max_words: int = MAX_WORDS) -> tuple[LanguageModel, DataFrame]:
    """The model learnt from ``docs`` (``doc_id``, ``text``), and the table of all their words with counts."""
    ship_package(docs.sparkSession)
    counted = docs.select("text").mapInArrow(_count, "hash long, word string, n long").groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
    words = materialize(counted.mapInArrow(partial(_cut, content=tokenizer), "hash long, ids binary, n long"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = docs.count()
    vocabulary, end = _tokenizer(tokenizer).get_vocab_size(), _tokenizer(tokenizer).token_to_id(END)
    table = gather(frequent(words, max_words)[0], vocabulary, counted=True)
    counts = np.zeros(vocabulary, np.int64)
    found = words.select("ids", "n").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    counts[end] += texts

    model = LanguageModel(table, tokens + texts, distinct + (texts > 0), texts, end, np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.float32), None, tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    encoded = materialize(docs.select(F.xxhash64("doc_id").alias("doc"), "text").mapInArrow(partial(_encode, shared=shared), "doc long, ids binary"))
    shared.destroy()
    near = (encoded.select("ids").mapInArrow(partial(_neighbours, kind=model.kind, place=attention.neighbour_places(counts)), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").cast("float").alias("n")).select(F.col("cell").cast("int"), "n").toArrow())
    model.classes = attention.group_ids(counts, near.column("cell").to_numpy(), near.column("n").to_numpy())
    smoothed = counts + SMOOTHING
    model.within = np.log(smoothed / np.bincount(model.classes, smoothed, attention.CLASSES)[model.classes]).astype(np.float32)
    model.attention = fit_attention(encoded, model.classes, counts, end, model.kind)
    return model, words


def score(docs: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (``doc_id``, ``text``), by word counts and by the attention model.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``base_score`` and ``score``.  Words too rare for
    the table that tasks hold get their counts by a join.  Null and empty texts have only the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("row", T.LongType())]
    fields += T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, missing array<struct<hash: long, spelt: double>>").fields
    scored = docs.select("text", "doc_id", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(partial(_score, shared=shared), T.StructType(fields))
    if len(model.words.hashes) == model.distinct - (model.texts > 0):
        return scored.drop("row", "missing")
    scored = materialize(scored)
    share = (1 - ATTENTION_SHARE) / max(1, model.tokens)
    rest = (scored.dropDuplicates(["row"]).select("row", F.inline("missing")).join(words.select("hash", "n"), "hash").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + SMOOTHING) - F.log10(F.lit(SMOOTHING))).alias("gain"),
                 F.sum(F.log10(F.pow(F.lit(10.0), "spelt") + F.col("n") * share) - F.col("spelt")).alias("mixed")))
    return (scored.join(rest, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score")))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model, words = learn(docs.where(~held_out), tokenizer)
    return score(docs, model, words).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                            F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
