"""A quality classifier learned from trusted positives and unlabelled web text.

The model minimises the non-negative unbiased risk of positive-unlabelled
learning: trusted good documents give the positive part, a sample of the
corpus stands for everything, and the estimated share of good documents in it
(the class prior) tells how much of the unlabelled risk belongs to positives.
That share comes from the scores of positives and unlabelled texts alone.
Features are rates of bytes and simple shape measures over the whole text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.columns import append_from_text
from refundlens.llm.textarrays import VISIBLE, lower_ascii, span_hashes, text_blocks, word_spans
from refundlens.llm.training import held_out, lowest_hashes, texts_of

THRESHOLD = 0.7
#: Most documents fetched to fit the model: trusted positives, and unlabelled ones.
SAMPLE_ROWS = 12_000

_HIDDEN = 16
_LOG = logging.getLogger(__name__)


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text; an empty or null text has only zeros."""
    out = []
    for _, codes, rows in text_blocks(column):
        n = len(rows) - 1
        size = np.diff(rows)
        row = np.repeat(np.arange(n), size)
        histogram = np.bincount(row * 256 + codes, minlength=n * 256).reshape(n, 256)
        rates = histogram[:, :128] / np.maximum(size, 1)[:, None]
        low = lower_ascii(codes)
        starts, ends, first = word_spans(VISIBLE[low], rows)
        words = span_hashes(low, starts, ends)
        count = np.diff(first)
        owner = np.repeat(np.arange(n), count)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        pairs = np.unique(np.stack([owner.astype(np.uint64), words]), axis=1)[0].astype(np.int64) if len(words) else owner
        many = np.maximum(count, 1)
        shape = np.stack([
            np.bincount(owner, again, n) / many,
            np.bincount(pairs, minlength=n) / many,
            np.bincount(owner, ends - starts, n) / many / 10,
            histogram[:, 65:91].sum(1) / np.maximum(size, 1),
            histogram[:, 128:].sum(1) / np.maximum(size, 1),
            np.log1p(size) / 10,
        ], axis=1)
        out.append(np.concatenate([np.sqrt(rates), np.sqrt(shape)], axis=1))
    return np.concatenate(out).astype(np.float32) if out else np.zeros((0, 134), np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return 1 / (1 + np.exp(-np.clip(np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, seed: int = 7) -> QualityModel:
    """Minimise prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)]) for the logistic loss with a small network."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-2
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    width = p.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, _HIDDEN)), np.zeros(_HIDDEN), rng.normal(0, 0.2, _HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, batches = 0, max(1, len(u) // 512)
    for _ in range(epochs):
        for bp, bu in zip(np.array_split(rng.permutation(len(p)), batches), np.array_split(rng.permutation(len(u)), batches)):
            if not len(bp) or not len(bu):
                continue
            x = np.concatenate([p[bp], u[bu]])
            a, b, c, d = weights
            hidden = np.maximum(x @ a + b, 0)
            f = hidden @ c + d
            s = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
            soft = np.logaddexp(0, f)
            rest = soft[len(bp) :].mean() - prior * soft[: len(bp)].mean()
            down_p, down_u = -prior * s[: len(bp)] / len(bp), s[len(bp) :] / len(bu)
            up_p = prior * (s[: len(bp)] - 1) / len(bp)
            if rest >= 0:
                g = np.concatenate([up_p + down_p, down_u])
            else:  # the negative part has gone below zero, which only overfitting can do: step back
                g = -np.concatenate([down_p, down_u])
            back = np.outer(g, c) * (hidden > 0)
            grads = [x.T @ back + 1e-4 * a, back.sum(0), hidden.T @ g + 1e-4 * c, g.sum()]
            step += 1
            for k, grad in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad**2
                weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def share_of_positives(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled scores, from scores of positives that the scoring model has not seen.

    Above any threshold, the unlabelled rate divided by the positive rate is at
    least that share, and equal to it where no negative scores so high.  So the
    lowest ratio counts, with an allowance for chance at thresholds that few pass.
    """
    cuts = np.sort(positive)[::-1]
    passed = np.searchsorted(-cuts, -cuts, "right") / len(cuts)
    rate = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    doubt = np.sqrt(np.log(40) / 2 / len(cuts)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((rate + doubt) / passed)
    return float(np.clip(rate[best] / passed[best], 0.01, 0.999))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Class prior from positives and unlabelled rows alone: each half of the positives judges a model of the other half.

    A single positive says nothing about it and gives one half.
    """
    if len(positive) < 2:
        return 0.5
    found = []
    for half in (0, 1):
        model = fit(positive[half::2], unlabelled, 0.5, epochs=20)
        found.append(share_of_positives(model.score(positive[1 - half :: 2]), model.score(unlabelled)))
    return float(np.mean(found))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` trusted positives and as many unlabelled documents, none of them held out.

    Labels of bad documents are not read: the class prior is estimated from
    the same two samples.  Without any positive there is no model.
    """
    known = labels.where(~held_out())
    positive = lowest_hashes(known.where("quality = 1").select("doc_id").distinct(), sample_rows, 1).withColumn("trusted", F.lit(True))
    anything = lowest_hashes(docs.where(~held_out()).select("doc_id"), sample_rows, 2).withColumn("trusted", F.lit(False))
    sample = texts_of(docs, positive.union(anything))
    vectors = append_from_text(sample, lambda column: [pa.array([x.tobytes() for x in features(column)], pa.binary())],
                               "x binary", ["trusted"]).toPandas()
    x = np.stack([np.frombuffer(v, np.float32) for v in vectors["x"]]) if len(vectors) else np.zeros((0, 1), np.float32)
    trusted = vectors["trusted"].to_numpy(bool)
    if not trusted.any() or trusted.all():
        return None
    return fit(x[trusted], x[~trusted], estimate_prior(x[trusted], x[~trusted]))


def score(docs: DataFrame, model: QualityModel | None, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the probability that each text is good (0.5 without a model)."""
    def compute(column):
        return [pa.array(model.score(features(column)) if model else np.full(len(column), 0.5), pa.float64())]
    return append_from_text(docs, compute, f"{name} double", keep)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores at least 0.7.  Empty and null texts are scored like others.

    Labels without a single good document give no ground to reject anything: all rows stay, with a warning.
    """
    model = train(docs, labels)
    if model is None:
        _LOG.warning("no document is labelled good: the quality filter keeps all documents")
        return docs
    scored = score(docs, model, docs.columns, "__quality")
    return scored.where(F.col("__quality") >= THRESHOLD).drop("__quality")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
