"""Text quality learned from good examples and unlabelled text.

Trusted good documents are the positives; the web text around them is a mixture of good and bad in an estimated
proportion.  The classifier minimises the non-negative unbiased risk: the loss on unlabelled text as negatives, less
what the positives hidden in it contribute, never below zero.  No document is ever taken as an example of bad text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.sampling import chosen, fold

#: Kinds of characters whose pairs are counted; all other characters, those beyond ASCII among them, are of a last kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?", "'\"()-", "#$%&*@^~", "|<>{}[]=+_/\\`")
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _signs in enumerate(KINDS):
    _KIND[list(_signs.encode())] = _i
WIDTH = len(KINDS) + 1
FEATURES = WIDTH * WIDTH + 6


def features(text: str | None) -> np.ndarray:
    """Shares of character pairs by kind, repetition of words and lines, and length, of the whole text."""
    data = (text or "").encode("utf-8", "replace")
    kinds = _KIND[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(WIDTH) + kinds[1:], minlength=WIDTH * WIDTH) / max(1, len(kinds) - 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    again = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    more = [np.sqrt(again), distinct, distinct * np.log1p(n) / 5, len(set(lines)) / len(lines), np.log1p(len(data)) / 10, len(data) / n / 20]
    return np.concatenate([np.sqrt(pairs), np.minimum(more, 3)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        return 1 / (1 + np.exp(-np.clip(_forward((rows - self.mean) / self.scale, self.weights)[1], -30, 30)))


def _forward(x: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    inner, bias, outer, shift = weights
    hidden = np.maximum(x @ inner + bias, 0)
    return hidden, hidden @ outer + shift


def _minimise(good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int = 16, steps: int = 400, rate: float = 0.01) -> tuple[np.ndarray, ...]:
    """Weights by Adam.  While the risk of the negatives is below zero, the steps only bring it back up."""
    random = np.random.default_rng(6)
    x = np.vstack([good, mixed])
    is_good = np.arange(len(x)) < len(good)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        layer, out = _forward(x, tuple(weights))
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_bad = np.logaddexp(0, out)
        share = np.where(is_good, -prior / len(good), 1 / len(mixed))
        slope = share * chance
        if (share * as_bad).sum() < 0:
            slope = -slope
        else:
            slope = slope + np.where(is_good, prior / len(good) * (chance - 1), 0)
        back = np.outer(slope, weights[2]) * (layer > 0)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), layer.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def _feature_bytes(text: Column) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(t.as_py()).tobytes() for t in batch], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel | None:
    """Learn from documents labelled ``quality`` 1 and from unlabelled text.

    The share of good documents is estimated from all ``labels``.  About ``sample`` positives and twice as many
    unlabelled texts reach the driver, as features.  None if there are no positives.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    good, total = known.agg(F.coalesce(F.sum(F.col("quality").cast("long")), F.lit(0)), F.count("*")).first()
    if not good:
        return None
    positives = known.where((F.col("quality") == 1) & chosen(F.col("doc_id"), sample, good)).select("doc_id")
    texts = docs.select("doc_id", "text")
    picked = texts.where(chosen(F.col("doc_id"), sample, good)).join(positives, "doc_id", "left_semi")
    mixed = texts.where(chosen(F.concat(F.lit("mixed "), F.col("doc_id").cast("string")), 2 * sample, max(1, docs.count())))
    load = lambda df: np.array([np.frombuffer(r[0], np.float32) for r in df.select(_feature_bytes(F.col("text"))).collect()], np.float64).reshape(-1, FEATURES)
    x, u = load(picked), load(mixed)
    if not len(x) or not len(u):
        return None
    mean, scale = u.mean(axis=0), u.std(axis=0) + 1e-3
    return QualityModel(mean, scale, _minimise((x - mean) / scale, (u - mean) / scale, min(0.99, good / total)))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that each whole text is good; null counts as empty, and without a model all get 0.5."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([features(t.as_py()) for t in batch], np.float64).reshape(-1, FEATURES)
            yield pa.array(model.scores(rows) if model else np.full(len(rows), 0.5), pa.float64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)


def held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, accept: float = 0.3) -> DataFrame:
    """Scores of all documents from a model that hasn't seen fold ``held``; ``predicted`` is 1 from ``accept`` on."""
    out = lambda: F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
    model = fit_quality(docs.where(~out()), labels.where(~out()))
    scored = docs.select("doc_id", out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
