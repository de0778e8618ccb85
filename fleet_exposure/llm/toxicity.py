"""Scoring the toxicity of texts by their character n-grams.

A logistic classifier is trained on labelled texts. Its features are the
n-grams that occur in a text, whatever their number, each scaled by its naive
Bayes log-count ratio: how much more often toxic texts hold it than others.
The n-grams are hashed to ``2**HASH_BITS`` buckets; the buckets whose ratio is
best supported become features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.session import ensure_checkpoint_dir

ORDERS = (4, 5, 6)
HASH_BITS = 22
FEATURES = 30_000
FEWEST_TEXTS = 5
MOST_TEXTS = 10_000  # labelled texts to learn from
_FACTOR, _MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def ngram_buckets(text: str, slice_chars: int = 1 << 20) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text in lower case, an array per order and slice of a long text."""
    text = f" {text.lower()} "
    for start in range(0, len(text), slice_chars):
        part = text[start : start + slice_chars + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        value = np.zeros(len(codes), np.uint32)
        for n in range(1, min(max(ORDERS), len(codes)) + 1):
            value = value[: len(codes) - n + 1] * _FACTOR + codes[n - 1 :]
            if n in ORDERS:
                yield (value * _MIX) >> np.uint32(32 - HASH_BITS)


class ToxicityModel:
    """Weights of the hashed n-grams; ``score`` is the probability that a text is toxic."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets, self.weights, self.bias = buckets, weights, bias
        self._number = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_number": None}  # the lookup table is rebuilt where it is used

    def features(self, text: str) -> np.ndarray:
        """Numbers of the features that occur in the text."""
        if self._number is None:
            self._number = np.zeros(1 << HASH_BITS, np.uint16 if len(self.buckets) < 1 << 16 else np.uint32)
            self._number[self.buckets] = np.arange(1, len(self.buckets) + 1)
        found = [n[n > 0] for n in (self._number[b] for b in ngram_buckets(text))]
        return np.unique(np.concatenate(found)).astype(np.int64) - 1 if found else np.zeros(0, np.int64)

    def score(self, text: str) -> float:
        x = self.bias + float(self.weights[self.features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def log_count_ratios(toxic: np.ndarray, other: np.ndarray, toxic_texts: int, other_texts: int) -> np.ndarray:
    """Log of the smoothed share of toxic texts with a feature over that of the others."""
    return np.log((toxic + 1) / (toxic_texts + 2)) - np.log((other + 1) / (other_texts + 2))


def fit_logistic(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1e-4, steps: int = 200
) -> tuple[np.ndarray, float]:
    """Weights (already times the ratios) and bias that minimise the penalised logistic loss.

    ``rows`` lists the features of each text. Accelerated gradient descent;
    the step follows from a bound on the curvature.
    """
    sizes = np.array([len(r) for r in rows])
    column, row = np.concatenate([*rows, np.zeros(0, np.int64)]), np.repeat(np.arange(len(rows)), sizes)
    value, n = ratios[column], max(len(rows), 1)
    # Power iteration for the largest eigenvalue of the features' second moments.
    v = np.ones(len(ratios) + 1)
    for _ in range(20):
        xv = np.bincount(row, value * v[column], len(rows)) + v[-1]
        u = np.append(np.bincount(column, value * xv[row], len(ratios)), xv.sum())
        largest = float(np.linalg.norm(u))
        v = u / max(largest, 1e-12)
    rate = 1 / (0.3 * largest / n + penalty)
    w, ahead = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for k in range(steps):
        x = np.bincount(row, value * ahead[column], len(rows)) + ahead[-1]
        off = (1 / (1 + np.exp(-np.clip(x, -500, 500))) - labels) / n
        slope = np.append(np.bincount(column, value * off[row], len(ratios)) + penalty * ahead[:-1], off.sum())
        following = ahead - rate * slope
        ahead = following + k / (k + 3) * (following - w)
        w = following
    return w[:-1] * ratios, float(w[-1])


def _count_texts(labelled: DataFrame) -> DataFrame:
    """Per bucket, the toxic and the other texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << HASH_BITS), np.int32)
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"].to_pylist(), strict=True):
                seen = np.concatenate([np.zeros(0, np.uint32), *ngram_buckets(text.as_py())])
                totals[int(toxic), np.unique(seen)] += 1
        bucket = np.flatnonzero(totals.any(0))
        for start in range(0, len(bucket), 100_000):
            some = bucket[start : start + 100_000]
            yield pa.record_batch({"bucket": some, "other": totals[0, some], "toxic": totals[1, some]})

    counts = labelled.mapInArrow(count, "bucket long, other int, toxic int")
    return counts.groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def train_toxicity(labelled: DataFrame, most_texts: int = MOST_TEXTS) -> ToxicityModel:
    """Fit the classifier on rows (text, toxic) with label 0 or 1.

    At most ``most_texts`` labelled texts are used, picked by the hash of
    their text; that bounds what the driver receives: the features of those
    texts. Rows without a label are left out, null texts count as empty.
    Without a single toxic and other text every score is the share of toxic
    ones.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
    )
    picked = rows.orderBy(F.xxhash64("text"), "toxic").limit(most_texts).repartition(12).checkpoint()
    texts = {r["toxic"]: r["n"] for r in picked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    other, toxic = texts.get(0, 0), texts.get(1, 0)
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("other") + 1) / F.lit(other + 2))
    supported = _count_texts(picked).where(F.col("toxic") + F.col("other") >= FEWEST_TEXTS)
    strength = F.abs(ratio) * F.sqrt(F.least(F.col("toxic") + F.col("other"), F.lit(toxic + 1)))
    best = supported.orderBy(F.desc(strength), "bucket").limit(FEATURES).toPandas().sort_values("bucket")
    ratios = log_count_ratios(best["toxic"].to_numpy(float), best["other"].to_numpy(float), toxic, other)
    model = ToxicityModel(best["bucket"].to_numpy(np.int64), ratios, 0.0)

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()).astype(np.int32).tobytes() for t in column], pa.binary())

    found = picked.select(features("text").alias("features"), "toxic").toArrow()
    lists = [np.frombuffer(f, np.int32).astype(np.int64) for f in found["features"].to_pylist()]
    if toxic and other:
        weights, bias = fit_logistic(lists, found["toxic"].to_numpy().astype(float), ratios)
    else:
        weights, bias = np.zeros(len(ratios)), float(np.log((toxic + 1e-3) / (other + 1e-3)))
    return ToxicityModel(model.buckets, weights, bias)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(F.coalesce(text, F.lit("")))
