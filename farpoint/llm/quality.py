"""A text quality classifier: Naive Bayes features for a support vector machine.

A text is the set of its n-grams, hashed to a fixed number of features.  Each feature is
scaled by the log ratio of its smoothed counts in good and bad texts.  A linear hinge-loss
model on these features is then fitted by dual coordinate descent, and its margin is mapped
to a probability.  Fitting takes a bounded sample of labels; scoring reads every text once
and shuffles nothing.

N-grams are words, pairs of words, runs of four characters and marks for a word repeated
two, three or five times in a row, so layout, symbols and repetition count as well as
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from farpoint.llm import hashing

FEATURE_BITS = 18


def text_features(texts: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, one text after the other, and where each text's begin."""
    data, texts_at = hashing.flat_bytes(texts)
    found = hashing.words(texts)
    word_text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    pair = np.flatnonzero(word_text[1:] == word_text[:-1]) if len(word_text) else word_text
    h = found.hashes
    pairs = np.where(h[pair] == h[pair + 1], hashing.mix(np.uint64([13])), hashing.mix(h[pair] * np.uint64(3) + h[pair + 1]))
    again = h[1:] == h[:-1]
    again &= word_text[1:] == word_text[:-1]
    thrice = np.flatnonzero(again[1:] & again[:-1])
    often = np.flatnonzero(again[3:] & again[2:-1] & again[1:-2] & again[:-3])
    marks = np.repeat(np.array([17, 19], np.uint64), [len(thrice), len(often)])
    # Characters by their class: letters and digits stand for their kind, symbols for themselves.
    kind = _KINDS[data]
    runs = np.zeros(max(0, len(kind) - 3), np.uint64)
    for k in range(4):
        runs = runs * np.uint64(256) + kind[k:k + len(runs)]
    run_text = np.searchsorted(texts_at, np.arange(len(runs)), side="right") - 1
    inside = np.arange(len(runs)) + 4 <= texts_at[run_text + 1]
    inside[1:] &= runs[1:] != runs[:-1]
    owner = np.concatenate([word_text, word_text[pair], word_text[thrice], word_text[often], run_text[inside]])
    feature = np.concatenate([h, pairs, hashing.mix(marks), hashing.mix(runs[inside] + np.uint64(23))])
    feature >>= np.uint64(64 - bits)
    both = np.unique((owner.astype(np.int64) << bits) | feature.astype(np.int64))
    return both & ((1 << bits) - 1), np.searchsorted(both, np.arange(len(texts) + 1) << bits)


_KINDS = np.array([ord("é") if b >= 128 else ord("9") if chr(b).isdigit() else ord("a") if chr(b).islower()
                   else ord("A") if chr(b).isupper() else b for b in range(256)], np.uint64)


@dataclass
class QualityModel:
    """``weights`` per feature, with the class ratios folded in; a score is ``1 / (1 + exp(-(slope * margin + shift)))``."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        norm = np.sqrt(np.maximum(np.diff(first), 1))
        return (sums[first[1:]] - sums[first[:-1]]) / norm + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*text_features(texts)) + self.shift, -30, 30)))


def _log_ratios(sets: list[np.ndarray], good: np.ndarray, smoothing: float) -> np.ndarray:
    """Log ratio of each feature's share among good texts to its share among bad texts."""
    shares = []
    for side in (False, True):
        own = [s for s, g in zip(sets, good, strict=True) if g == side]
        counts = np.bincount(np.concatenate(own), minlength=1 << FEATURE_BITS) + smoothing
        shares.append(counts / counts.sum())
    return np.log(shares[1] / shares[0])


def _descend(rows: list[tuple[np.ndarray, float]], labels: np.ndarray, ratios: np.ndarray, cost: float,
             rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L1-loss linear support vector machine.

    One coordinate is one text's dual variable, kept in ``[0, cost]`` for its class; a
    step solves for it exactly and updates the weights.  Classes weigh the same in sum.
    """
    weights, bias = np.zeros_like(ratios), 0.0
    share = np.array([max(1, (labels == side).sum()) for side in (-1, 1)]) * 2 / len(labels)
    most = cost / np.where(labels > 0, share[1], share[0])
    dual = np.zeros(len(rows))
    square = np.array([(ratios[f] ** 2).sum() / max(1, len(f)) + 1 for f, _ in rows])
    random = np.random.default_rng(1)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(rows)):
            features, norm = rows[i]
            scaled = ratios[features] / norm
            gradient = labels[i] * (weights[features] @ scaled + bias) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * labels[i]
                weights[features] += step * scaled
                bias += step
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3 * cost:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton's method with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_rows: int = 12_000, cost: float = 1.0, rounds: int = 20,
        smoothing: float = 1.0) -> QualityModel:
    """Fit the classifier on texts whose label is 1 (good) or 0 (bad); other labels and null texts are left out.

    It learns from about ``max_rows`` labels at most, chosen by a hash of the id so that
    reruns agree.  Only these labels travel to the texts, so no text is shuffled.  A fifth
    of them is kept from the support vector machine for the calibration of scores.
    Without texts of both classes there is nothing to learn: every score is then the
    smoothed share of good ones.
    """
    usable = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < round(share * 1_000_000)).dropDuplicates(["_id"])
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), "_id").select("label", "text"))  # at most about max_rows labels

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                features, first = text_features(part.column("text"))
                sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("label"), sets], names=["label", "features"])

    sample = rows.mapInArrow(gather, "label int, features array<int>").toArrow().combine_chunks()
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    sets = [x.values.to_numpy() for x in sample["features"]]
    order = np.lexsort(([len(s) for s in sets], [int(s.sum()) for s in sets]))  # not by arrival
    good, sets = good[order], [sets[i] for i in order]
    kept = np.arange(len(sets)) % 5 == 0
    if len(set(good[~kept])) < 2 or len(set(good[kept])) < 2:
        kept[:] = False
    learned = [s for s, k in zip(sets, kept, strict=True) if not k]
    ratios = _log_ratios(learned, good[~kept], smoothing)
    weights, bias = _descend([(s, np.sqrt(max(1, len(s)))) for s in learned], np.where(good[~kept], 1.0, -1.0), ratios, cost, rounds)
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    judged = kept if kept.any() else ~kept
    own = [s for s, j in zip(sets, judged, strict=True) if j]
    margins = model.margins(np.concatenate(own), np.cumsum([0] + [len(s) for s in own]))
    model.slope, model.shift = _calibrate(margins, good[judged])
    return model


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Append the probability that a text is good.  Null and empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    docs = docs.drop(score_column)
    names = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, text_column):
                scores = shared.value.scores(part.column(text_column))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*names, score_column])

    return docs.mapInArrow(judge, StructType([*docs.schema, StructField(score_column, DoubleType())]))


def held_out(id_column: str, folds: int = 5) -> Column:
    """Rows never learned from: a fixed fifth by the checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0
