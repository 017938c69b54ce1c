"""A toxicity classifier: a small convolutional network over words.

Words and their beginnings are hashed to a fixed number of buckets, each with a vector; a
word's vector is the sum of both, so inflected forms share a part.  Filters of several
widths slide over a text's word vectors, and each keeps its highest value anywhere in the
text, so one insult counts as much in a long text as in a short one.  A logistic layer
turns these values into a score.

Training learns from every label.  Each round is one pass over the labelled texts: every task
goes on from the shared weights by itself, and the changes are averaged.  Scoring reads every text once and shuffles nothing.  Scores know nothing of a
text's language.  How high a score must be to flag a text is calibrated for each language on
labels kept from training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from farpoint.llm import hashing
from farpoint.workspace import temporary_table

BUCKET_BITS = 16
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8

#: Bytes of a word's beginning.
STEM_BYTES = 6

#: Training ends after so many rounds in which the log loss of a text kept from it didn't fall by ``LEAST_GAIN`` in all.
PATIENCE = 3
LEAST_GAIN = 0.002

#: Labelled texts that learn together before their changes are averaged with those of others.
PART_TEXTS = 20_000

#: Changes are summed as whole multiples of this, so that their order doesn't matter and reruns agree.
_GRAIN = 2.0 ** -24

#: Empty places after each text, so that no window reaches into the next.
_GAP = max(WIDTHS)
_EMPTY = 1 << BUCKET_BITS


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word and of its beginning, one text after the other, and where each text's words begin."""
    found = hashing.words(texts)
    sums = hashing.prefix_hashes(hashing.flat_bytes(pc.utf8_lower(texts))[0])
    stems = hashing.range_hashes(sums, found.starts, np.minimum(found.starts + STEM_BYTES, found.ends))
    both = np.stack([found.hashes, hashing.mix(stems)], axis=1)
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), found.first


def _laid_out(buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with gaps between them, and the first and last window of each; a text without words has one, over its gap."""
    lengths = np.diff(first)
    before = _GAP * np.arange(len(lengths))
    places = np.full((first[-1] + _GAP * len(lengths), 2), _EMPTY, np.int32)
    places[np.arange(first[-1]) + np.repeat(before, lengths)] = buckets
    return places, first[:-1] + before, first[:-1] + before + np.maximum(lengths, 1)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])


@dataclass
class ToxicityModel:
    """``vectors`` of the buckets, ``filters`` of each width, the output layer, and the score that flags a text by language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def windows(self, places: np.ndarray) -> np.ndarray:
        """Value of every filter at every place."""
        steps = np.concatenate([weights for own in self.filters for weights in own], axis=1)
        parts = (self.vectors[places[:, 0]] + self.vectors[places[:, 1]]) @ steps
        values = np.zeros((len(places), FILTERS * len(WIDTHS)), np.float32)
        at = 0
        for k, width in enumerate(WIDTHS):
            for step in range(width):
                values[:len(places) - step, k * FILTERS:(k + 1) * FILTERS] += parts[step:, at:at + FILTERS]
                at += FILTERS
        return values

    def scores(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) == 1:
            return np.empty(0)
        places, starts, ends = _laid_out(buckets, first)
        edges = np.stack([starts, ends], axis=1).ravel()
        pooled = np.maximum(np.maximum.reduceat(self.windows(places), edges, axis=0)[::2], 0)
        return _logistic(pooled @ self.output + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(float), -30, 30)))


class _Weights:
    """All weights in one table with ``DIMENSIONS`` columns: bucket vectors first, then filters, output layer and bias.

    Adagrad: each weight's step shrinks with the squares of its own gradients.
    """

    def __init__(self, table: np.ndarray, squares: np.ndarray | None = None):
        self.table, self.squares = table, np.full_like(table, 1e-2) if squares is None else squares
        ends = np.cumsum([_EMPTY + 1, *[w * FILTERS for w in WIDTHS], FILTERS * len(WIDTHS) // DIMENSIONS, 1])
        self.ranges = [slice(a, b) for a, b in zip([0, *ends], ends, strict=False)]

    @classmethod
    def empty(cls) -> _Weights:
        return cls(np.zeros((_EMPTY + 1 + (sum(WIDTHS) + 1) * FILTERS + len(WIDTHS) * FILTERS // DIMENSIONS, DIMENSIONS), np.float32))

    def model(self) -> ToxicityModel:
        """The network on these weights, which it shares."""
        vectors, *filters, output, bias = [self.table[own] for own in self.ranges]
        return ToxicityModel(vectors, [own.reshape(-1, DIMENSIONS, FILTERS) for own in filters], output.reshape(-1), float(bias[0, 0]))

    def step(self, gradient: np.ndarray, at: np.ndarray | slice, rate: float) -> None:
        gradient = gradient.reshape(-1, DIMENSIONS)
        self.squares[at] += gradient ** 2
        self.table[at] -= rate * gradient / np.sqrt(self.squares[at])


def _start(counts: np.ndarray, sizes: np.ndarray, least_texts: int) -> _Weights:
    """Random weights; a word's first coordinate is the log ratio of its shares of toxic and other texts.

    ``counts`` has the number of other and of toxic texts with each bucket, ``sizes`` that of all such texts.
    That makes the highest windows telling ones from the start.  Words of fewer than ``least_texts`` texts have the
    vector 0, like words never seen.
    """
    random, weights = np.random.default_rng(13), _Weights.empty()
    model = weights.model()
    share = (counts + 1) / (sizes + 2)
    model.vectors[:] = random.normal(0, 0.05, model.vectors.shape)
    model.vectors[:, 0] = 0.2 * np.log(share[:, 1] / share[:, 0])
    model.vectors[(counts.sum(axis=1) < least_texts) | (np.arange(_EMPTY + 1) == _EMPTY)] = 0
    for own in model.filters:
        own[:] = random.normal(0, 0.3, own.shape)
        own[:, 0] = np.abs(own[:, 0]) + 0.2
    model.output[:] = 0.1
    weights.table[-1, 0] = np.log(sizes[1] / sizes[0])
    return weights


def _descend(weights: _Weights, texts: list[np.ndarray], toxic: np.ndarray, touches: np.ndarray, rate: float = 0.12, batch: int = 32) -> None:
    """Gradient descent on the log loss, once through the texts; ``touches`` counts the steps of each row of weights."""
    model = weights.model()
    known = (model.vectors != 0).any(axis=1)
    _, *filter_rows, output_rows, bias_row = weights.ranges
    order = np.random.default_rng(17).permutation(len(texts))
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        places, starts, ends = _laid_out(*_joined([texts[i] for i in chosen]))
        values = model.windows(places)
        peak = np.stack([s + values[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)])
        pooled = np.maximum(np.take_along_axis(values, peak, axis=0), 0)
        wrong = ((_logistic(pooled @ model.output + weights.table[-1, 0]) - toxic[chosen]) / len(chosen)).astype(np.float32)
        back = np.where(pooled > 0, wrong[:, None] * model.output, 0)
        weights.table[bias_row, 0] -= rate * float(wrong.sum())
        weights.step(pooled.T @ wrong + 1e-4 * model.output, output_rows, rate)
        touched, pulls = [], []
        for k, own in enumerate(model.filters):
            own_peak, own_back = peak[:, k * FILTERS:(k + 1) * FILTERS], back[:, k * FILTERS:(k + 1) * FILTERS]
            gradient = 1e-4 * own
            for step in range(WIDTHS[k]):
                words = places[own_peak + step]
                gradient[step] += np.einsum("tfd,tf->df", model.vectors[words].sum(axis=2), own_back)
                touched.append(words.ravel())
                pulls.append(np.repeat((own_back[:, :, None] * own[step].T).reshape(-1, DIMENSIONS), 2, axis=0))
            weights.step(gradient, filter_rows[k], rate)
        words, where = np.unique(np.concatenate(touched), return_inverse=True)
        gradient = np.zeros((len(words), DIMENSIONS), np.float32)
        np.add.at(gradient, where, np.concatenate(pulls))
        weights.step(gradient[known[words]], words[known[words]], rate)
        touches[words[known[words]]] += 1
        touches[_EMPTY + 1:] += 1


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The score from which flagging gives the best balance (F1) of toxic texts caught and texts flagged rightly.

    Each score stands for one text, or for ``texts`` texts of which ``toxic`` are toxic.
    """
    order = np.argsort(-scores, kind="stable")
    ranked, caught = scores[order], np.cumsum(toxic[order])
    f1 = 2 * caught / (np.cumsum(np.ones(len(order)) if texts is None else texts[order]) + toxic.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores are flagged together
    at = int(f1.argmax())
    return float((ranked[at] + ranked[min(at + 1, len(ranked) - 1)]) / 2)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
        label_column: str = "toxic", rounds: int = 60, least_texts: int = 3, least_of_language: int = 20) -> ToxicityModel:
    """Train on all texts whose label is 1 (toxic) or 0; other labels and null texts are left out.

    A fifth of the texts, chosen by a hash of the id so that reruns agree, is kept from training: it ends the training in
    time and sets the thresholds.  A language with fewer than ``least_of_language`` toxic texts in that part, and a null or
    unknown one, gets the threshold of all languages.
    Without texts of both classes there is nothing to learn: every score is then the smoothed share of toxic ones.
    """
    usable = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
              .dropDuplicates(["_id"]))
    texts = (docs.select(F.col(id_column).alias("_id"), F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
             .where("text is not null"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                buckets, first = word_buckets(part.column("text"))
                words = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((4 * first).astype(np.int32)),
                                                                            pa.py_buffer(buckets.astype(np.uint16))])
                yield pa.RecordBatch.from_arrays([*part.columns[:2], words], names=["_id", "lang", "words"])

    # The buckets take less room than the texts where the join has to move them.  Labels grow with the texts, so they are never broadcast.
    id_type = texts.schema["_id"].dataType.simpleString()
    labelled = (texts.mapInArrow(gather, f"_id {id_type}, lang string, words binary").join(usable.hint("merge"), "_id")
                .select(F.xxhash64("_id", F.lit(3)).alias("rank"), "lang", "label", "words")
                .withColumn("kept", F.pmod("rank", F.lit(5)) == 0).sortWithinPartitions("rank", F.length("words"), "label"))
    with temporary_table(labelled, "toxicity-labels") as rows:
        return _learn(rows.coalesce(-(-rows.count() // PART_TEXTS) or 1), rounds, least_texts, least_of_language)


def _learn(texts: DataFrame, rounds: int, least_texts: int, least_of_language: int) -> ToxicityModel:
    """The trained model with its thresholds."""
    sizes = np.zeros((2, 2))
    for kept, label, n in texts.groupBy("kept", "label").count().collect():  # four numbers
        sizes[int(kept), label] = n
    if not sizes.sum(axis=0).all():
        model = _Weights.empty().model()
        model.bias = float(np.log((sizes[:, 1].sum() + 1) / (sizes[:, 0].sum() + 1)))
        return model
    if not sizes.all():  # too few to keep any: all texts are learned from, and judged
        learned = judged = F.lit(True)
        sizes[0] = sizes.sum(axis=0)
    else:
        learned, judged = ~F.col("kept"), F.col("kept")
    texts = texts.select("lang", "label", "words", learned.alias("learned"), judged.alias("judged"))
    model = _train(texts, _start(_text_counts(texts.where("learned")), sizes[0], least_texts), rounds)

    # Every judged text counts, under its language and under null for all; scores are rounded so that the table stays small.
    of_language = Window.partitionBy("lang")
    counts = (_score_words(texts.where("judged"), model).select(F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), "lang"))).alias("lang"),
                                                               F.round("score", 3).alias("score"), "label")
              .groupBy("lang", "score").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts"))
              .withColumn("all", F.sum("toxic").over(of_language)).where(F.col("lang").isNull() | (F.col("all") >= least_of_language)).toPandas())
    for language, own in counts.groupby("lang", dropna=False):
        threshold = best_threshold(*[own[c].to_numpy() for c in ("score", "toxic", "texts")])
        if isinstance(language, str):
            model.thresholds[language] = threshold
        else:
            model.threshold = threshold
    return model


def _word_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint16).reshape(-1, 2) for words in batch["words"].to_pylist()]


def _scores(model: ToxicityModel, texts: list[np.ndarray], at_once: int = 200) -> np.ndarray:
    return np.concatenate([model.scores(*_joined(texts[i:i + at_once])) for i in range(0, len(texts), at_once)])


def _text_counts(texts: DataFrame) -> np.ndarray:
    """The number of other and of toxic texts with each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _EMPTY + 1), np.int64)
        for batch in batches:
            for words, label in zip(_word_lists(batch), batch["label"].to_pylist(), strict=True):
                counts[label, np.unique(words)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], names=["bucket", "other", "toxic"])

    found = (texts.select("label", "words").mapInArrow(count, "bucket bigint, other bigint, toxic bigint")
             .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow())  # a row for each bucket
    counts = np.zeros((_EMPTY + 1, 2))
    counts[found["bucket"].to_numpy()] = np.column_stack([found["other"].to_numpy(), found["toxic"].to_numpy()])
    return counts


_CHANGES = [f"{kind}{i}" for kind in ("weight", "square") for i in range(DIMENSIONS)]
_LOSS = -1


def _round(shared: Callable[[], tuple[np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass: the loss of the shared weights on judged texts, and how a part's learned texts would change them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, squares = shared()
        judge, own = _Weights(table).model(), _Weights(table.copy(), squares.copy())
        touches, judged_texts, loss = np.zeros(len(table), np.int64), 0, 0.0
        for batch in batches:
            texts, toxic = _word_lists(batch), batch["label"].to_numpy() == 1
            learned, judged = (np.flatnonzero(batch[c].to_numpy(zero_copy_only=False)) for c in ("learned", "judged"))
            if len(judged):
                scores = np.clip(_scores(judge, [texts[i] for i in judged]), 1e-6, 1 - 1e-6)
                judged_texts, loss = judged_texts + len(judged), loss - np.log(np.where(toxic[judged], scores, 1 - scores)).sum()
            _descend(own, [texts[i] for i in learned], toxic[learned], touches)
        at = np.flatnonzero(touches)
        moved = np.concatenate([own.table[at] - table[at], own.squares[at] - squares[at]], axis=1).astype(float)
        yield _change_rows(at, touches[at], moved * touches[at, None])
        yield _change_rows(np.array([_LOSS]), np.array([judged_texts]), np.full((1, len(_CHANGES)), loss))
    return run


def _change_rows(rows: np.ndarray, steps: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    whole = np.rint(sums / _GRAIN).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows.astype(np.int64), steps, *whole.T)], names=["row", "steps", *_CHANGES])


def _train(texts: DataFrame, weights: _Weights, rounds: int) -> ToxicityModel:
    """Rounds of learning; the weights with the least loss on the judged texts are kept."""
    names, best, least, mark, worse = ["steps", *_CHANGES], None, np.inf, np.inf, 0
    for _ in range(rounds + 1):
        shared = texts.sparkSession.sparkContext.broadcast((weights.table, weights.squares))  # a fixed number of weights
        found = (texts.mapInArrow(_round(lambda shared=shared: shared.value), ", ".join(f"{c} bigint" for c in ["row", *names]))
                 .groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toArrow())  # a row for each bucket
        shared.unpersist()
        rows, steps = found["row"].to_numpy(), found["steps"].to_numpy()
        means = np.column_stack([found[c].to_numpy() for c in _CHANGES]) * _GRAIN / np.maximum(steps, 1)[:, None]
        loss, at = means[rows == _LOSS][0, 0], rows != _LOSS
        mark, worse = (loss, 0) if loss < mark - LEAST_GAIN else (mark, worse + 1)
        if loss < least:
            best, least = weights.table.copy(), loss
        if worse == PATIENCE:
            break
        weights.table[rows[at]] += means[at, :DIMENSIONS].astype(np.float32)
        weights.squares[rows[at]] += means[at, DIMENSIONS:].astype(np.float32)
    return _Weights(best).model()


def _score_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``lang``, ``label`` and ``score`` of texts given as their buckets."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = _scores(shared.value, _word_lists(batch))
                yield pa.RecordBatch.from_arrays([batch["lang"], batch["label"], pa.array(scores)], names=["lang", "label", "score"])

    return texts.select("lang", "label", "words").mapInArrow(judge, "lang string, label int, score double")


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Append the probability that a text is toxic.  Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    docs = docs.drop(score_column)
    names = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, text_column):
                scores = shared.value.scores(*word_buckets(part.column(text_column)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*names, score_column])

    return docs.mapInArrow(judge, StructType([*docs.schema, StructField(score_column, DoubleType())]))


def is_flagged(model: ToxicityModel, score_column: str = "score", language_column: str = "lang") -> Column:
    """Whether a score reaches the threshold of the text's language."""
    threshold = F.lit(model.threshold)
    for language, own in model.thresholds.items():
        threshold = F.when(F.col(language_column) == language, own).otherwise(threshold)
    return F.col(score_column) >= threshold
