"""A quality classifier: naive Bayes features in a support vector machine.

A text's features tell which n-grams occur in it: n-grams of characters, n-grams of character shapes
(any lower-case letter, any capital, any digit, else the character itself), and repetition patterns
of neighbouring words. Each indicator is scaled by the logarithm of how much more often good texts
have it than bad ones, and a linear hinge-loss model is fitted to the scaled features by dual
coordinate descent. A logistic curve, fitted on texts that the descent didn't see, turns the margin
into a probability.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.shared import distinct_sample

BUCKETS = 1 << 18
_CHARACTERS, _SHAPES, _WORDS = 3, 5, 4


def _shapes() -> np.ndarray:
    shape = np.arange(256, dtype=np.uint32)
    shape[0x61:0x7B] = shape[0x80:] = ord("a")
    shape[0x41:0x5B] = ord("A")
    shape[0x30:0x3A] = ord("0")
    return shape


_SHAPE, _BYTE = _shapes(), np.arange(256, dtype=np.uint32)


def _ngrams(codes: np.ndarray, text: np.ndarray, n: int, kind: int) -> np.ndarray:
    """Text number and bucket of each n-gram that lies within one text, as one integer."""
    count = max(0, len(codes) - n + 1)
    gram = np.full(count, kind, np.uint32)
    for k in range(n):
        gram = (gram ^ codes[k:k + count]) * np.uint32(0x01000193)
        gram ^= gram >> np.uint32(15)
    keys = text[:count] * BUCKETS + gram % np.uint32(BUCKETS)
    return keys[text[:count] == text[n - 1:]] if count else keys


def _repeats(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, which of the few words before it in its text are the same, as a bit pattern."""
    hashes, first = words.word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pattern = np.zeros(len(hashes), np.uint32)
    for k in range(1, _WORDS + 1):
        pattern[k:] |= ((hashes[k:] == hashes[:-k]) & (text[k:] == text[:-k])).astype(np.uint32) << np.uint32(k)
    return pattern, text


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of the texts: each text's number and the bucket."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pattern, word_text = _repeats(data, offsets)
    keys = np.sort(np.concatenate([_ngrams(_BYTE[data], text, _CHARACTERS, 1), _ngrams(_SHAPE[data], text, _SHAPES, 2),
                                   _ngrams(pattern, word_text, 3, 3)]))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys // BUCKETS, keys % BUCKETS


@dataclasses.dataclass
class QualityModel:
    weights: np.ndarray  # for each bucket
    bias: float
    slope: float
    shift: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, bucket = features(data, offsets)
        n = len(offsets) - 1
        size = np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))
        margin = np.bincount(text, self.weights[bucket], n) / size + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, data, offsets in words.text_chunks(batch.column(0)):
            text, bucket = features(data, offsets)
            places = np.searchsorted(text, np.arange(len(offsets))).tolist()
            found.extend(bucket[a:b].astype(np.int32) for a, b in zip(places[:-1], places[1:]))
        yield pa.record_batch([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["label", "ids"])


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: np.ndarray, epochs: int,
             random: np.random.Generator) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; returns weights of indicators and the bias."""
    weights, bias = np.zeros(len(ratio)), 0.0
    values = [ratio[x] / np.sqrt(max(1, len(x))) for x in rows]
    norm = np.array([v @ v + 1 for v in values]) + 0.5 / cost
    dual = np.zeros(len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = labels[i] * (values[i] @ weights[rows[i]] + bias) - 1 + dual[i] * 0.5 / cost[i]
            new = max(0.0, dual[i] - gradient / norm[i])
            if new != dual[i]:
                step = (new - dual[i]) * labels[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * ratio, bias


def train(labelled: DataFrame, most_rows: int = 4000, epochs: int = 15, cost: float = 1.0, seed: int = 7
          ) -> QualityModel:
    """Fit a model on at most ``most_rows`` distinct texts of ``labelled`` (``text``, ``label`` 0 or 1).

    Rows with a null label are left out; a null text counts as empty. A quarter of the texts sets the
    logistic curve. With one class only, or no rows, every text gets the score 1 (or 0 if all labels
    are 0), as nothing tells it apart.
    """
    rows = labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                           F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    found = distinct_sample(rows, "text", most_rows).mapInArrow(_extract, "label int, ids array<int>").toArrow()
    label = found.column("label").to_numpy()
    ids = [np.asarray(x.values, np.int64) for x in found.column("ids")]
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, -30.0 if len(label) and not label[0] else 30.0)
    order = sorted(range(len(ids)), key=lambda i: (int(label[i]), len(ids[i]), int(ids[i].sum())))
    random = np.random.default_rng(seed)
    order = [order[i] for i in random.permutation(len(order))]
    held, fitted = order[:len(order) // 4], order[len(order) // 4:]
    sign = np.where(label == 1, 1.0, -1.0)
    had = [1 + np.bincount(np.concatenate([np.zeros(0, int), *(ids[i] for i in fitted if label[i] == c)]),
                           minlength=BUCKETS) for c in (0, 1)]
    ratio = np.log(had[1] / had[1].sum()) - np.log(had[0] / had[0].sum())
    share = np.array([max(1, sum(label[i] == c for i in fitted)) for c in (0, 1)]) / len(fitted)
    costs = cost / (2 * share[label[fitted]])
    weights, bias = _descend([ids[i] for i in fitted], sign[fitted], ratio, costs, epochs, random)
    check = held if len(set(label[held].tolist())) == 2 else order
    margin = np.array([weights[ids[i]].sum() / np.sqrt(max(1, len(ids[i]))) + bias for i in check])
    slope, shift = _logistic(margin, (label[check] == 1).astype(float))
    return QualityModel(weights, bias, slope, shift)


def _logistic(margin: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and labels, by Newton's method."""
    good, n = truth.sum(), len(truth)
    target = np.where(truth == 1, (good + 1) / (good + 2), 1 / (n - good + 2))
    x = np.stack([margin, np.ones(n)], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at -= np.clip(change, -5, 5)
    return float(at[0]), float(at[1])


def _predict(batches: Iterator[pa.RecordBatch], model, text_at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.value.scores(data, offsets) for _, _, data, offsets in words.text_chunks(batch.column(text_at))]
        new = pa.array(np.concatenate(scores) if scores else np.zeros(0))
        yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != text_at), new], names=names)


def predict(docs: DataFrame, model: QualityModel, keep: list[str | F.Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``score``, the probability that ``text`` is good.

    Null and empty texts get the score of a text without features. The model, of fixed size, is sent
    to every executor.
    """
    chosen = docs.select(*keep, F.col("text").cast("string").alias("text_to_classify"))
    result = chosen.drop("text_to_classify").schema.add("score", "double")
    run = partial(_predict, model=docs.sparkSession.sparkContext.broadcast(model), text_at=len(keep),
                  names=result.names)
    return chosen.mapInArrow(run, result)
