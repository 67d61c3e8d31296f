"""Language identification from hashed subwords.

A text's features are its letters' n-grams within words, hashed into a table of embeddings. The
average embedding goes through a linear softmax; both are trained together by stochastic gradient
descent. As the classifier is linear in the average, prediction needs one table with a row of class
scores for each bucket, and a text costs one look-up per n-gram.

The score is the probability of the predicted language at a temperature fitted on texts that the
descent didn't see. ``accepted`` tells whether it reaches the threshold below which a prediction was
wrong too often on those texts.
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

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"
_SIZES = (2, 3, 4)


def _letters() -> np.ndarray:
    byte = np.arange(256)
    return ((byte >= 0x41) & (byte <= 0x5A)) | ((byte >= 0x61) & (byte <= 0x7A)) | (byte >= 0x80)


_LETTER = _letters()


def _codes() -> np.ndarray:
    """Lower-case letters as themselves and every other byte as the border of a word."""
    codes = np.where(_LETTER, np.arange(256), 1).astype(np.uint32)
    codes[0x41:0x5B] += 32
    return codes


_CODE = _codes()


def subword_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of each n-gram and the number of the text it stands in.

    N-grams cross neither texts nor words; a word's border counts as a character.
    """
    code = _CODE[data]
    inner = code != 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in _SIZES:
        count = len(code) - n + 1
        if count <= 0:
            continue
        gram = np.full(count, n, np.uint32)
        for k in range(n):
            gram = (gram ^ code[k:k + count]) * np.uint32(0x01000193)
            gram ^= gram >> np.uint32(15)
        keep = text[:count] == text[n - 1:]
        for k in range(1, n - 1):
            keep &= inner[k:k + count]
        keep &= inner[:count] | inner[n - 1:]
        yield (gram[keep] % np.uint32(buckets)).astype(np.int64), text[:count][keep]


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # buckets x languages
    bias: np.ndarray
    temperature: float
    threshold: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n, k = len(offsets) - 1, len(self.languages)
        total, count = np.zeros((n, k)), np.zeros(n)
        for bucket, text in subword_buckets(data, offsets, len(self.scores)):
            count += np.bincount(text, minlength=n)
            rows = self.scores[bucket]
            for j in range(k):
                total[:, j] += np.bincount(text, rows[:, j], n)
        return total / np.maximum(count, 1)[:, None] + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _feature_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and how often each occurs."""
    for batch in batches:
        ids, counts = [], []
        for _, _, data, offsets in words.text_chunks(batch.column(0)):
            found = [b * (len(offsets) - 1) + t for b, t in subword_buckets(data, offsets, buckets)]
            keys, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int),) * 2
            bucket, text = keys // (len(offsets) - 1), keys % (len(offsets) - 1)
            order = np.argsort(text, kind="stable")
            places = np.searchsorted(text[order], np.arange(len(offsets))).tolist()
            for a, b in zip(places[:-1], places[1:]):
                ids.append(bucket[order[a:b]].astype(np.int32))
                counts.append(times[order[a:b]].astype(np.float32))
        yield pa.record_batch([batch.column(1), pa.array(ids, pa.list_(pa.int32())),
                               pa.array(counts, pa.list_(pa.float32()))], names=["lang", "ids", "counts"])


def train(labelled: DataFrame, most_rows: int = 2000, buckets: int = 1 << 16, width: int = 16, epochs: int = 5,
          rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit a model on at most ``most_rows`` distinct texts of ``labelled`` (``text``, ``lang``), not null.

    A fifth of them sets the temperature and the threshold.
    Without any row the model knows no language and predicts ``und`` for every text.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = distinct_sample(rows.where("text IS NOT NULL AND lang IS NOT NULL"), "text", most_rows)
    found = rows.mapInArrow(partial(_feature_counts, buckets=buckets),
                                            "lang string, ids array<int>, counts array<float>").toArrow()
    langs = found.column("lang").to_pylist()
    ids = [np.asarray(x.values, np.int64) for x in found.column("ids")]
    shares = [np.asarray(x.values, np.float64) for x in found.column("counts")]
    keep = [i for i in range(len(langs)) if len(ids[i])]
    languages = sorted({langs[i] for i in keep})
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0), 1.0, 1.0)
    random = np.random.default_rng(seed)
    order = sorted(keep, key=lambda i: (langs[i], len(ids[i]), int(ids[i].sum())))  # tasks may return in any order
    order = [order[i] for i in random.permutation(len(order))]
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    answer = {x: j for j, x in enumerate(languages)}
    embedding = random.normal(0, 1 / width, (buckets, width))
    classes, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        for step, i in enumerate(random.permutation(len(fitted))):
            i = fitted[i]
            share = shares[i] / shares[i].sum()
            now = rate * (1 - (epoch * len(fitted) + step) / (epochs * len(fitted)))
            hidden = share @ embedding[ids[i]]
            error = _softmax(hidden @ classes + bias)
            error[answer[langs[i]]] -= 1
            back = classes @ error
            classes -= now * np.outer(hidden, error)
            bias -= now * error
            embedding[ids[i]] -= now * 20 * share[:, None] * back  # a share is small: a larger step for the table
    scores = embedding @ classes
    if not held:
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    logits = np.array([shares[i] / shares[i].sum() @ scores[ids[i]] + bias for i in held])
    truth = np.array([answer[langs[i]] for i in held])
    grid = np.geomspace(0.05, 20, 60)
    temperature = float(min(grid, key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth]
                                                        + 1e-12).mean()))
    sure = _softmax(logits / temperature)
    best, right = sure.max(axis=1), sure.argmax(axis=1) == truth
    # The lowest score from which on at least 95 of 100 predictions are right.
    down = np.argsort(-best, kind="stable")
    good = np.flatnonzero(np.cumsum(right[down]) >= 0.95 * np.arange(1, len(down) + 1))
    return LanguageModel(languages, scores, bias, temperature, float(best[down[good[-1]]]) if len(good) else 1.0)


def _predict(batches: Iterator[pa.RecordBatch], model, text_at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in batches:
        langs, scores, accepted = [], [], []
        has_letter = batch.column(text_at + 1).to_numpy(zero_copy_only=False)
        for a, b, data, offsets in words.text_chunks(batch.column(text_at)):
            known = has_letter[a:b] & bool(model.languages)
            sure = np.zeros((len(known), max(1, len(model.languages))))
            if known.any():
                sure = _softmax(model.logits(data, offsets) / model.temperature)
            answers = np.array([*model.languages, UNDETERMINED], object)
            langs.extend(answers[np.where(known, sure.argmax(axis=1), len(model.languages))])
            scores.append(np.where(known, sure.max(axis=1), 0.0))
            accepted.append(known & (sure.max(axis=1) >= model.threshold))
        new = [pa.array(langs, pa.string()), *(pa.array(np.concatenate(x) if x else []).cast(k) for x, k in
                                               ((scores, pa.float64()), (accepted, pa.bool_())))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:text_at], *new],
                                         names=names)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str | F.Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted`` for ``text``.

    A text that is null or has no letter is ``und`` with score 0 and isn't accepted. The model, of a
    size fixed by its parameters, is sent to every executor.
    """
    text = F.col("text").cast("string")
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    chosen = docs.select(*keep, text.alias("text_to_classify"), has_letter.alias("text_has_letter"))
    result = chosen.drop("text_to_classify", "text_has_letter").schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("accepted", "boolean")):
        result = result.add(name, kind)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    run = partial(_predict, model=sent, text_at=len(keep), names=result.names)
    return chosen.mapInArrow(run, result)
