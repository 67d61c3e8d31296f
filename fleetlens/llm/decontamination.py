"""Finding benchmark items inside documents by SimHash windows.

Every window of five words gets a 64-bit fingerprint: each bit is the majority of that bit among the
hashes of the window's words. Of each item, windows from anywhere in it are stored, so many that a text
without any of them lacks more of the item than the least similarity allows. A document that holds one
of them may hold the item. There, every window as long as the item is compared with it by the weighted
share of common five-word shingles, so nothing that is similar enough is missed, wherever it was edited.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words

SHINGLE = 5
LEAST_SIMILARITY = 0.8
MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, similarity double, text_key long"
_LANES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_FILTER_BITS = 22
_MOST_BYTES = 16 << 20


def running_sums(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 bits, how many words before each place have it, in eight 8-bit lanes a number.

    Sums may overflow into the next lane, but the difference of two sums at most 232 words apart is
    exact.
    """
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for k in range(8):
        np.cumsum((hashes >> np.uint64(k)) & _LANES, out=sums[k, 1:])
    return sums


def fingerprints(sums: np.ndarray, width: int) -> np.ndarray:
    """The fingerprint of each window of ``width`` words: the bits that more than half of them have."""
    result = np.zeros(max(0, sums.shape[1] - width), np.uint64)
    lift = _LANES * np.uint64(127 - width // 2)
    for k in range(8):
        counts = sums[k, width:] - sums[k, :-width]
        result |= (((counts + lift) & _HIGH) >> np.uint64(7)) << np.uint64(k)
    return result


@dataclasses.dataclass
class ItemIndex:
    ids: list[int | None]
    lengths: list[int]
    shingles: list[np.ndarray]  # sorted
    weights: list[np.ndarray]
    marks: np.ndarray  # the stored fingerprints, sorted
    items: np.ndarray  # the number of the item that each belongs to
    seen: np.ndarray  # whether a stored fingerprint has these low bits


def _low_bits(marks: np.ndarray) -> np.ndarray:
    return (marks & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)


def build_index(items: list[tuple[int | None, str | None]]) -> ItemIndex:
    """Index benchmark items. A shingle that several items share weighs less, as it tells them apart less."""
    ids, lengths, sets, windows = [], [], [], []
    for item_id, text in items:
        data = np.frombuffer(pc.utf8_lower(pa.scalar(text or "")).as_py().encode(), np.uint8)
        hashes, _ = words.word_hashes(data, np.array([0, len(data)]), words.NOT_ALPHANUMERIC)
        if len(hashes) < SHINGLE:
            continue
        shingles, first = np.unique(words.ngram_hashes(hashes, SHINGLE), return_index=True)
        ids.append(item_id)
        lengths.append(len(hashes))
        sets.append(shingles)
        windows.append(fingerprints(running_sums(hashes), SHINGLE)[first])
    every, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
    weights = [1 / times[np.searchsorted(every, each)] for each in sets]
    marks, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, (weight, window) in enumerate(zip(weights, windows)):
        # A similar text lacks at most this weight, so it has one of the shingles that together weigh more.
        lacking = (1 - LEAST_SIMILARITY) * weight.sum() + 1e-6
        order = np.argsort(-weight, kind="stable")
        stored = np.unique(window[order[:np.searchsorted(np.cumsum(weight[order]), lacking, side="right") + 1]])
        marks.append(stored)
        numbers.append(np.full(len(stored), number))
    marks, numbers = np.concatenate(marks), np.concatenate(numbers)
    order = np.argsort(marks, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[_low_bits(marks)] = True
    return ItemIndex(ids, lengths, sets, weights, marks[order], numbers[order], seen)


def _candidates(marks: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray]:
    """Places with a stored fingerprint, and the items it belongs to."""
    at = np.flatnonzero(index.seen[_low_bits(marks)])
    first, last = (np.searchsorted(index.marks, marks[at], side=side) for side in ("left", "right"))
    counts = last - first
    entry = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    return np.repeat(at, counts), index.items[entry]


def _best_window(hashes: np.ndarray, starts: int, index: ItemIndex, item: int) -> tuple[float, int]:
    """The highest similarity of ``item`` to a window of its length, and the first word of the first such window.

    Windows begin at the first ``starts`` words; the end of ``hashes`` may cut them short.
    """
    grams = words.ngram_hashes(hashes, SHINGLE)
    width, known, weights = index.lengths[item] - SHINGLE + 1, index.shingles[item], index.weights[item]
    found = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    common = known[found] == grams
    # A shingle counts once in a window: from the window that begins after its last occurrence before this one.
    place = np.arange(len(grams))
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    begin = np.maximum(place - width + 1, 0)
    begin[order[1:][again]] = np.maximum(begin[order[1:][again]], order[:-1][again] + 1)
    sums = []
    for value in (np.where(common, weights[found], 0), np.where(common, 0, 1)):
        steps = np.bincount(begin, value, len(grams) + 1) - np.bincount(place + 1, value, len(grams) + 1)
        sums.append(np.cumsum(steps)[:starts])
    similarity = np.round(sums[0] / (weights.sum() + sums[1]), 9)
    best = int(similarity.argmax())
    return float(similarity[best]), best


def _search(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    index = index.value
    lengths_of = np.array(index.lengths, np.int64)
    for batch in batches:
        keys, text_keys = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        rows = []
        for row, _, data, offsets in words.text_chunks(pc.utf8_lower(batch.column(1))):
            hashes, first = words.word_hashes(data, offsets, words.NOT_ALPHANUMERIC)
            places, items = _candidates(fingerprints(running_sums(hashes), SHINGLE), index)
            texts = np.searchsorted(first, places, side="right") - 1
            order = np.lexsort((places, items, texts))
            order = order[places[order] + SHINGLE <= first[texts[order] + 1]]
            places, items, texts = places[order], items[order], texts[order]
            lengths = lengths_of[items]
            # Places whose windows meet are looked at together.
            new = np.ones(len(places) + 1, bool)
            new[1:-1] = ((np.diff(texts) != 0) | (np.diff(items) != 0) | (np.diff(places) > lengths[1:]))[:len(places)]
            edges = np.flatnonzero(new).tolist() if len(places) else []
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for a, b in zip(edges[:-1], edges[1:]):
                text, item, length = int(texts[a]), int(items[a]), int(lengths[a])
                begin, end = int(first[text]), int(first[text + 1])
                low, high = max(begin, int(places[a]) - length + SHINGLE), int(places[b - 1])
                share, at = _best_window(hashes[low:min(end, high + length)], high - low + 1, index, item)
                if share >= LEAST_SIMILARITY and share > best.get((text, item), (0,))[0]:
                    best[text, item] = share, low + at - begin, min(length, end - low - at)
            rows += [(keys[row + text], index.ids[item], place, n, share, text_keys[row + text])
                     for (text, item), (share, place, n) in best.items()]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                              names=["doc_id", "item_id", "first_word", "n_words", "similarity", "text_key"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold items of ``benchmark`` (``item_id``, ``text``).

    One row for each document and item found in it: ``doc_id``, ``item_id``, the first word of the best
    window, its length, the similarity and ``text_key``, the text's ``xxhash64``. Letter case and punctuation don't count. Items of fewer than
    five words have no shingle and aren't searched for; null and empty texts hold nothing. Repeated rows
    give repeated results. Other columns are ignored.

    The benchmark is searched for in slices of at most about 16 MB of text, so that what is sent to the
    executors stays bounded; a larger benchmark takes as many passes.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-total // _MOST_BYTES))
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                         F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    found = None
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in part.orderBy("item_id", "text").collect()]))
        matches = chosen.mapInArrow(partial(_search, index=index), MATCH_SCHEMA)
        found = matches if found is None else found.union(matches)
    return found
