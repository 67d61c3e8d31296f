"""Words, word n-grams and their 64-bit hashes for whole Arrow batches of text.

The functions work on the UTF-8 bytes of many texts at once with numpy, so a worker spends a few
nanoseconds on each byte and never holds a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.arange(256, dtype=np.uint8)

# Bytes that separate words. Every byte of a non-ASCII character belongs to a word.
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
NOT_ALPHANUMERIC = ~(((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
                     | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_EXACT = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_LOWER = _EXACT.copy()
_LOWER[0x41:0x5B] = _EXACT[0x61:0x7B]
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, CHUNK_BYTES + 1)), np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, the same for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * powers[0, :len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1][starts])


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, row after the last, bytes, offsets.

    A null text counts as empty. A text longer than ``most`` forms a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (with the total at the end)."""
    inside = ~separators[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and each text's first word."""
    starts, ends, first = split_words(data, offsets, separators)
    return span_hashes(data, starts, ends), first


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the caller leaves out those that cross texts."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = mix(total + words[k:k + count] + np.uint64(k + 1))
    return total


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word shingles.

    A text of fewer words gives its whole word sequence as one shingle, one without words none.
    """
    for _, _, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets)
        grams = ngram_hashes(words, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                found = np.sort(grams[a:b - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield ngram_hashes(words[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
