"""Token ids of whole texts, each distinct word encoded once per worker.

A subword vocabulary splits a text at white space and between letters and punctuation before it
merges anything, so the pieces between such borders can be encoded alone and joined again without
changing an id. The name of an added token, such as ``<|endoftext|>``, gets that token's id. Corpora repeat their words, which makes a lookup per word several times faster than
encoding every text from scratch.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlens.llm import words

_B = np.arange(256, dtype=np.uint8)
_SPACE = words.WHITE_SPACE
_LETTER = ((_B >= 0x41) & (_B <= 0x5A)) | ((_B >= 0x61) & (_B <= 0x7A))
_DIGIT = (_B >= 0x30) & (_B <= 0x39)
_PUNCTUATION = (_B > 0x20) & (_B < 0x7F) & ~_LETTER & ~_DIGIT & (_B != 0x27)
_SOLID = (_B > 0x20) & (_B < 0x7F)
# The second bytes of the letters from U+00C0 to U+00FF, whose first byte is C3.
_LATIN = (_B >= 0x80) & (_B < 0xC0) & (_B != 0x97) & (_B != 0xB7)
_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_SLOTS = 1 << 21
_MOST_PIECES, _MOST_IDS = 1_500_000, 8_000_000


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering the ids of pieces seen before.

    The memory is bounded: a full store of pieces is emptied and filled anew.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        rules = json.loads(self._tokenizer.to_str())
        self._lowers = "Lowercase" in json.dumps(rules["normalizer"])
        self._drops_space = "Removed" in json.dumps(rules["pre_tokenizer"])
        self._characters = _byte_characters()
        self._names = sorted((t["content"].encode() for t in rules["added_tokens"]), key=len, reverse=True)
        self._name = re.compile(b"|".join(map(re.escape, self._names)))
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._values = np.zeros(_SLOTS, np.int32)
        self._starts, self._counts = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._pieces = self._used = 0

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids followed by ``end_id``; a null text counts as empty."""
        end = np.array([end_id], np.uint32)
        for _, _, data, offsets in words.text_chunks(texts):
            starts = self._borders(data, offsets)
            ids, counts = self._look_up(data, starts)
            places = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)].tolist()
            for a, b in zip(places[:-1], places[1:]):
                yield np.concatenate((ids[a:b], end))

    def _borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First bytes of the pieces that encode alone as they do within their text.

        The name of an added token is a piece of its own: the tokenizer takes it out before all else.
        """
        if not len(data):
            return np.zeros(0, np.int64)
        letter = _LETTER[data]
        letter[1:] |= _LATIN[data[1:]] & (data[:-1] == 0xC3)
        border = np.zeros(len(data) + 1, bool)
        border[1:-1] = (_SPACE[data[1:]] & (_SOLID[data[:-1]] | letter[:-1])
                        | _PUNCTUATION[data[1:]] & letter[:-1])
        border[offsets] = True
        raw = data.tobytes()
        if any(name in raw for name in self._names):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for found in self._name.finditer(raw, a, b):
                    border[found.start():found.end() + 1] = False
                    border[[found.start(), found.end()]] = True
        return np.flatnonzero(border[:-1])

    def _look_up(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each piece has."""
        ends = np.append(starts[1:], len(data))
        hashes = words.span_hashes(data, starts, ends, lower=False)
        if self._pieces > _MOST_PIECES or self._used > _MOST_IDS:
            self._clear()
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        found = self._values[slots]
        new = np.flatnonzero((self._keys[slots] != hashes) | (found == 0))
        if len(new):
            distinct, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            numbers = self._learn([data[a:b].tobytes().decode("utf-8", "replace")
                                   for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found[new] = numbers[back]
            self._keys[slots[at]], self._values[slots[at]] = distinct, numbers
        counts = self._counts[found]
        before = np.cumsum(counts) - counts
        total = int(counts.sum())
        return self._ids[np.repeat(self._starts[found] - before, counts) + np.arange(total)], counts

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces and store their ids; returns their numbers, from 1."""
        ids: list[list[int] | None] = [self._encode_word(p) for p in pieces]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self._tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                                add_special_tokens=False)):
            ids[i] = x.ids
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for each in ids for x in each), np.uint32, int(counts.sum()))
        numbers = np.arange(self._pieces + 1, self._pieces + 1 + len(pieces))
        while numbers[-1] >= len(self._starts):
            self._starts, self._counts = np.resize(self._starts, 2 * len(self._starts)), np.resize(
                self._counts, 2 * len(self._counts))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        self._ids[self._used:self._used + len(flat)] = flat
        self._starts[numbers] = self._used + np.cumsum(counts) - counts
        self._counts[numbers] = counts
        self._pieces += len(pieces)
        self._used += len(flat)
        return numbers.astype(np.int32)

    def _encode_word(self, piece: str) -> list[int] | None:
        """The ids of a plain word straight from the merge table; None for any other piece."""
        if not _WORD.fullmatch(piece):
            return None
        piece = piece.lower() if self._lowers else piece
        piece = piece.lstrip(" ") if self._drops_space else piece
        return [t.id for t in self._model.tokenize(piece.encode().decode("latin-1").translate(self._characters))]
