"""Token alignment between two tokenizers: which tokens of one stand for which of the other.

Both tokenizers split the same bytes (a space and the text), so byte offsets are their common ruler.
Where a token of each ends at the same offset, the text is cut. Cuts are found by divide and conquer:
a cut near the middle of an interval, located by bisecting the other tokenizer's ends, splits it into
halves that are treated alike; an interval without a cut inside is a group of tokens that belong
together. All intervals of a batch of texts are halved at the same time.

The tokens that end at a cut are linked. How often each pair of ids is linked in the whole corpus
tells a token's usual partner from a chance one. Linked tokens end in the same bytes, so one is the end
of the other, and there are no more such pairs than both vocabularies have characters: the table of
pair counts is bounded, however large the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import session
from fleetlens.llm.shared import written
from fleetlens.llm.tokens import _byte_characters

_MOST_WORDS, _MOST_CODES = 250_000, 4_000_000  # remembered by a worker
_WORDS_A_TEXT = 64
_TEXTS_AT_ONCE = 128  # an encoded text takes many times its own size
_PORTION = 1_000_000  # bytes of texts looked up at a time
_FOUND = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"
_TO_JOIN = re.compile(r"^ |\s(?: |$)")


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions in ``ends_a`` of the offsets where tokens of both end, in ascending order.

    Both arrays ascend strictly. ``bounds`` holds the positions in ``ends_a`` of cuts known beforehand,
    such as ends of texts; the last token's is among them. The intervals between them are halved at
    shared cuts until none is left inside; the search for a cut widens from the middle, twice as far
    each time.
    """
    cuts = [bounds]
    low = np.concatenate(([0], bounds[:-1] + 1)) if len(bounds) else bounds
    high = bounds  # an interval's own last token ends at a cut; those before it are searched
    reach = np.zeros(len(low), np.int64)
    while True:
        open_ = low < high
        low, high, reach = low[open_], high[open_], reach[open_]
        if not len(low):
            return np.sort(np.concatenate(cuts))
        middle = (low + high - 1) // 2
        first, last = np.maximum(low, middle - reach), np.minimum(high - 1, middle + reach)
        count = last - first + 1
        owner = np.repeat(np.arange(len(low)), count)
        probe = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
        place = np.searchsorted(ends_b, ends_a[probe])
        hit = ends_b[np.minimum(place, len(ends_b) - 1)] == ends_a[probe]
        owner, probe = owner[hit], probe[hit]
        nearest = np.lexsort((np.abs(probe - middle[owner]), owner))
        owner, at = np.unique(owner[nearest], return_index=True)
        cut = probe[nearest][at]
        cuts.append(cut)
        rest = np.ones(len(low), bool)
        rest[owner] = False
        rest &= (first > low) | (last < high - 1)  # else it has no cut inside: a group
        fresh = np.zeros(2 * len(cut), np.int64)
        low, high, reach = (np.concatenate((low[owner], cut + 1, low[rest])),
                            np.concatenate((cut, high[owner], high[rest])),
                            np.concatenate((fresh, 2 * reach[rest] + 1)))


def _in_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, marks: int) -> np.ndarray:
    """The ids of A and B in turns, group by group; a group's last ids are raised to tell the mark after them.

    ``marks`` is the distance between an id with a comma, with ``|`` (A to B) and with ``;`` (to the next group).
    """
    size_a, size_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    codes = np.empty(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.repeat(cuts_b + 1 - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(cuts_a + 1, size_b)
    codes[place_a], codes[place_b] = a, b
    codes[place_a[cuts_a]] += marks
    codes[place_b[cuts_b]] += 2 * marks
    return codes


class _Store:
    """An array that grows at its end."""

    def __init__(self):
        self.used, self._values = 0, np.zeros(1 << 16, np.int64)

    def add(self, values: np.ndarray) -> None:
        while self.used + len(values) > len(self._values):
            self._values = np.resize(self._values, 2 * len(self._values))
        self._values[self.used:self.used + len(values)] = values
        self.used += len(values)

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The values of all spans, one after another."""
        return self._values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._values[at]


class Aligner:
    """Aligns texts encoded by a byte-level tokenizer file (A) and a sentencepiece model (B).

    Neither may join a character and a space after it in one token, so a text's groups are those of its
    words. New words are encoded and aligned as texts of many words, and remembered. Names of special
    tokens inside a text are plain text.
    """

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(file_a), sentencepiece.SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True
        code = {c: b for b, c in _byte_characters().items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁", x) for x in pieces):
            raise ValueError(f"{file_b} has pieces that reach over a space")
        self.bytes_a = [bytes(code[c] for c in t) if all(c in code for c in t) else t.encode() for t in names]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(pieces)]
        self._lengths = [np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b)]
        self._marks = max(len(names), len(pieces))
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(self._marks)]
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._codes, self._links = _Store(), _Store()
        # For each word: where its codes and links start, how many there are, its tokens, and whether it aligns.
        self._facts = [_Store() for _ in range(6)]
        self._learn_texts([["a", ""]])  # a lone space at a text's end

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if not w[-1:].isspace()]
        texts = ([plain[i:i + _WORDS_A_TEXT] for i in range(0, len(plain), _WORDS_A_TEXT)]
                 + [[w] for w in words if w[-1:].isspace()])
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            self._learn_texts(texts[i:i + _TEXTS_AT_ONCE])

    def _learn_texts(self, texts: list[list[str]]) -> None:
        """Encode, align and remember the words of each text; all words are new."""
        joined = [" ".join(words) for words in texts]
        ids_a = [x.ids for x in self.a.encode_batch_fast([" " + t for t in joined], add_special_tokens=False)]
        ids_b = self.b.encode(joined, num_threads=1)
        good, alone = [], []
        for k, text in enumerate(joined):
            same = all(b"".join(map(known.__getitem__, ids)) == b" " + text.encode()
                       for known, ids in ((self.bytes_a, ids_a[k]), (self.bytes_b, ids_b[k])))
            if same:
                good.append(k)
            elif len(texts[k]) > 1:
                alone += [[w] for w in texts[k]]
            else:
                self._remember(texts[k], *[np.zeros(1, np.int64)] * 5, np.ones(1, np.int64))
        a, b = (np.array([i for k in good for i in ids[k]], np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        cuts_a = shared_cuts(ends_a, ends_b, np.cumsum([len(ids_a[k]) for k in good], dtype=np.int64) - 1)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        words = [w for k in good for w in texts[k]]
        borders = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
        in_a, in_b, groups = (np.searchsorted(x, borders, "right") for x in (ends_a, ends_b, ends_a[cuts_a]))
        codes, links = self._codes.used + in_a + in_b, self._links.used + groups
        self._codes.add(_in_groups(a, b, cuts_a, cuts_b, self._marks))
        self._links.add(a[cuts_a] * len(self.bytes_b) + b[cuts_b])
        self._remember(words, codes[:-1], links[:-1], np.diff(groups), np.diff(in_a), np.diff(in_b),
                       np.zeros(len(words), np.int64))
        if alone:
            self._learn_texts(alone)

    def _remember(self, words: list[str], *facts: np.ndarray) -> None:
        self._known.update(zip(words, range(self._facts[0].used, self._facts[0].used + len(words))))
        for store, values in zip(self._facts, facts):
            store.add(values)

    @staticmethod
    def _words(text: str | None) -> list[str]:
        """The text's words between single spaces; other white space belongs to the word after it."""
        parts = text.split(" ") if text else []
        if not text or not _TO_JOIN.search(text):
            return parts
        words, held = [], []
        for part in parts:
            held.append(part)
            if part and not part[-1].isspace():
                words.append(" ".join(held))
                held = []
        return words + [" ".join(held)] if held else words

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: tokens of A and of B, groups, links, the groups' hash, and the links themselves.

        A link is one number, A's id times the size of B's vocabulary plus B's id.
        """
        split = [self._words(t) for t in texts]
        new = set().union(*split) - self._known.keys()
        if len(self._known) + len(new) > _MOST_WORDS or self._codes.used > _MOST_CODES:
            self._clear()
            new = set().union(*split) - self._known.keys()
        self._learn(sorted(new))
        first = np.cumsum([0, *map(len, split)])
        at = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, int(first[-1]))
        codes, links, groups, n_a, n_b, bad = (store[at] for store in self._facts)
        totals = [np.diff(np.append(0, np.cumsum(x))[first]).tolist() for x in (n_a, n_b, groups, bad)]
        codes, links = self._codes.spans(codes, n_a + n_b), self._links.spans(links, groups)
        code = link = 0
        for n_a, n_b, n, bad in zip(*totals):
            own, linked = codes[code:code + n_a + n_b], links[link:link + n]
            code, link = code + n_a + n_b, link + n
            yield (0, 0, 0, 0, "", linked[:0]) if bad or not n else (n_a, n_b, n, n, self._digest(own), linked)

    def _digest(self, codes: np.ndarray) -> str:
        """Hash of the ids written one after another, each with the mark behind it, without the last mark."""
        found = hashlib.sha256()
        for at in range(0, len(codes), _PORTION):
            text = "".join(map(self._written.__getitem__, codes[at:at + _PORTION].tolist()))
            found.update((text if at + _PORTION < len(codes) else text[:-1]).encode())
        return found.hexdigest()


_aligner = lru_cache(maxsize=1)(Aligner)  # a worker keeps its words from task to task, until the links are counted


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in runs of bounded size; a longer text stands alone."""
    start = used = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if used and used + size > _PORTION:
            yield texts.slice(start, i - start).to_pylist()
            start, used = i, 0
        used += size
    yield texts.slice(start).to_pylist()


def _align(batches: Iterator[pa.RecordBatch], file_a: str, file_b: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(file_a, file_b)
    for batch in batches:
        at = 0
        for texts in _portions(batch.column(0)):
            *numbers, digests, links = zip(*aligner.align(texts)) if texts else [[]] * 6
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, links)]), pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *links])))
            kept = batch.slice(at, len(texts)).columns[1:]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in numbers),
                                              pa.array(digests, pa.string()), lists], names=names)
            at += len(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each link occurs in the batches of a task."""
    _aligner.cache_clear()
    links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        links, back = np.unique(np.concatenate((links, new)), return_inverse=True)
        counts = np.bincount(back, np.concatenate((counts, n)), len(links)).astype(np.int64)
    yield pa.record_batch([pa.array(links), pa.array(counts)], names=["link", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], table, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Replace each row's links (its last column) by ``n_best`` and ``count_sum``."""
    _aligner.cache_clear()
    links, counts, best = table.value
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        at = np.searchsorted(links, column.flatten().to_numpy())
        places = column.offsets.to_numpy() - column.offsets[0].as_py()
        totals = [np.diff(np.concatenate(([0], np.cumsum(x[at])))[places]) for x in (best, counts)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, totals)], names=names)


def align(docs: DataFrame, file_a: str, file_b: str, keep: list[str]) -> DataFrame:
    """Align the tokens of every text, with the columns ``keep`` of ``docs``.

    ``file_a`` is a byte-level tokenizer file, ``file_b`` a sentencepiece model that puts a space before
    each text; every executor needs both. Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``groups_sha256``, ``n_best`` (links that are the most frequent ones of their B id in the corpus, ties
    included) and ``count_sum`` (corpus-wide counts, summed over the links). Null and empty texts, and
    texts that the tokens of A or B don't give back byte by byte, have zeros and an empty hash. Repeated
    rows count once for each row.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    first = _with(docs.select(*keep).schema, _FOUND)
    found = written(docs.select(F.col("text").cast("string").alias("text_to_align"), *keep).mapInArrow(
        partial(_align, file_a=file_a, file_b=file_b, names=first.names), first), "token-links")
    counts = (found.select("links").mapInArrow(_count, "link long, n long").groupBy("link")
              .agg(F.sum("n").alias("n")).orderBy("link").toArrow())
    links, n = counts.column("link").to_numpy(), counts.column("n").to_numpy()
    size = _pieces(file_b)
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, links % size, n)
    table = spark.sparkContext.broadcast((links, n, (n == highest[links % size]).astype(np.int64)))
    result = _with(StructType(first.fields[:-1]), "n_best long, count_sum long")
    return found.mapInArrow(partial(_weigh, table=table, names=result.names), result)


def _with(schema: StructType, more: str) -> StructType:
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def _pieces(model_file: str) -> int:
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=model_file).vocab_size()
