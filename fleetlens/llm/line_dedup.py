"""Removing repeated and slightly changed lines from a corpus.

Equal lines are found by their hashes. Two longer lines also count as repeats when one word changed,
came or went, unless it has a digit, and two shorter ones when one character did, unless it is a digit. Such pairs meet through deletion neighbourhoods: a line emits the hash of its words
without each one of them, and two lines with one changed word emit the same hash for the same place,
while a line that lacks a word of another equals one of the other's hashes. The earliest line of each
hash is the only one compared, so a much repeated pattern costs as many rows as it has lines.

A change of one word leaves one half of a line as it was. Only lines that share a half with another
line of fitting length emit their neighbourhood, and only for words of the other half, which spares
nearly all of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shared import written

LEAST_WORDS = 8  # a shorter line says something else when one word changes
_BLOCK = 64
_ID = ["line", "check"]
_SPACE = " \t\r\f\x0b"  # what may stand around a line


def _words(line: str | F.Column) -> F.Column:
    return F.split(F.btrim(line, F.lit(_SPACE)), " +")


def _without(words: str, place: F.Column) -> F.Column:
    """``words`` less the one at ``place``, from 0."""
    return F.concat(F.slice(words, F.lit(1), place), F.slice(words, place + 2, F.size(words)))


def _within_one_edit(a: str, b: str) -> F.Column:
    """Whether two word arrays differ by at most one word changed, added or lost."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, F.lit(False)).cast("int")  # the first difference, from 1; 0 if there is none
    rest = lambda words, start: F.slice(words, start, F.size(words))
    return (F.when(at == 0, True).when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1))
            .when(F.size(a) == F.size(b) + 1, rest(a, at + 1) == rest(b, at))
            .when(F.size(b) == F.size(a) + 1, rest(a, at) == rest(b, at + 1)).otherwise(False))


def _earlier_neighbours(keys: DataFrame) -> DataFrame:
    """Pairs of a line and the earliest line that shares an entry of its neighbourhood."""
    me = F.struct("first", "line")
    earliest = (keys.groupBy("place", "value")
                .agg(F.min(F.when(F.col("place") >= 0, me)).alias("changed"), F.min(F.when(F.col("whole"), me)).alias("shorter"),
                     F.min(F.when((F.col("place") < 0) & ~F.col("whole"), me)).alias("longer"), F.count(F.lit(1)).alias("n"))
                .where("n > 1 AND (place >= 0 OR shorter IS NOT NULL)").drop("n"))
    other = F.when(F.col("place") >= 0, F.col("changed")).when(F.col("whole"), F.col("longer")).otherwise(F.col("shorter"))
    return (keys.join(earliest, ["place", "value"]).withColumn("other", other)
             .where(F.col("other.first") < F.col("first")).select("line", F.col("other.line").alias("earlier")).distinct())


def _changed_short_lines(distinct: DataFrame) -> DataFrame:
    """Ids of distinct short lines that differ by one character or in letter case from an earlier one.

    An entry holds one block of the line without one character, and a hash of all around the block. So a
    long line without spaces isn't hashed anew for each character.
    """
    short = distinct.where("short IS NOT NULL").select(*_ID, "first", "short")
    size = F.length("short")
    part = lambda start, n: F.substring("short", start, n)
    around = lambda b, after: F.xxhash64(b, part(F.lit(1), b * _BLOCK), part(after, size))
    blocks = F.concat(
        F.transform(F.sequence(F.lit(0), F.floor((size - 1) / _BLOCK).cast("int")), lambda b: F.struct(
            b.alias("block"), around(b, (b + 1) * _BLOCK + 1).alias("around"), part(b * _BLOCK + 1, F.lit(_BLOCK)).alias("part"),
            F.lit(False).alias("whole"))),
        # What a line that is one character longer leaves without it.
        F.transform(F.sequence(F.lit(0), F.floor(size / _BLOCK).cast("int")), lambda b: F.struct(
            b.alias("block"), around(b, (b + 1) * _BLOCK).alias("around"), part(b * _BLOCK + 1, F.lit(_BLOCK - 1)).alias("part"),
            F.lit(True).alias("whole"))))
    entry = lambda place, value, whole: F.struct(place.alias("place"), value.alias("value"), F.lit(whole).alias("whole"))
    places = F.filter(F.sequence(F.lit(1), F.length("part")), lambda i: ~F.substring("part", i, F.lit(1)).rlike("[0-9]"))
    without = lambda i: F.xxhash64("around", F.concat(F.substring("part", F.lit(1), i - 1), F.substring("part", i + 1, F.length("part"))))
    entries = F.when(F.col("whole"), F.array(entry(F.lit(-1), F.xxhash64("around", "part"), True))).when(
        F.length("part") > 0, F.flatten(F.transform(places, lambda i: F.array(
            entry(F.col("block") * _BLOCK + i, without(i), False), entry(F.lit(-1), without(i), False)))))
    keys = written(short.where(size > 1).select("line", "first", F.inline(blocks))
                   .select("line", "first", F.inline(entries)), "short-neighbourhoods")
    earlier = short.select(F.col("line").alias("earlier"), F.col("short").alias("earlier_short"))
    return (_earlier_neighbours(keys).join(short, "line").join(earlier, "earlier")
            .where(F.levenshtein("short", "earlier_short", 1) >= 0).select(*_ID).distinct())


def _changed_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Ids of distinct lines that differ by one word from an earlier one."""
    halves = distinct.where(F.size("halves") > 0).select(*_ID, "size", F.inline("halves"))
    # ``length`` is that of the longer line of a pair; lines of that length may have one word changed.
    full = F.when(F.col("size") == F.col("length"), F.col("line"))
    shared = (halves.groupBy("half", "length", "last").agg(
        F.min("line").alias("low"), F.max("line").alias("high"), F.coalesce(F.min(full) < F.max(full), F.lit(False)).alias("equal"),
        (F.min("size") < F.col("length")).alias("shorter"), F.max("size").alias("longest"))
        .where("low < high AND longest = length AND (equal OR shorter)"))
    is_full = F.col("size") == F.col("length")
    flags = {"changed_late": is_full & F.col("equal") & ~F.col("last"), "changed_early": is_full & F.col("equal") & F.col("last"),
             "longer_late": is_full & F.col("shorter") & ~F.col("last"), "longer_early": is_full & F.col("shorter") & F.col("last"),
             "whole": ~is_full}
    found = (halves.join(shared, ["half", "length", "last"]).groupBy(*_ID).agg(*[F.max(x).alias(n) for n, x in flags.items()])
             .join(distinct.select(*_ID, "first"), _ID))
    # A document's lines are taken from its text together, which is split once.
    wanted = (found.groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))
              .agg(F.collect_list(F.struct(*_ID, "first", *flags)).alias("wanted")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    same_text = F.col("w.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("w.text_key") == F.col("t.text_key"))
    # The generator keeps the split from being moved into the choice of each line.
    parts = (wanted.alias("w").join(texts.alias("t"), same_text)
             .select("wanted", F.explode(F.array(F.split("text", "\n"))).alias("parts")).select("parts", F.inline("wanted")))
    line = F.element_at("parts", F.col("first.at") + 1)
    lines = written(parts.select(*_ID, "first", *flags, _words(line).alias("words")).dropDuplicates(_ID), "near-lines")
    n = F.size("hashes")
    middle = F.floor(n / 2).cast("int")
    early, late = F.sequence(F.lit(0), middle - 1), F.sequence(middle, n - 1)
    none = F.expr("array()").cast("array<int>")
    chosen = lambda kind: F.filter(F.concat(F.when(F.col(f"{kind}_early"), early).otherwise(none),
                                            F.when(F.col(f"{kind}_late"), late).otherwise(none)),
                                   lambda i: ~F.element_at("words", i + 1).rlike("[0-9]"))  # numbers keep lines apart
    entry = lambda place, value, whole: F.struct(place.alias("place"), value.alias("value"), F.lit(whole).alias("whole"))
    no_place = F.lit(-1)
    entries = F.concat(
        F.transform(chosen("changed"), lambda i: entry(i, F.xxhash64(_without("hashes", i)), False)),
        F.transform(chosen("longer"), lambda i: entry(no_place, F.xxhash64(_without("hashes", i)), False)),
        F.filter(F.array(entry(no_place, F.xxhash64("hashes"), True)), lambda x: F.col("whole")))
    # The generator keeps the words from being hashed again for each place.
    hashed = lines.select("line", "first", "words", *flags, F.explode(F.array(F.transform("words", lambda w: F.xxhash64(w)))).alias("hashes"))
    keys = written(hashed.select("line", "first", entries.alias("entries")).select("line", "first", F.inline("entries")),
                   "neighbourhoods")
    pairs = _earlier_neighbours(keys)
    earlier = lines.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    return (pairs.join(lines, "line").join(earlier, "earlier").where(_within_one_edit("words", "earlier_words"))
            .select(*_ID).distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without lines that an earlier line repeats.

    Lines are ordered by ``doc_id`` (null first) and their place in the text; white space around a line
    doesn't count. The earliest of equal lines stays, and so does a line of eight or more words unless it
    differs by one word without digits from an earlier one, whether or not that one stays. Of shorter lines, those go that
    differ from an earlier one by one character other than a digit or in letter case; a line of a single
    character only goes if it is repeated. Lines without text always stay. ``dropped_lines`` tells how many lines a row lost; a column of that name is replaced. Null and
    empty texts are returned as they are. Rows that repeat both ``doc_id`` and ``text`` are the same
    document and keep the same lines.
    """
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("dropped_lines")
    line = F.btrim("text_line", F.lit(_SPACE))
    words = _words("text_line")
    size = F.size("words")
    # A pair's longer line is as long as this one or a word longer: the words before and after its middle.
    half = lambda length, last, part: F.struct(F.xxhash64(part).alias("half"), length.alias("length"), F.lit(last).alias("last"))
    front = lambda n: F.floor(n / 2).cast("int")
    back = lambda n: F.slice("words", size - (n - front(n)) + 1, n - front(n))
    halves = F.array(*[half(n, last, part) for n in (size, size + 1)
                       for last, part in ((False, F.slice("words", F.lit(1), front(n))), (True, back(n)))])
    lines = (docs.where("text IS NOT NULL")
             .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "text_line"))
             .where(line != "").select("doc_id", "text_key", "at", F.xxhash64(line).alias("line"), F.crc32(line).alias("check"),
                                       words.alias("words"), F.lower(line).alias("lowered")))
    # What is only needed of distinct lines isn't written for each occurrence.
    described = lines.select("doc_id", "text_key", "at", *_ID, size.alias("size"), F.when(size >= LEAST_WORDS, halves).alias("halves"),
                             F.when(size < LEAST_WORDS, F.col("lowered")).alias("short"))
    lines = written(lines.select("doc_id", "text_key", "at", *_ID), "lines")
    place = F.struct("doc_id", "text_key", "at")
    distinct = written(described.groupBy(*_ID).agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                               F.first("size").alias("size"), F.first("halves").alias("halves"),
                                               F.first("short").alias("short")), "distinct-lines")
    changed = _changed_lines(docs, distinct.drop("last", "short")).union(_changed_short_lines(distinct)).withColumn("changed", F.lit(True))
    repeats = (distinct.select(*_ID, "first", "last").join(changed, _ID, "left")
               .where("changed OR first <> last").select(*_ID, "first", "changed"))
    gone = (lines.select("doc_id", "text_key", "at", *_ID).join(repeats, _ID)
            .where(F.col("changed").isNotNull() | ~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone")))
    same_text = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.text_key"))
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda x, i: ~F.array_contains("g.gone", i)), "\n")
    others = [F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(kept).alias("text") if c == "text" else F.col(f"d.`{c}`")
              for c in docs.columns]
    return docs.alias("d").join(gone.alias("g"), same_text, "left").select(
        *others, F.when(F.col("g.gone").isNull(), 0).otherwise(F.size("g.gone")).alias("dropped_lines"))
