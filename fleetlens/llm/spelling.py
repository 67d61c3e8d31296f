"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced character.

The words form a trie whose edges are a distributed table, and every word walks it as a row of state
(word, position in it, node, edits). Each pass joins the frontier of states with the edges of one level:
a state follows the edge of its next letter, or takes any other edge as its one edit. An edge below which
only one word is left ends the walk: that word is compared as a whole.

Two words one edit apart share their first half or their last half, whatever the edit. So words start
their walk at the node of their first half, and once more, spelled backwards, at that of their last half,
where the trie has few branches left. A node stands for a beginning and the length of the words that look
for neighbours there, which keeps the number of words below it small. Its id is a hash of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.shared import written

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Longer words would need a pass for each further letter; they are compared by hashes instead.
DEEPEST = 40
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, drop_one_in: int = 31) -> DataFrame:
    """``word`` and ``n``: lower-cased runs of letters with at least ``shortest`` letters and ``least`` occurrences.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. To plant misspellings, one in
    ``drop_one_in`` runs, chosen by a hash of ``doc_id`` and the run, loses one letter. A null text has no runs.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate(F.col("text").cast("string"), _CAPITALS, _CAPITALS.lower()),
        F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))).alias("run"))
    h = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run"))
    cut = (h % F.length("run")).cast("int")
    word = F.when(h % drop_one_in == 0, F.concat(F.expr("left(run, cut)"), F.expr("substring(run, cut + 2)"))
                  ).otherwise(F.col("run"))
    return (runs.withColumn("cut", cut).select(word.alias("word")).where(F.length("word") >= shortest)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def _node(size: Column, start: Column) -> Column:
    return F.xxhash64(size, start)


def _walk(words: DataFrame, shared: str, backwards: bool) -> list[DataFrame]:
    """Pairs of words one edit apart whose first ``shared`` letters (an expression of ``size``) are the same.

    ``words`` has ``word`` and ``n``. Each pair comes once: words of equal length from both sides, others from
    the shorter one. With ``backwards``, words are spelled backwards and pairs that share their first half,
    which the forward walk finds, are left out.
    """
    size = F.length("word")
    states = words.select("word", "n", size.alias("size")).withColumns(
        {"position": F.expr(shared), "edits": F.lit(0)}).withColumn(
        "node", _node(F.col("size"), F.expr("left(word, position)")))
    # A word is looked for by words of its own length and by those one letter shorter.
    entries = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                           F.explode(F.array(size, size - 1)).alias("size")).withColumn("depth", F.expr(shared))
    entries = entries.where(F.col("size") >= words.agg(F.min(size)).first()[0])
    found = []
    while True:
        entries = entries.withColumns({"node": _node(F.col("size"), F.expr("left(other, depth)")),
                                       "letter": F.expr("substring(other, depth + 1, 1)")})
        edges = written(entries.groupBy("node", "letter").agg(
            F.count(F.lit(1)).alias("below"), F.min("other").alias("other"), F.min("other_n").alias("other_n"),
            F.min(F.struct("size", "depth")).alias("at")), "trie-edges")
        own = F.expr("substring(word, position + 1, 1)")
        # Below a node with one word, the walk ends: what an edit did is told by that word's length.
        ends = ("below = 1 AND levenshtein(word, other, 1) = 1 AND length(other) >= size"
                " AND (edits = 0 OR length(other) - size = edits - 1)")
        steps = written(states.join(edges, "node").where((F.col("edits") == 0) | (F.col("letter") == own))
                        .where(f"below > 1 OR ({ends})"), "trie-steps")
        near = steps.where("below = 1")
        if backwards:
            near = near.where("left(reverse(word), size div 2) <> left(reverse(other), size div 2)")
        found.append(near.select("word", "n", "other", "other_n"))
        branches = edges.where("below > 1")
        if branches.isEmpty():
            return found
        # After a replaced letter both go on; after an inserted one only the node does.
        states = (steps.where("below > 1").withColumn("same", F.col("letter") == own).select(
            "word", "n", "size", _node(F.col("at.size"), F.expr("left(other, at.depth + 1)")).alias("node"),
            F.inline(F.expr("""CASE
                WHEN same AND edits = 0 THEN array(struct(position + 1 AS position, 0 AS edits))
                WHEN same THEN array(struct(position + 1 AS position, edits))
                ELSE array(struct(position + 1 AS position, 1 AS edits), struct(position, 2 AS edits)) END"""))))
        entries = written(entries.join(branches.select("node", "letter"), ["node", "letter"], "left_semi")
                          .select("other", "other_n", "size", (F.col("depth") + 1).alias("depth")), "trie-words")


def _shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word, the distinct hashes of the word and of what is left without one of its letters."""
    for batch in batches:
        for number, word in zip(batch["id"], batch["word"]):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            power = np.cumprod(np.append(np.uint64(1), np.full(len(codes), _BASE, np.uint64)))
            sums = np.append(np.uint64(0), np.cumsum(codes * power[:-1]))
            rest = (sums[-1] - sums[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
            yield pd.DataFrame({"id": number, "key": np.unique(np.append(sums[:-1] + rest, sums[-1])).view(np.int64)})


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, from both sides, the longer one with more than ``DEEPEST`` letters."""
    long = words.where(F.length("word") >= DEEPEST).withColumn("id", F.xxhash64("word"))
    session.ship_package(words.sparkSession)
    keys = written(long.select("id", "word").mapInPandas(_shortened, "id long, key long"), "shortened-words")
    pairs = (keys.join(keys.withColumnRenamed("id", "other_id"), "key").where("id <> other_id")
             .select("id", "other_id").distinct())
    return (pairs.join(long, "id").join(long.select(F.col("id").alias("other_id"), F.col("word").alias("other"),
                                                    F.col("n").alias("other_n")), "other_id")
            .where(f"levenshtein(word, other, 1) = 1 AND greatest(length(word), length(other)) > {DEEPEST}")
            .select("word", "n", "other", "other_n"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, distinct, and ``n``) one edit apart, each from both sides.

    Returns ``word``, ``n``, ``other`` and ``other_n``. An edit inserts, deletes or replaces one character.
    """
    pairs = []
    if not words.where(F.length("word") >= DEEPEST).isEmpty():
        pairs.append(_long_pairs(words))
    short = words.where(F.length("word").between(1, DEEPEST))
    if not short.isEmpty():
        walked = _walk(short, "size div 2", False)
        walked += [x.withColumns({"word": F.reverse("word"), "other": F.reverse("other")})
                   for x in _walk(short.withColumn("word", F.reverse("word")), "size - size div 2", True)]
        for found in walked:
            both = F.expr("""CASE WHEN length(word) = length(other) THEN array(struct(word, n, other, other_n))
                ELSE array(struct(word, n, other, other_n),
                           struct(other AS word, other_n AS n, word AS other, n AS other_n)) END""")
            pairs.append(found.select(F.inline(both)))
    if not pairs:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    return reduce(DataFrame.union, pairs)


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Group each word with the spelling it is probably a variant of.

    ``words`` has distinct ``word`` and ``n``, its number of occurrences. A word's ``form`` is the most frequent
    word one edit away (ties: the first in code-point order) if that has at least ``times`` its occurrences, else
    null. Returns ``word``, ``form``, ``root`` (the last word that forms lead to, or the word itself), ``n``,
    ``n_near`` (words one edit away) and ``form_n``. Words stay as they are; an empty table gives an empty one.
    """
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    known = words.join(best, "word", "left")
    form_n = -F.col("best.less")
    known = written(known.withColumn("form_n", F.when(form_n >= times * F.col("n"), form_n)).select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "spelling-forms")
    forms = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    roots = forms
    while True:  # every pass follows twice as many forms; occurrences rise along them, so none leads back
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
