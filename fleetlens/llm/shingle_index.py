"""Keys under which similar sets of shingles meet, in two ways.

**Parts**, for sets that must be very similar. Two such sets differ in a few shingles only, at most in ``d``.
Dealt by hash over more than ``d`` parts, both have the same shingles in at least one part. So a document is
indexed by its parts: a key combines all shingles of one part. Documents that merely share a common line rarely
have a part that consists of it alone, and the number of keys follows from a document's length, however often
its shingles occur in the corpus.

A part with a single shingle, or none, would bring too many documents together and is no key. There are some
parts more than ``d`` to make up for those. Should a document still have too few, it is dealt once more in
another way, and at last indexed by the first shingles in the order of their hashes.

How many parts there are depends on the size. Similar sets have similar sizes, so sizes fall into classes such
that a set is similar only to those of its own class and the ones beside it; a document is indexed once for its
own class and once for the smaller one.

**Prefixes**, for less similar sets, whose parts would have so few shingles that a common line fills them.
A set of ``n`` shingles that must have ``c`` in common with a similar one holds at most ``n - c`` that
the other lacks. So of its shingles in any fixed order, the first common one is among the first
``n - c + 1``, and the first two are within one more. That also holds for a sample of all shingles,
taken here by their hash. A document is indexed by this prefix of its sample, rarest shingles first. A
rare shingle is a key by itself; a shingle that many documents have is a key only together with each
later one of the extended prefix, which tells documents apart that merely share a common line.

The sample of a short document would be too small, so short documents are compared by all their
shingles; those near the border take part in both comparisons. Should a longer one have too small a
sample by chance, it meets others by the prefix in hash order.

Before that, documents are left out that can't have a partner: those with more than ``n - c`` shingles
that no other document has.

"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.shared import written

FREQUENT = 32  # documents that share a shingle
_MOST_COMBINED = 64  # a shingle of a document with a longer prefix is a key by itself
_SHORT = 128  # shingles of a document that is compared by all of them
_DEALS = 4  # ways to deal a set over parts before its first shingles are taken


def least_common(n, percent: int):
    """The fewest shingles that a set of ``n`` has in common with a similar one."""
    return -(-n * percent // 100)


@cache
def _class_starts(percent: int) -> list[int]:
    """The smallest size of each size class. A similar set is at most one class away."""
    starts = [1]
    while percent < 100 and starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


@cache
def _parts(percent: int, size_class: int) -> tuple[int, int, np.ndarray]:
    """For similar sets of which the smaller is of ``size_class``: in how many shingles they differ at most, how many
    a part needs to be a key, and the lowest hash of each part. There are no parts if too few would be keys."""
    size, after = _class_starts(percent)[size_class:size_class + 2]
    differ = (after - 1) * (100 - percent) // percent
    for least in (2, 1) if differ else ():
        for n in range(differ + 1, 2 * differ + 8, 1 + differ // 50):
            small = n * (1 - 1 / n) ** size + (least - 1) * size * (1 - 1 / n) ** (size - 1)
            if n - small - small ** 0.5 > differ:
                return differ, least, np.arange(n, dtype=np.uint64) * np.uint64((1 << 64) // n)
    return differ, 1, np.zeros(0, np.uint64)


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of hashes, of which any similar but different set has at least one."""
    keys, n = [np.zeros(0, np.uint64)], len(found)
    own = bisect_right(_class_starts(percent), n) - 1
    for size_class in range(max(own - 1, 0), own + 1) if n and percent < 100 else ():
        differ, least, bounds = _parts(percent, size_class)
        if not differ:
            continue
        hashes = found
        for deal in range(_DEALS if len(bounds) else 0):
            if deal:
                hashes = np.sort(words.mix(hashes + np.uint64(deal)))
            places = np.append(np.searchsorted(hashes, bounds), n)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(hashes), dtype=np.uint64)))[places]
            enough = np.diff(places) >= least
            keys.append(words.mix((sums[1:] - sums[:-1])[enough] + np.uint64(size_class * _DEALS + deal)))
            if np.count_nonzero(enough) > differ:
                break
        else:
            keys.append(words.mix(found[:n - least_common(n, percent) + 1] + np.uint64(size_class)))
    return np.concatenate(keys)


def lowest_hashes(found: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The hashes of a sorted set that its prefix is chosen from, and how many of them are sampled for rarity."""
    # Hashes below this bound are sampled: more than a prefix needs, as some are common.
    below = int(np.searchsorted(found, np.uint64(int((1.5 * (100 - percent) / 100 + 0.04) * 2 ** 64))))
    n = len(found)
    return found[:n if n <= _SHORT else min(n, max(below, n - least_common(n, percent) + 2))], below


def _prefix_keys(kept: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and each key (``first``, ``second``) under which it is indexed."""
    may_miss = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    kept = kept.withColumn("may_miss", may_miss)
    view = ["doc_id", "whole"]
    sampled = kept.where("whole OR sampled > may_miss + 1").select(
        *view, "may_miss", F.explode(F.slice("low", F.lit(1), F.col("sampled").cast("int"))).alias("first"))
    # Whether a shingle is combined depends on the shingle alone, so all its documents agree.
    counts = (sampled.groupBy("first").agg(F.count(F.lit(1)).alias("n"), F.max("may_miss").alias("longest"))
              .where("n > 1").select("first", "n", ((F.col("n") > FREQUENT) & (F.col("longest") < _MOST_COMBINED)).alias("combined")))
    # Shingles that one document has come first, and need no key; so only their number matters.
    shared = F.sort_array(F.collect_list(F.struct("n", "first", "combined")))
    prefixes = (sampled.join(counts, "first").groupBy(*view).agg(shared.alias("shared"))
                .join(kept.select(*view, "may_miss", "sampled"), view)
                .withColumn("taken", F.col("may_miss") + 1 - (F.col("sampled").cast("int") - F.size("shared")))
                .where("taken > 0").withColumn("extended", F.slice("shared", F.lit(1), F.col("taken") + 1)))
    firsts = prefixes.select("doc_id", "extended", F.posexplode(F.slice("extended", F.lit(1), F.col("taken"))).alias("at", "key"))
    single = firsts.where("NOT key.combined").select("doc_id", "key.first", F.lit(0).cast("long").alias("second"))
    later = F.explode(F.expr("slice(extended, at + 2, size(extended))"))
    combined = (firsts.where("key.combined").select("doc_id", "key.first", later.alias("later"))
                .select("doc_id", "first", F.col("later.first").alias("second")))
    by_hash = F.explode(F.slice("low", F.lit(1), F.col("may_miss") + 1)).alias("first")
    kept = kept.where("NOT whole")
    small = kept.where("sampled <= may_miss + 1")
    wanted = small.select(by_hash).distinct()
    longest = small.agg(F.max("n_shingles")).first()[0] or 0
    near = kept.where(F.col("n_shingles") * percent <= 100 * longest).select("doc_id", by_hash).join(wanted, "first")
    return single.union(combined).union(near.select("doc_id", "first", F.lit(-1).cast("long")))


def met_by_parts(first: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from each document to the first one that has one of its ``hashes`` as well."""
    keys = first.select("doc_id", F.explode("hashes").alias("key"))
    leader = F.first("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    return keys.select(F.col("doc_id").alias("a"), leader.alias("b")).where("a <> b").distinct()


def met_by_prefixes(first: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) from each document to the first one that has a key of its prefix as well."""
    first = first.withColumnRenamed("hashes", "low")
    views = first.withColumn("whole", F.explode(F.array(F.lit(True), F.lit(False)))).where(
        F.when(F.col("whole"), F.col("n_shingles") <= _SHORT).otherwise(F.col("n_shingles") * 100 >= _SHORT * percent))
    # Hashed again, the shingles of the comparison by all of them stay apart from those of samples.
    views = views.select("doc_id", "whole", "n_shingles", F.when(F.col("whole"), F.col("n_shingles")).otherwise(F.col("sampled"))
                         .alias("sampled"), F.when(F.col("whole"), F.transform("low", lambda x: F.xxhash64(x)))
                         .otherwise(F.col("low")).alias("low"))
    sampled = views.select("doc_id", "whole", F.explode(F.slice("low", F.lit(1), F.col("sampled").cast("int"))).alias("hash"))
    view = ["doc_id", "whole"]
    alone = (sampled.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*view)).alias("view")).where("n = 1")
             .groupBy("view.doc_id", "view.whole").agg(F.count(F.lit(1)).alias("alone")))
    may_miss = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    kept = written(views.join(alone, view, "left").where(F.coalesce("alone", F.lit(0)) <= may_miss).drop("alone"), "candidates")
    keys = written(_prefix_keys(kept, percent), "keys")
    leaders = keys.groupBy("first", "second").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    return (keys.join(leaders.where("leader < last"), ["first", "second"]).where("doc_id <> leader")
            .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
