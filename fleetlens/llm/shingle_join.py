"""A self-join of documents on the Jaccard similarity of their word shingles.

An index of each document (:mod:`fleetlens.llm.shingle_index`) has similar documents meet under a common key.
Documents that meet under a key are joined to the first of them, which gives as many links as there
are keys, not pairs. The groups these links form are cut into blocks by size and number, and each pair
of blocks is verified exactly with the whole sets, except for documents that are already connected. Only as
many links as connect the similar documents leave a block, so large groups of copies never turn into all
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import shingle_index, words
from fleetlens.llm.components import connected_components
from fleetlens.llm.shared import written

_BLOCK_SHINGLES = 400_000
_LEAST_FOR_PARTS = 85  # hundredths of similarity from which documents are indexed by parts


def _sketches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, a key of the whole set, and the hashes that it is indexed by."""
    for batch in batches:
        counts, keys, others, sampled, hashes = [], [], [], [], [np.zeros(0, np.uint64)]
        for found in words.shingle_sets(batch.column(1), size):
            chosen, n = ((shingle_index.part_keys(found, percent), 0) if percent >= _LEAST_FOR_PARTS
                         else shingle_index.lowest_hashes(found, percent))
            counts.append(len(found))
            keys.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            others.append(int(np.bitwise_xor.reduce(words.mix(found)).view(np.int64)))
            sampled.append(n)
            hashes.append(chosen)
        sizes = np.cumsum([len(x) for x in hashes])
        indexed = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(hashes).view(np.int64)))
        yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in (counts, keys, others, sampled)), indexed],
                              names=["doc_id", "n_shingles", "key", "other_key", "sampled", "hashes"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in words.shingle_sets(batch.column(2), size)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                              names=["doc_id", "cells", "shingles"])


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of one pair of blocks."""
    order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
    ids, side = table.column("doc_id").to_numpy()[order], table.column("block").to_numpy()[order]
    cells = table.column("shingles").to_pylist()
    sets = [np.frombuffer(cells[i], np.uint64) for i in order.tolist()]
    sizes = np.array([len(s) for s in sets])
    places = np.concatenate(([0], np.cumsum(sizes)))
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(int(local.max()) + 1, np.int64)
    group, one_block = np.arange(len(ids)), len(np.unique(side)) == 1
    for i in range(len(ids) - 1):
        # Documents that are connected already need no comparison.
        apart = group[i + 1:] != group[i]
        if not one_block:
            apart &= side[i + 1:] != side[i]
        others = i + 1 + np.flatnonzero(apart)
        if not len(others):
            continue
        own = local[places[i]:places[i + 1]]
        marked[own] = 1
        if 2 * len(others) > len(apart):
            common = np.add.reduceat(marked[local[places[i + 1]:]], places[i + 1:-1] - places[i + 1])[others - i - 1]
        else:
            rest = np.concatenate([local[places[j]:places[j + 1]] for j in others.tolist()])
            common = np.add.reduceat(marked[rest], np.cumsum(sizes[others]) - sizes[others])
        marked[own] = 0
        near = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        if len(near):
            joined = np.unique(np.append(group[near], group[i]))
            group[np.isin(group, joined)] = joined[0]
    linked = group != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[group[linked]])})


def join_similar(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link rows of ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links,
    itself included. Words are separated by white space and A-Z count as a-z. A text with fewer words
    than a shingle is one shingle; null texts and texts without words have none and link with nothing.
    Rows that share a ``doc_id`` are returned each with their own size and one component, as they are
    the same document; a row without ``doc_id`` links with nothing and has no component. Other columns
    are ignored.
    """
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(chosen.mapInArrow(partial(_sketches, size=shingle, percent=percent),
                                         "doc_id long, n_shingles long, key long, other_key long, sampled long, "
                                         "hashes array<long>"), "sketches")
    whole = ["n_shingles", "key", "other_key"]
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy(*whole).agg(F.min("doc_id").alias("first_id"))
    # Equal sets are one class, which its smallest doc_id stands for.
    same = written(known.select("doc_id", *whole).join(classes, whole).select("doc_id", "first_id", "n_shingles").distinct(),
                   "classes")
    first = same.where("doc_id = first_id").select("doc_id", "n_shingles")
    indexed = known.join(first, ["doc_id", "n_shingles"], "left_semi")
    met = (shingle_index.met_by_parts(indexed) if percent >= _LEAST_FOR_PARTS
           else shingle_index.met_by_prefixes(indexed.dropDuplicates(["doc_id", *whole]), percent))
    groups = connected_components(met)
    members = groups.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")).union(
        groups.select("component", "component").distinct())
    links = _verified(chosen, members.join(first, "doc_id"), shingle, percent)
    component = connected_components(links.union(same.select("doc_id", "first_id")))
    return (sketches.select("doc_id", "n_shingles").join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _verified(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between similar members (``doc_id``, ``cluster``, ``n_shingles``) of each cluster."""
    # Similar sets have similar sizes: each size class is compared with itself and the next.
    step = 1.001 * float(np.log(100 / percent))  # a little more, so rounding never parts two sets
    placed = members.withColumn("size_class", F.floor(F.log("n_shingles") / step).cast("int"))
    cells = placed.withColumn("size_class", F.explode(F.array("size_class", F.col("size_class") - 1)))
    blocks = cells.groupBy("cluster", "size_class").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (cells.join(blocks.where("n > 1"), ["cluster", "size_class"])
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", F.struct("cluster", "size_class", "block", F.least("block", "with").alias("low_block"),
                                        F.greatest("block", "with").alias("high_block")).alias("cell")))
    texts = docs.join(dealt.groupBy("doc_id").agg(F.collect_set("cell").alias("cells")), "doc_id").select("doc_id", "cells", "text")
    cell = "struct<cluster: long, size_class: int, block: int, low_block: int, high_block: int>"
    sets = texts.mapInArrow(partial(_sets, size=shingle), f"doc_id long, cells array<{cell}>, shingles binary")

    def verify(table: pa.Table) -> pa.Table:
        return _verify(table, percent)

    pairs = sets.where("length(shingles) > 0").select("doc_id", "shingles", F.explode("cells").alias("cell")).select("doc_id", "shingles", "cell.*")
    return pairs.groupBy("cluster", "size_class", "low_block", "high_block").applyInArrow(verify, "a long, b long")
