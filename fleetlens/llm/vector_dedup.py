"""Near duplicates among embeddings by lattice hashing.

In each of several tables a random projection takes the unit vectors to eight dimensions, where the
nearest point of the E8 lattice names a cell. E8 is the densest lattice there, so its cells are as
round as cells can be and close vectors seldom part. A vector is stored under its own cell and looked
up in that cell and the neighbouring ones that its projection leans to. Pairs found in any table are
verified by their cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.shared import written

TABLES, PROBES, SCALE = 10, 4, 1.0


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    near = np.rint(points)
    rest = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point: all coordinates whole or all half, with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, which lead to the neighbouring cells."""
    found = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1.0, -1.0), repeat=2):
            vector = np.zeros(8)
            vector[i], vector[j] = a, b
            found.append(vector)
    found += [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(found)


def _cells(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """A row for each table and cell: the vector's own cell and those to look in."""
    neighbours = _neighbours()
    for batch in batches:
        ids, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            vectors = batch.column(1).take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            random = np.random.default_rng(seed)
            for table in range(TABLES):
                points = SCALE * vectors @ random.normal(size=(size, 8)) + random.uniform(size=8)
                own = nearest_lattice_point(points)
                leaning = np.argsort(-((points - own) @ neighbours.T), axis=1, kind="stable")[:, :PROBES]
                for k in range(PROBES + 1):
                    cell = own if k == 0 else own + neighbours[leaning[:, k - 1]]
                    names = (2 * cell).astype(np.int16)
                    yield pa.record_batch([pa.array(ids[rows]), pa.array(np.full(len(rows), table, np.int32)),
                                           pa.array([x.tobytes() for x in names], pa.binary()),
                                           pa.array(np.full(len(rows), k == 0))],
                                          names=["id", "table", "cell", "own"])


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98, seed: int = 11) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with equal labels and close embeddings.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least ``least_cosine``),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept`` (it is its own). Equal
    vectors count as links but are compared once. A row links with nothing if its label or vector is
    null, or if the vector is empty, zero or has null or non-finite components; vectors of different
    length don't link. Rows that repeat a ``vec_id`` count as vectors of their own. Other columns are
    ignored.
    """
    value = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), value.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite, F.lit(False))
    good = rows.where(sound).withColumn("norm", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    # One entry for each distinct vector of a label, named by its smallest id.
    classes = written(good.groupBy("label", "vector", "norm").agg(F.min("vec_id").alias("first_id"),
                                                                  F.count(F.lit(1)).alias("copies"))
                      .withColumn("id", F.xxhash64("label", "vector", "first_id")), "vector-classes")
    cells = classes.select("id", "vector").mapInArrow(partial(_cells, seed=seed),
                                                      "id long, table int, cell binary, own boolean")
    cells = written(cells.join(classes.select("id", "label"), "id"), "vector-cells")
    place = ["label", "table", "cell"]
    pairs = (cells.where("own").select(*place, F.col("id").alias("a"))
             .join(cells.select(*place, F.col("id").alias("b")), place).where("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    ends = [classes.select(F.col("id").alias(s), F.col("vector").alias(f"{s}_vector"), F.col("norm").alias(f"{s}_norm"),
                           F.col("first_id").alias(f"{s}_first"), F.col("copies").alias(f"{s}_copies")) for s in "ab"]
    dot = F.aggregate(F.zip_with("a_vector", "b_vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = written(pairs.join(ends[0], "a").join(ends[1], "b")
                    .where((F.size("a_vector") == F.size("b_vector"))
                           & (dot / (F.col("a_norm") * F.col("b_norm")) >= least_cosine))
                    .select("a", "b", "a_first", "b_first", "a_copies", "b_copies"), "vector-links")
    counts = (links.select(F.col("a").alias("id"), F.col("b_copies").alias("n"))
              .union(links.select("b", "a_copies")).groupBy("id").agg(F.sum("n").alias("linked")))
    component = connected_components(links.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    known = (classes.join(counts, "id", "left").join(component.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
