"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shared import written


def _mark(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) from ``links`` (``a``, ``b``, long).

    Only ids that aren't the smallest of their component are returned, so an id without a row is its
    own component. Links with a null end or from an id to itself are ignored.

    Each pass hangs every id's larger neighbours, then its smaller ones, on its smallest neighbour;
    passes end when every component is a star, after about as many passes as the logarithm of the
    longest chain. A pass aggregates and joins by id and never collects an id's neighbours.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = written(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(lowest).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
