"""Exact quantiles of any number of values, without a task that holds all of them.

Values are counted, and the counts summed over cells that follow the order of the values. The sums
tell in which cell a quantile lies, and only the values of that cell are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CELLS = 200  # for each factor of e


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(named, same, how).drop(*[f"_{k}" for k in keys])


def exact_quantiles(values: DataFrame, keys: list[str], quantiles: list[float]) -> DataFrame:
    """``keys`` and ``quantiles``, an array of the wanted quantiles of the non-null ``value``.

    The quantile ``q`` of ``n`` sorted values lies at position ``q * (n - 1)``, between two values in
    proportion to its distance from them.
    """
    size = F.signum("value") * F.log1p(F.abs("value")) * _CELLS
    counted = (values.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("cell", F.floor(F.when(F.isnan("value"), float("inf")).otherwise(size))))
    group = Window.partitionBy(*keys)
    cells = (counted.groupBy(*keys, "cell").agg(F.sum("n").alias("n"))
             .withColumn("end", F.sum("n").over(group.orderBy("cell"))).withColumn("total", F.sum("n").over(group)))
    at = [F.lit(q) * (F.col("total") - 1) for q in quantiles]
    ranks = F.array(*[F.struct(F.lit(i).alias("number"), r.alias("rank"))
                      for i, r in enumerate(r for a in at for r in (F.floor(a), F.ceil(a)))])
    wanted = (cells.withColumn("start", F.col("end") - F.col("n"))
              .withColumn("ranks", F.filter(ranks, lambda r: (r["rank"] >= F.col("start")) & (r["rank"] < F.col("end"))))
              .where(F.size("ranks") > 0).select(*keys, "cell", "start", "total", "ranks"))
    in_cell = Window.partitionBy(*keys, "cell").orderBy("value")
    end = F.col("start") + F.sum("n").over(in_cell)
    found = (join_groups(counted, wanted, [*keys, "cell"]).withColumn("end", end)
             .select(*keys, "value", "n", "end", "total", F.inline("ranks"))
             .where((F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("n"))))
    sides = found.groupBy(*keys).agg(F.first("total").alias("total"), *[
        F.max(F.when(F.col("number") == i, F.col("value"))).alias(f"side_{i}") for i in range(2 * len(quantiles))])
    between = []
    for i, a in enumerate(at):
        low, high = F.col(f"side_{2 * i}"), F.col(f"side_{2 * i + 1}")
        between.append(F.when(low == high, low).otherwise((F.ceil(a) - a) * low + (a - F.floor(a)) * high))
    return sides.select(*keys, F.array(*between).alias("quantiles"))
