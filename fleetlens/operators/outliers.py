"""Outlier detection per device and sensor: whole-series and rolling Tukey fences, z-scores and
rolling median absolute deviation.

Whole-series statistics are aggregations joined to the rows. Rolling statistics use a centred row frame
whose values are sorted and interpolated inside generated code, over spans of the device's series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import catalog
from fleetlens.functions.quantiles import exact_quantiles, join_groups
from fleetlens.functions.stats import quantile_place, value_at
from fleetlens.operators import spans

MAD_SCALE = 1.4826
MIN_SERIES_VALUES = 4
MIN_FRAME_VALUES = 3


METHODS = ("iqr", "zscore")


def _frame(window: int, keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ts", "arrival").rowsBetween(-(window // 2), (window - 1) // 2)


def _outside(x: Column, lo: Column, hi: Column) -> Column:
    return F.coalesce((x < lo) | (x > hi), F.lit(False))


def _least_spreads(rules: dict[str, dict], fields: list[str]) -> dict[str, float]:
    return {f: float(rules[f].get("min_spread") or 0.0) for f in fields}


def _add_medians(df: DataFrame, sources: dict[str, str], window: int, keys: list[str]) -> DataFrame:
    """Adds the rolling median of each source column under its name in ``sources``."""
    df = df.withColumns({f"{out}__vals": F.array_sort(F.collect_list(source).over(_frame(window, keys)))
                         for out, source in sources.items()})
    df = df.withColumns({f"{out}__at": quantile_place(F.col(f"{out}__vals"), 0.5, MIN_FRAME_VALUES) for out in sources})
    return (df.withColumns({out: value_at(F.col(f"{out}__vals"), F.col(f"{out}__at")) for out in sources})
            .drop(*[f"{out}__{c}" for out in sources for c in ("vals", "at")]))


def _add_rolling_iqr(df: DataFrame, least: dict[str, float], window: int, k: float, keys: list[str]) -> DataFrame:
    """Tukey fences over a centred frame. The frame's sorted values and quartiles are columns in turn, so
    each row sorts its frame once."""
    df = df.withColumns({f"{f}__vals": F.array_sort(F.collect_list(f).over(_frame(window, keys))) for f in least})
    df = df.withColumns({f"{f}__at{i}": quantile_place(F.col(f"{f}__vals"), i / 4, MIN_FRAME_VALUES) for f in least for i in (1, 3)})
    df = df.withColumns({f"{f}__q{i}": value_at(F.col(f"{f}__vals"), F.col(f"{f}__at{i}")) for f in least for i in (1, 3)})
    for f, floor in least.items():
        q1, q3 = F.col(f"{f}__q1"), F.col(f"{f}__q3")
        spread = F.when(q1.isNotNull(), F.greatest(q3 - q1, F.lit(max(floor, 1e-6))))
        df = df.withColumns({f"{f}_lo": q1 - k * spread, f"{f}_hi": q3 + k * spread})
    return df.drop(*[f"{f}__{c}" for f in least for c in ("vals", "at1", "at3", "q1", "q3")])


def _add_rolling_mad(df: DataFrame, least: dict[str, float], window: int, z: float, keys: list[str]) -> DataFrame:
    """Rolling median ``<f>_med`` and fences from the rolling median of the residuals, in which each row
    uses its own median."""
    df = _add_medians(df, {f"{f}_med": f for f in least}, window, keys)
    df = df.withColumns({f"{f}__r": F.abs(F.col(f) - F.col(f"{f}_med")) for f in least})
    df = _add_medians(df, {f"{f}__mad": f"{f}__r" for f in least}, window, keys)
    for f, floor in least.items():
        med, mad = F.col(f"{f}_med"), F.col(f"{f}__mad")
        spread = F.when(med.isNotNull() & mad.isNotNull(), z * MAD_SCALE * F.greatest(mad, F.lit(max(floor, 1e-6) / MAD_SCALE)))
        df = df.withColumns({f"{f}_lo": med - spread, f"{f}_hi": med + spread})
    return df.drop(*[f"{f}__{c}" for f in least for c in ("r", "mad")])


def add_rolling_bounds(df: DataFrame, rules: dict[str, dict], method: str = "iqr", window: int = 15,
                       fields: list[str] = catalog.SENSOR_FIELDS, k: float = 1.5, z: float = 3.0) -> DataFrame:
    """Adds ``<f>_lo`` and ``<f>_hi`` from a centred frame of ``window`` rows, and ``<f>_med`` for ``zscore``.

    A field of which the device has fewer than four values has no fences.
    """
    least = _least_spreads(rules, fields)
    # The deviation's frame looks at residuals, which have looked at a frame themselves.
    if method == "iqr":
        bounded = spans.over_neighbours(df, window // 2, lambda d, keys: _add_rolling_iqr(d, least, window, k, keys))
    else:
        bounded = spans.over_neighbours(df, window // 2 * 2, lambda d, keys: _add_rolling_mad(d, least, window, z, keys))
    bounded = spans.join_device_totals(bounded, df, [F.count(f).alias(f"{f}__n") for f in fields])
    enough = {f"{f}_{c}": F.when(F.col(f"{f}__n") >= MIN_SERIES_VALUES, F.col(f"{f}_{c}")) for f in fields for c in ("lo", "hi")}
    return bounded.withColumns(enough).drop(*[f"{f}__n" for f in fields])


def _long(series: DataFrame, fields: list[str]) -> DataFrame:
    return series.select("device_id", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                                          for f in fields])).alias("r")).select("device_id", "r.*")


def series_fences(series: DataFrame, rules: dict[str, dict], method: str = "iqr",
                  fields: list[str] = catalog.SENSOR_FIELDS, k: float = 1.5, z: float = 3.0) -> DataFrame:
    """Whole-series statistics and fences: ``device_id``, ``field``, ``n_values``, two statistics, ``lo``, ``hi``.

    ``iqr`` gives ``q1``/``q3``; ``zscore`` gives ``mean``/``std``. One row per device and field, also for
    a field without values; the statistics are NULL with fewer than four.
    """
    values, keys = _long(series, fields), ["device_id", "field"]
    floor = F.create_map(*[F.lit(x) for pair in _least_spreads(rules, fields).items() for x in pair])[F.col("field")]
    stats = values.groupBy(*keys).agg(F.count("value").alias("n_values"), F.avg("value").alias("mean"),
                                      F.stddev_pop("value").alias("std"))
    if method == "iqr":
        stats = join_groups(stats.drop("mean", "std"), exact_quantiles(values, keys, [0.25, 0.75]), keys, "left")
        stats = stats.withColumns({"q1": F.col("quantiles")[0], "q3": F.col("quantiles")[1]})
    names, times = (("q1", "q3"), k) if method == "iqr" else (("mean", "std"), z)
    first, second = (F.when(F.col("n_values") >= MIN_SERIES_VALUES, F.col(c)) for c in names)
    spread = times * F.when(second.isNotNull(), F.greatest(second - first if method == "iqr" else second, floor))
    return stats.select(*keys, "n_values", first.alias(names[0]), second.alias(names[1]), (first - spread).alias("lo"),
                        ((second if method == "iqr" else first) + spread).alias("hi"))


def add_bounds(df: DataFrame, rules: dict[str, dict], method: str = "iqr", window: int = 15,
               fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """Adds ``<f>_lo``, ``<f>_hi`` and ``<f>_is_outlier`` for every field.

    ``window > 2`` selects the rolling variant of ``method``; any other method raises.
    """
    if method not in METHODS:
        raise ValueError(f"unknown outlier method: {method!r}")
    if window is not None and window > 2:
        df = add_rolling_bounds(df, rules, method, window, fields).drop(*[f"{f}_med" for f in fields])
    else:
        df = spans.join_device_totals(df, series_fences(df, rules, method, fields), [
            F.max(F.when(F.col("field") == f, F.col(c))).alias(f"{f}_{c}") for f in fields for c in ("lo", "hi")])
    return df.withColumns({f"{f}_is_outlier": _outside(F.col(f), F.col(f"{f}_lo"), F.col(f"{f}_hi")) for f in fields})


def mask_outliers(df: DataFrame, rules: dict[str, dict], method: str = "iqr", window: int = 15,
                  fields: list[str] = catalog.SENSOR_FIELDS, keep_bounds: bool = False) -> DataFrame:
    """Flag outliers of every field and set flagged values to NULL (``<f>_is_outlier`` kept)."""
    df = add_bounds(df, rules, method, window, fields)
    df = df.withColumns({f: F.when(~F.col(f"{f}_is_outlier"), F.col(f)) for f in fields})
    if not keep_bounds:
        df = df.drop(*[f"{f}_{b}" for f in fields for b in ("lo", "hi")])
    return df


def whole_series_summary(series: DataFrame, rules: dict[str, dict], method: str = "iqr",
                         fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """The fences of :func:`series_fences` with ``n_outliers``, the number of values outside them."""
    keys = ["device_id", "field"]
    counted = _long(series, fields).where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    fences = series_fences(series, rules, method, fields)
    outside = (join_groups(counted, fences, keys).where("value < lo OR value > hi")
               .groupBy(*keys).agg(F.sum("n").alias("n_outliers")))
    return join_groups(fences, outside, keys, "left").withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0)).cast("long"))


def rolling_flags(series: DataFrame, rules: dict[str, dict], method: str = "iqr",
                  window: int = 15, fields: list[str] = catalog.SENSOR_FIELDS) -> DataFrame:
    """One row per series row and field: value, rolling fences and flag (and ``med`` for MAD)."""
    df = add_rolling_bounds(series, rules, method, window, fields)
    parts = []
    for f in fields:
        items = [F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"{f}_lo").alias("lo"),
                 F.col(f"{f}_hi").alias("hi"),
                 _outside(F.col(f), F.col(f"{f}_lo"), F.col(f"{f}_hi")).alias("is_outlier")]
        if method != "iqr":
            items.append(F.col(f"{f}_med").alias("med"))
        parts.append(F.struct(*items))
    return df.select("device_id", "ts", F.explode(F.array(*parts)).alias("r")).select(
        "device_id", "ts", "r.*")
