"""Quantile sketches of processing time, small enough to keep for every hour and province.

A sketch holds a bounded sample of its values with their weights, and sketches merge. So
percentiles of any day or province come from the stored hourly sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. At 800, ranks are off by less than half a percent in 99 of 100 cases.
SKETCH_K = 800
FRACTIONS = (0.5, 0.95, 0.99)


def hourly_sketches(facts: DataFrame) -> DataFrame:
    """One sketch of ``duration_ms`` per hour and province: ``hour_key, province, sketch``."""
    return facts.groupBy("hour_key", "province").agg(F.expr(f"kll_sketch_agg_bigint(duration_ms, {SKETCH_K})").alias("sketch"))


def _merged(sketches: DataFrame, *keys) -> DataFrame:
    """One sketch per group; groups hold a few hundred sketches at most, as each level merges the one below."""
    merged = "aggregate(slice(sketches, 2, size(sketches)), sketches[0], (a, b) -> kll_sketch_merge_bigint(a, b))"
    return sketches.groupBy(*keys).agg(F.collect_list("sketch").alias("sketches")).withColumn("sketch", F.expr(merged)).drop("sketches")


def percentiles_from_sketches(hourly: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile per day and province, per day, per province and in total.

    Returns ``level, day_key, province, orders, p50_ms, p95_ms, p99_ms``; ``orders`` is exact.
    """
    day_province = _merged(hourly, F.substring("hour_key", 1, 8).alias("day_key"), "province")
    day, province = _merged(day_province, "day_key"), _merged(day_province, "province")
    levels = {"day_province": day_province, "day": day, "province": province, "total": _merged(day).where("sketch IS NOT NULL")}
    found = None
    for level, sketches in levels.items():
        keys = [F.col(k) if k in sketches.columns else F.lit(None).cast("string").alias(k) for k in ("day_key", "province")]
        rows = sketches.select(F.lit(level).alias("level"), *keys, "sketch")
        found = rows if found is None else found.unionByName(rows)
    quantiles = F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({', '.join(f'{q}D' for q in FRACTIONS)}))")
    return found.select("level", "day_key", "province", F.expr("kll_sketch_get_n_bigint(sketch)").alias("orders"), quantiles.alias("q")).select(
        "level", "day_key", "province", "orders", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))]
    )
