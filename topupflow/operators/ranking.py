"""Hourly province rankings and the ranking table layout.

Ranking runs on the per-hour-and-province aggregate (at most one row per
province and hour), never on raw facts. ``row_number() <= k`` lets Catalyst
insert a partial ``WindowGroupLimit`` before the shuffle, so each task sends at
most ``k`` rows per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.schemas import RANK_WORDS, RANKING_COLUMNS


def rounded_rate(successes: F.Column, orders: F.Column) -> F.Column:
    """The exact fraction ``successes / orders`` rounded half up to one decimal.

    Computed as ``floor((20 * successes + orders) / (2 * orders)) / 10`` in
    decimal arithmetic (scale 18 for 20-digit operands), so 7/20 gives 0.4 and
    1/4 gives 0.3 with no binary floating-point tie error.
    """
    num = (successes * 20 + orders).cast("decimal(20,0)")
    den = (orders * 2).cast("decimal(20,0)")
    return (F.floor(num / den) / 10).cast("double")


def rank_provinces(
    rates: DataFrame, k: int = 10, direction: str = "top", round_rate: bool | None = None
) -> DataFrame:
    """Per hour, the ``k`` provinces with the most (``top``) or fewest (``bottom``) orders.

    Ties break by province name in binary order; ranks run 1, 2, 3 without
    gaps. ``top`` rounds the rate half up to one decimal, ``bottom`` keeps it
    unrounded, unless ``round_rate`` says otherwise.
    """
    if direction not in ("top", "bottom"):
        raise ValueError("direction must be 'top' or 'bottom'")
    by_orders = F.desc("orders") if direction == "top" else F.asc("orders")
    window = Window.partitionBy("hour_key").orderBy(by_orders, F.asc("province"))
    do_round = (direction == "top") if round_rate is None else round_rate
    rate = (
        rounded_rate(F.col("successes"), F.col("orders"))
        if do_round
        else F.col("successes") / F.col("orders")
    )
    return (
        rates.where(F.col("orders") > 0)
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select(
            "hour_key",
            F.col("rank").cast("bigint").alias("rank"),
            "province",
            F.col("orders").cast("bigint").alias("orders"),
            rate.cast("double").alias("success_rate"),
        )
    )


def top_provinces_per_hour(rates: DataFrame, k: int = 10) -> DataFrame:
    """The documented ranking: most orders first, rate rounded to one decimal."""
    return rank_provinces(rates, k, "top")


def bottom_provinces_per_hour(rates: DataFrame, k: int = 10) -> DataFrame:
    """The ascending ranking: the ten provinces with the fewest orders first, rate unrounded."""
    return rank_provinces(rates, k, "bottom")


def ranking_list(ranked: DataFrame) -> DataFrame:
    """Per hour, the ranking as an ordered list of ``(province, success_rate)``.

    A list holds at most ``k`` entries, so collecting it per hour is bounded.
    """
    return ranked.groupBy("hour_key").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "province", "success_rate"))),
            lambda x: F.struct(
                x["province"].alias("province"), x["success_rate"].alias("success_rate")
            ),
        ).alias("ranking")
    )


def ranking_wide_rows(ranking: DataFrame) -> DataFrame:
    """The 21-column ranking table layout: ``hourtime`` then ten province/rate pairs.

    Positions past the end of a short list are null.
    """
    cols = [F.col("hour_key").cast("bigint").alias("hourtime")]
    for i, word in enumerate(RANK_WORDS):
        item = F.get("ranking", i)
        cols.append(item["province"].alias(f"pro_{word}"))
        cols.append(item["success_rate"].alias(f"succrate_{word}"))
    return ranking.select(*cols)


def ranking_table_exploded(table: DataFrame) -> DataFrame:
    """One row per stored row and non-null position: hourtime, position, province, rate, row_count.

    ``row_count`` is how many stored rows are identical in all 21 columns.
    Identical rows are counted by one aggregate and then re-expanded, so
    duplicates still give duplicate output rows.
    """
    counted = table.select(*RANKING_COLUMNS).groupBy(*RANKING_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("row_count"))))
    positions = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.col(f"pro_{word}").alias("province"),
                F.col(f"succrate_{word}").alias("success_rate"),
            )
            for i, word in enumerate(RANK_WORDS)
        ]
    )
    return (
        copies.select("hourtime", "row_count", F.explode(positions).alias("p"))
        .where(F.col("p.province").isNotNull())
        .select(
            "hourtime",
            F.col("p.position").cast("int").alias("position"),
            F.col("p.province").alias("province"),
            F.col("p.success_rate").alias("success_rate"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
    )


def replace_hours(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The ranking table with ``new`` in place of all stored rows of its hours."""
    return stored.join(new.select("hourtime").distinct(), "hourtime", "left_anti").unionByName(new)
