"""Per-day top lists: province revenue rank, slowest recharges, busiest minute.

Each is a ``row_number`` over a window whose filter ``<= k`` Catalyst turns
into a partial ``WindowGroupLimit``: every task keeps only its own ``k`` best
rows per day before the shuffle, so a day holding a third of all facts sends
``k`` rows per task, not its whole volume, to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_province_rank(province_daily: DataFrame) -> DataFrame:
    """Per day, every province ranked by amount, then orders (both descending), then name."""
    window = Window.partitionBy("day_key").orderBy(
        F.desc("amount"), F.desc("orders"), F.asc("province")
    )
    return province_daily.select(
        "day_key",
        F.row_number().over(window).cast("bigint").alias("rank"),
        "province",
        "amount",
        "orders",
    )


def slowest_recharges_per_day(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` facts with the longest duration (ties by partition, then offset)."""
    window = Window.partitionBy("day_key").orderBy(
        F.desc("duration_ms"), F.asc("partition"), F.asc("offset")
    )
    return (
        facts.select("day_key", "partition", "offset", "province", "duration_ms")
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select(
            "day_key",
            F.col("rank").cast("bigint").alias("rank"),
            "partition",
            "offset",
            "province",
            "duration_ms",
        )
    )


def peak_minute_per_day(minutes: DataFrame) -> DataFrame:
    """Per day, the minute with the most orders; ties go to the earliest minute."""
    window = Window.partitionBy("day_key").orderBy(F.desc("orders"), F.asc("minute_key"))
    return (
        minutes.withColumn("day_key", F.substring("minute_key", 1, 8))
        .withColumn("_rn", F.row_number().over(window))
        .where(F.col("_rn") == 1)
        .select("day_key", "minute_key", F.col("orders").cast("bigint").alias("orders"))
    )
