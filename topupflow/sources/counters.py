"""The counter store: hashes of ``hash_key, field -> value`` kept as text.

Day hashes are named by the day (``yyyyMMdd``) with fields ``count``, ``money``
and ``success``; ``<day>minute`` hashes count orders per minute and
``<day>hour`` hashes count failures per hour and province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.schemas import COUNTER_STORE_SCHEMA

# A decimal number with an optional exponent, as counter values are stored.
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_counter_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored counters ``(hash_key, field, value)`` as text."""
    return spark.read.schema(COUNTER_STORE_SCHEMA).parquet(path)


def stored_counters(store: DataFrame) -> DataFrame:
    """Counters with their value read as a number: ``hash_key, field, value double``.

    Each (hash_key, field) appears once; text that is not a decimal number
    reads as null.
    """
    value = F.when(F.trim("value").rlike(_NUMBER), F.trim("value").try_cast("double"))
    return store.dropDuplicates(["hash_key", "field"]).select(
        "hash_key", "field", value.alias("value")
    )


def counter_store_daily_view(store: DataFrame) -> DataFrame:
    """One row per day hash: ``day_key, orders, amount, successes``.

    Day hashes are those named by exactly eight digits. A missing field gives
    null; other fields and hashes are ignored.
    """
    days = store.where(F.col("hash_key").rlike(r"\A[0-9]{8}\z")).dropDuplicates(
        ["hash_key", "field"]
    )
    number = F.when(F.trim("value").rlike(_NUMBER), F.trim("value").try_cast("double"))
    whole = F.when(F.trim("value").rlike(r"\A[+-]?[0-9]+\z"), F.trim("value").try_cast("bigint")).otherwise(
        number.try_cast("bigint")
    )
    return days.groupBy(F.col("hash_key").alias("day_key")).agg(
        F.max(F.when(F.col("field") == "count", whole)).alias("orders"),
        F.max(F.when(F.col("field") == "money", number)).alias("amount"),
        F.max(F.when(F.col("field") == "success", whole)).alias("successes"),
    )
