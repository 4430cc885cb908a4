"""Moving stored results to the new names of provinces that the province file renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.operators.lookup import broadcast_if_small
from topupflow.schemas import RANK_WORDS
from topupflow.sources.province import load_province_dim, province_tokens


def renamed_provinces(lines: DataFrame) -> DataFrame:
    """Names that no code has any more, with the name that took their place: ``old_name, new_name``.

    A name that stood for several codes with different names today is left out, as its
    results cannot be told apart.
    """
    current = load_province_dim(lines).withColumnRenamed("province", "new_name")
    replaced = province_tokens(lines).join(current, "province_code").groupBy(F.col("province").alias("old_name"))
    names = replaced.agg(F.min("new_name").alias("new_name"), F.max("new_name").alias("_other")).where("new_name = _other")
    return names.drop("_other").join(current.select(F.col("new_name").alias("old_name")), "old_name", "left_anti")


def rename_counters(counters: DataFrame, names: DataFrame) -> DataFrame:
    """Counters ``hash_key, field, value`` with old names replaced in the ``<day>hour`` hashes.

    Their fields are ten digits of the hour and a province name. Where two counters meet
    under one name, both rows stay, for the store to add up.
    """
    hourly = F.col("hash_key").rlike(r"\A[0-9]{8}hour\z") & F.col("field").rlike(r"\A[0-9]{10}")
    named = counters.withColumn("old_name", F.when(hourly, F.expr("substring(field, 11)")))
    moved = F.concat(F.substring("field", 1, 10), F.col("new_name"))
    return named.join(broadcast_if_small(names), "old_name", "left").select(
        "hash_key", F.coalesce(moved, F.col("field")).alias("field"), "value"
    )


def rename_rankings(table: DataFrame, names: DataFrame) -> DataFrame:
    """The ranking table with old names replaced at all ten places; every row stays, repeated ones too."""
    columns, names = table.columns, broadcast_if_small(names)
    for place in (f"pro_{word}" for word in RANK_WORDS):
        table = table.join(names.withColumnRenamed("old_name", place), place, "left")
        table = table.withColumn(place, F.coalesce("new_name", place)).drop("new_name")
    return table.select(*columns)
