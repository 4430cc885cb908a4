"""An archive of topic records, kept after the topic itself has dropped them.

Records are filed in Parquet folders by topic and arrival day, so a job that reads some
days lists and reads only those. Archiving again adds only what is missing: a run that was
stopped is simply repeated. Two runs at the same time may both add the same record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.operators.timelines import arrival_day
from topupflow.schemas import LOG_SCHEMA
from topupflow.sinks.batch_table import read_if_present

ARCHIVE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("arrival_day", T.StringType())])
_POSITION = ["topic", "partition", "offset"]


def read_log_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived records with their ``arrival_day``; filter on it and on ``topic`` to read less."""
    held = read_if_present(spark, archive_dir, ARCHIVE_SCHEMA)
    return spark.createDataFrame([], ARCHIVE_SCHEMA) if held is None else held.select(*ARCHIVE_SCHEMA.fieldNames())


def archive_log(log: DataFrame, archive_dir: str) -> None:
    """Add the records of ``log`` that the archive does not hold, each position once, all columns unchanged.

    Only the archived days between the first and the last arrival in ``log`` are searched.
    """
    day = arrival_day(F.col("timestamp"))
    first, last = log.agg(F.min(day), F.max(day)).first()
    held = read_log_archive(log.sparkSession, archive_dir).where(F.col("arrival_day").between(first, last))
    new = log.select(*LOG_SCHEMA.fieldNames(), day.alias("arrival_day")).dropDuplicates(_POSITION)
    new = new.join(held.select(*_POSITION), _POSITION, "left_anti")
    # Gathers each day in few files, and still splits a busy day between tasks.
    filed = new.hint("rebalance", F.col("topic"), F.col("arrival_day"))
    filed.write.mode("append").partitionBy("topic", "arrival_day").parquet(archive_dir)


def archive_contents(archive: DataFrame) -> DataFrame:
    """Per topic and arrival day: records, those with a key, those without a value, and bytes of the values."""
    return archive.groupBy("topic", "arrival_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("key").alias("keyed_records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
    )
