"""Streaming sources of topic records, with admission control.

With a broker connector, :func:`kafka_log_stream` subscribes to the topic and
caps each micro-batch with ``maxOffsetsPerTrigger`` (a total over all
partitions). Without one, a folder of Parquet record files stands in for the
topic: :func:`stage_topic_files` lays the distinct positions of a stored log
out as files of at most ``max_records_per_file`` records, and
:func:`file_log_stream` reads them with ``maxFilesPerTrigger``, so a batch
never exceeds ``max_files_per_trigger * max_records_per_file`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.schemas import DEFAULT_TOPIC, LOG_SCHEMA

# The stand-in topic's record columns.
RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; records as ``topic, partition, offset, timestamp, key, value``.

    ``starting_offsets`` is ``earliest``, ``latest`` or the per-partition JSON
    built by :func:`starting_offsets_json`; it applies only to a new
    checkpoint, after which the checkpoint decides.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def starting_offsets_json(
    parsed_ledger: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC, partitions: int = 0
) -> str:
    """Per-partition starting offsets of ``group_id`` as the JSON the broker source takes.

    The ledger holds one row per partition, so it is small enough to bring to
    the driver. The source wants every partition named: pass the topic's number of
    ``partitions``, and those without a stored offset start from the earliest (-2).
    """
    import json

    rows = (
        parsed_ledger.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .select("partition", "next_offset")
        .collect()
    )
    if not rows:
        return "earliest"
    starts = dict.fromkeys(map(str, range(partitions)), -2)
    starts |= {str(r["partition"]): int(r["next_offset"]) for r in rows}
    return json.dumps({topic: starts})


def stage_topic_files(
    log: DataFrame,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    max_records_per_file: int = 50_000,
    redeliveries: bool = False,
) -> None:
    """Lay out the topic's distinct positions as record files, oldest send times first.

    Each position is written once, as a broker holds it, or with ``redeliveries`` as
    often as the log has it. Records are
    range-partitioned by send time, by as many tasks as the data needs, and no
    file holds more than ``max_records_per_file`` records.
    """
    rows = log.where(F.col("topic") == topic).select(*RECORD_COLUMNS).repartitionByRange("timestamp", "partition", "offset")
    # Copies of a record are in the same range, so removing them takes no further shuffle.
    records = (rows if redeliveries else rows.distinct()).sortWithinPartitions("timestamp", "partition", "offset")
    records.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).parquet(folder)
    _date_in_order(log.sparkSession, folder)


def _date_in_order(spark: SparkSession, folder: str) -> None:
    """Give record files modification times in the order of their names, which is that of their records.

    A file stream reads the oldest file first, but tasks write their files side by side.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "part-*")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted((s.getPath().getName(), s.getModificationTime(), s.getPath()) for s in files.globStatus(path))
    first = min((time for _, time, _ in found), default=0)
    for i, (_, _, file) in enumerate(found):
        files.setTimes(file, first + i, -1)


def file_log_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the record files in ``folder`` with the declared record schema."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
