"""Publishing log lines as keyless messages, in bulk.

With a message broker connector on the classpath, lines go to the topic via
Spark's ``kafka`` writer. Without one, the target is a folder that stands in
for the topic: each message becomes a Parquet row ``(key, value)``, which a
file stream reads back with the same columns. Messages keep their text
unchanged, including empty or invalid JSON; equal lines stay separate
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)


def publish_lines(
    lines: DataFrame,
    folder: str | None = None,
    kafka_options: dict | None = None,
    topic: str | None = None,
) -> None:
    """Publish the ``value`` column of ``lines`` as keyless messages.

    Give ``kafka_options`` (``kafka.bootstrap.servers`` and so on) and
    ``topic`` for a broker, or ``folder`` for the file stand-in.
    """
    messages = lines.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
    if kafka_options is not None:
        writer = messages.write.format("kafka").options(**kafka_options)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if folder is None:
        raise ValueError("give a folder or kafka options")
    messages.write.mode("append").parquet(folder)


def read_published(spark, folder: str) -> DataFrame:
    """The messages published to a stand-in folder."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
