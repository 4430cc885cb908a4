"""Start streaming queries with as many shuffle partitions as their micro-batches need."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with at most two shuffle partitions for each task slot.

    Every micro-batch commits the state of each partition, however few keys it has, so with
    many more partitions than task slots a batch takes seconds longer. A query keeps the
    number of its first start; one that goes on from its checkpoint is not changed by this.
    """
    session = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(session), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, session)
