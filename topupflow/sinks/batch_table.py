"""Parquet tables that streaming queries add to batch by batch.

Spark writes each batch to a folder named by the run and the batch, in overwrite mode, so
a batch replayed after a failure takes the place of its first attempt. The run is the
streaming query, which keeps its id when it restarts from its checkpoint. A query under a
new checkpoint counts its batches from 0 again, but in folders of its own.

Tables whose rows can be combined take a function that does it (``fold``). Every
:data:`FOLD_EVERY` batches a run then begins a new part with the combined rows of the part
before, and readers list and read the newest part only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The run of everything that no streaming query writes.
BATCH_RUN = "batch"
FOLD_EVERY = 100

_PLACE = [T.StructField("run", T.StringType()), T.StructField("part", T.IntegerType()), T.StructField("batch_id", T.LongType())]


def current_run(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled, or :data:`BATCH_RUN`."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or BATCH_RUN


def write_batch(
    df: DataFrame,
    table_dir: str,
    batch_id: int,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    run: str | None = None,
) -> None:
    """Write one batch of the current run, in place of what an earlier attempt left of it."""
    spark, run = df.sparkSession, run or current_run(df.sparkSession)
    # Only a streaming query is sure to count its batches without gaps.
    part = batch_id // FOLD_EVERY if fold and run != BATCH_RUN else 0
    folder = os.path.join(table_dir, f"run={run}", f"part={part}")
    if part and batch_id % FOLD_EVERY == 0:
        before = _read(spark, table_dir, df.schema, [os.path.join(table_dir, f"run={run}", f"part={part - 1}")])
        fold(before).select(*df.columns).write.mode("overwrite").parquet(os.path.join(folder, "batch_id=-1"))
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={int(batch_id)}"))


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _read(spark: SparkSession, table_dir: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, *_PLACE])).option("basePath", table_dir).parquet(*folders)


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in whatever file system they are."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(s.getPath()) for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of all runs with their ``run`` and ``batch_id``; combined rows have the batch -1. Empty if nothing was written."""
    newest = {path: 0 for path in _found(spark, os.path.join(table_dir, "run=*"))}
    for path in _found(spark, os.path.join(table_dir, "run=*", "part=*", "batch_id=-1", "_SUCCESS")):
        run, part = path.split("/part=")
        newest[run] = max(newest[run], int(part.split("/")[0]))
    if not newest:
        return spark.createDataFrame([], T.StructType([*schema.fields, _PLACE[0], _PLACE[2]]))
    return _read(spark, table_dir, schema, [f"{run}/part={part}" for run, part in newest.items()]).drop("part")


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each run and key, the values written by the run's latest batch that wrote that key."""
    latest = batches.groupBy("run", *keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
