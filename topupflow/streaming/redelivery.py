"""Pass each record of a topic on once, however often it is delivered.

Spark's state remembers which offsets were read, as runs of consecutive offsets. A
partition read without gaps needs one run, however long it is. The state is cut into
ranges of offsets, so a busy partition is not held by one task for ever.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topupflow.operators.timelines import running_sum
from topupflow.schemas import LOG_SCHEMA
from topupflow.sinks.batch_table import read_batches, write_batch
from topupflow.streaming.start import start_query

#: Offsets that share a state.
RANGE = 100_000
DELIVERY_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("passed", T.BooleanType())])


def add_to_runs(firsts: np.ndarray, lasts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive offsets after new ones were read; all arrays are sorted and no offset is in a run yet."""
    starts, ends = np.sort(np.concatenate([firsts, offsets])), np.sort(np.concatenate([lasts, offsets]))
    breaks = starts[1:] > ends[:-1] + 1
    return starts[np.concatenate([[True], breaks])], ends[np.concatenate([breaks, [True]])]


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Mark the rows whose offset was not read before."""
    firsts, lasts = map(np.array, state.get) if state.exists else (np.zeros(0, np.int64),) * 2
    for rows in batches:
        offsets = rows["offset"].to_numpy()
        run = np.searchsorted(firsts, offsets, side="right") - 1
        known = (run >= 0) & (offsets <= lasts[run]) if len(firsts) else np.zeros(len(offsets), dtype=bool)
        passed = ~known & ~rows["offset"].duplicated().to_numpy()
        if passed.any():
            firsts, lasts = add_to_runs(firsts, lasts, np.sort(offsets[passed]))
        yield rows[LOG_SCHEMA.fieldNames()].assign(passed=passed)
    state.update((firsts.tolist(), lasts.tolist()))


def start_redelivery_filter(records: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every delivered row of a stream to ``table_dir`` with whether it is ``passed`` on.

    Texts of rows held back are left out. The query goes on from ``checkpoint_dir`` after a stop.
    """
    state = "firsts array<long>, lasts array<long>"
    keyed = records.withColumn("range", F.floor(F.col("offset") / RANGE)).groupBy("topic", "partition", "range")
    marked = keyed.applyInPandasWithState(_first_deliveries, DELIVERY_SCHEMA, state, "append", GroupStateTimeout.NoTimeout)
    slim = marked.withColumn("value", F.when(F.col("passed"), F.col("value")))
    writer = slim.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, batch_id: write_batch(batch, table_dir, batch_id))
    return start_query(records.sparkSession, writer.outputMode("append").trigger(**(trigger or {"processingTime": "10 seconds"})))


def read_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """All delivered rows; those with ``passed`` are the topic's records, each once."""
    return read_batches(spark, table_dir, DELIVERY_SCHEMA)


def offset_runs(deliveries: DataFrame) -> DataFrame:
    """Unbroken runs of offsets: ``partition, first_offset, last_offset, records, redeliveries``.

    Runs are first found within ranges of offsets. What is then joined across the ranges is
    a row for each of these, not for each offset.
    """
    each = deliveries.groupBy("partition", "offset").agg(F.count(F.when(F.col("passed"), 1)).alias("records"), F.count(F.when(~F.col("passed"), 1)).alias("redeliveries"))
    # The last offset of a range also stands before the next range, to show that a run goes on there.
    ranges = F.sequence(F.floor(F.col("offset") / RANGE), F.floor((F.col("offset") + 1) / RANGE))
    ranged = each.select("*", F.posexplode(ranges).alias("before", "range"))
    # Offsets less their row numbers stay the same until an offset is missing.
    unbroken = F.col("offset") - F.row_number().over(Window.partitionBy("partition", "range").orderBy("offset"))
    own = lambda number: F.sum(F.when(F.col("before") == 0, F.col(number))).alias(number)
    pieces = ranged.withColumn("unbroken", unbroken).groupBy("partition", "range", "unbroken").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), own("records"), own("redeliveries"), (1 - F.max("before")).alias("starts")
    )
    runs = running_sum(pieces, "starts", ["partition"], "range", ["first_offset"]).groupBy("partition", "running")
    return runs.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"), F.sum("redeliveries").alias("redeliveries")).drop("running")
