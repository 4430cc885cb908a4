"""Sinks: counter store, ranking table and publishing, including replays."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F
from topupflow.sinks import batch_table
from topupflow.sinks.publish import publish_lines, read_published

COUNTERS = "hash_key string, field string, value double"
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def as_dict(df):
    return {(r.hash_key, r.field): r.value for r in df.collect()}


def wide_row(hour, *pairs):
    cells = [hour]
    for i in range(10):
        cells += list(pairs[i]) if i < len(pairs) else [None, None]
    return cells


def test_publish_round_trip_keeps_text(spark, scratch_dir):
    # Invented lines, including empty text and invalid JSON; equal lines stay separate.
    lines = spark.createDataFrame([("{\"a\":1}",), ("",), ("{bad",), ("{\"a\":1}",)], "value string")
    folder = os.path.join(scratch_dir, "topic")
    publish_lines(lines, folder=folder)
    back = read_published(spark, folder)
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in lines.collect())
    assert back.where(F.col("key").isNotNull()).count() == 0


@pytest.fixture()
def streaming_run(spark, monkeypatch):
    """Batches as a streaming query writes them, with two to a part."""
    monkeypatch.setattr(batch_table, "FOLD_EVERY", 2)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "a-query")
    yield
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)


def test_a_replayed_batch_takes_the_place_of_its_first_attempt(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    read = lambda: sorted(tuple(r) for r in batch_table.read_batches(spark, table, schema).select("k", "v", "batch_id").collect())
    schema = spark.createDataFrame([("a", 1)], "k string, v long").schema
    assert read() == []
    for batch_id, value in ((0, 1), (1, 2), (0, 5)):
        batch_table.write_batch(spark.createDataFrame([("a", value)], schema), table, batch_id)
    with pytest.raises(Exception, match="lost"):
        batch_table.write_batch(spark.range(1).select(F.raise_error(F.lit("lost")).alias("k"), F.col("id").alias("v")), table, 2)
    assert read() == [("a", 2, 1), ("a", 5, 0)]


def recorded(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_latest_values_stay_when_batches_are_folded(spark, scratch_dir, streaming_run):
    table, schema = os.path.join(scratch_dir, "totals"), spark.createDataFrame([("a", 1)], "k string, v long").schema
    latest = lambda rows: batch_table.latest_per_key(rows, ["k"], ["v"])
    want = {}
    for batch_id, batch in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"b": 7, "c": 1}, {}, {"a": 9}]):
        batch_table.write_batch(spark.createDataFrame(list(batch.items()), schema), table, batch_id, latest)
        want |= batch
        stored = batch_table.read_batches(spark, table, schema)
        assert {r.k: r.v for r in latest(stored).collect()} == want
    assert not [path for path in stored.inputFiles() if "/part=0/" in path or "/part=1/" in path]
