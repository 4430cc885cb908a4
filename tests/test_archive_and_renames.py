"""The archive of topic records, and results moved to new province names."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from topupflow.operators.renames import rename_counters, rename_rankings, renamed_provinces
from topupflow.plans import io_jobs
from topupflow.schemas import LOG_SCHEMA, PROVINCE_LINES_SCHEMA, RANKING_TABLE_SCHEMA
from topupflow.sinks.log_archive import archive_contents, archive_log, read_log_archive

COUNTERS = "hash_key string, field string, value double"


def record(offset, hour, key=None, value="{}", topic="t"):
    return (topic, 0, offset, datetime(2026, 3, 1, hour, tzinfo=timezone.utc), key, value)


def files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_archive_adds_only_what_is_missing(spark, scratch_dir):
    # From 16:00 UTC on, records arrive on the next day at UTC+8.
    rows = [record(0, 15), record(1, 16, "", ""), record(2, 16, "k", None), record(2, 16, "k", None), record(0, 16, value="é", topic="007")]
    log, parts, whole = spark.createDataFrame(rows, LOG_SCHEMA), f"{scratch_dir}/parts", f"{scratch_dir}/whole"
    archive_log(log.limit(0), parts)
    archive_log(log.where("offset < 2"), parts)
    archive_log(log, parts)
    held = files(parts)
    archive_log(log, parts)
    assert files(parts) == held
    archive_log(log, whole)
    for folder in (parts, whole):
        archive = read_log_archive(spark, folder)
        assert Counter(map(tuple, archive.drop("arrival_day").collect())) == Counter(map(tuple, log.distinct().collect()))
        assert {tuple(r) for r in archive_contents(archive).collect()} == {
            ("t", "20260301", 1, 0, 0, 2), ("t", "20260302", 2, 2, 1, 0), ("007", "20260302", 1, 0, 0, 2)}
    day = read_log_archive(spark, whole).where("arrival_day = '20260301'")
    assert len(day.inputFiles()) >= 1 and {r[0].split("arrival_day=")[1][:8] for r in day.select(F.input_file_name()).collect()} == {"20260301"}
    assert "PartitionFilters: [isnotnull(arrival_day" in day._jdf.queryExecution().executedPlan().toString()


def test_only_unmistakable_old_names_are_replaced(spark):
    lines = [
        "1 Old", "1 Older", "1 New",  # renamed twice
        "2 Split", "3 Split", "2 West", "3 East",  # one name for two codes, told apart today
        "4 Moved", "4 North", "5 Moved",  # still the name of another code
        "6 Pair", "7 Pair", "6 Both", "7 Both", "", "8 Same", "8 Same",
    ]
    names = renamed_provinces(spark.createDataFrame(list(enumerate(lines)), PROVINCE_LINES_SCHEMA))
    assert {tuple(r) for r in names.collect()} == {("Old", "New"), ("Older", "New"), ("Pair", "Both")}

    counters = [
        ("20260301hour", "2026030100Old", 1.0), ("20260301hour", "2026030100New", 2.0), ("20260301hour", "2026030100Split", 3.0),
        ("20260301hour", "20260301Old", 4.0), ("20260301hour", "2026030100old", 5.0), ("x20260301hour", "2026030100Old", 6.0), ("20260301", "Old", None),
    ]
    once = rename_counters(spark.createDataFrame(counters, COUNTERS), names)
    expected = [("20260301hour", "2026030100New", 1.0), *counters[1:]]
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, rename_counters(once, names).collect())) == Counter(expected)

    row = [2026030100, "Old", 0.5, "Split", None, None, 1.0, *["New", 0.1] * 6, "Pair", 0.0]
    table = rename_rankings(spark.createDataFrame([row, row], RANKING_TABLE_SCHEMA), names)
    assert table.columns == RANKING_TABLE_SCHEMA.fieldNames()
    assert [list(r) for r in table.collect()] == [[2026030100, "New", *row[2:19], "Both", 0.0]] * 2


def test_renaming_again_changes_nothing(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    runs = [{tuple(r) for r in io_jobs.province_rename(spark, data, scratch_dir).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
    stored = spark.read.parquet(f"{data}/hour_ranking.parquet").count()
    assert spark.read.parquet(f"{scratch_dir}/hour_ranking").count() == stored
