"""Records that pass a second check, arrive late or are delivered again, against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brute_force import facts_and_rejects, province_dim
from topupflow.plans import io_jobs, jobs
from topupflow.plans.inputs import RechargeInputs
from topupflow.sources.province import load_province_dim
from topupflow.streaming import redelivery
from topupflow.streaming.books import RevenueBooks
from topupflow.streaming.redelivery import add_to_runs, read_deliveries


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def as_dict(df):
    return {(r.hash_key, r.field): r.value for r in df.collect()}


def plain(inp, lines=10**9):
    dim = province_dim([(r.line_no, r.line) for r in inp.province_lines.collect() if r.line_no <= lines])
    return facts_and_rejects([r.asDict() for r in inp.log.select("topic", "partition", "offset", "value", "timestamp").collect()], dim)


def posted_hour(fact):
    arrived = (fact["timestamp"].replace(tzinfo=timezone.utc) + timedelta(hours=8)).strftime("%Y%m%d%H")
    return max(arrived, (datetime.strptime(fact["hour_key"], "%Y%m%d%H") + timedelta(hours=1)).strftime("%Y%m%d%H"))


def test_posted_revenue_never_changes(spark, data_dir, scratch_dir, monkeypatch):
    inp, want = RechargeInputs(spark, data_dir), defaultdict(lambda: [0, 0.0])
    for fact in plain(inp)[0].values():
        row = want[fact["hour_key"], posted_hour(fact)]
        row[0] += fact["success"]
        row[1] += fact["amount"]
    monkeypatch.setattr(io_jobs._staged_stream, "__defaults__", (inp.log.count() // 4, None))
    posted, add_batch = {}, RevenueBooks.add_batch

    def checked(books, facts, batch_id):
        add_batch(books, facts, batch_id)
        rows = books.posted().collect()
        now = {(r.hour_key, r.posted_hour): (r.successes, r.amount) for r in rows}
        assert len(rows) == len(now) and posted.items() <= now.items()
        posted.update(now)
        if batch_id == 1 and "stopped" not in posted:
            monkeypatch.setattr(RevenueBooks, "add_batch", resumed)
            raise RuntimeError("stopped")

    def resumed(books, facts, batch_id):
        add_batch(books, facts, batch_id)
        assert posted.items() <= {(r.hour_key, r.posted_hour): (r.successes, r.amount) for r in books.posted().collect()}.items()

    monkeypatch.setattr(RevenueBooks, "add_batch", checked)
    with pytest.raises(Exception, match="stopped"):
        io_jobs.stream_final_hourly_revenue(spark, data_dir, scratch_dir)
    rows = io_jobs.stream_final_hourly_revenue(spark, data_dir, scratch_dir).collect()
    assert posted and len(rows) == len(want)
    assert {(r.hour_key, r.posted_hour): [r.successes, pytest.approx(r.amount)] for r in rows} == want


def test_each_position_is_passed_on_once(spark, data_dir, scratch_dir):
    rows = [(r.partition, r.offset) for r in RechargeInputs(spark, data_dir).log.where("topic = 'topup-events'").select("partition", "offset").collect()]
    seen, want = Counter(rows), []
    for partition, offset in sorted(seen):
        if want and want[-1][0] == partition and want[-1][2] == offset - 1:
            want[-1][2:] = [offset, want[-1][3] + 1, want[-1][4] + seen[partition, offset] - 1]
        else:
            want.append([partition, offset, offset, 1, seen[partition, offset] - 1])
    for _ in range(2):  # the second run reads nothing again
        got = io_jobs.stream_redelivery_filter(spark, data_dir, scratch_dir, batch_records=len(rows) // 3).collect()
        assert sorted([r.partition, r.first_offset, r.last_offset, r.records, r.redeliveries] for r in got) == want
    passed = read_deliveries(spark, os.path.join(scratch_dir, "passed")).where("passed")
    whole = jobs.log_topic_read(spark, data_dir).select("partition", "offset", "value")
    assert passed.select("partition", "offset", "value").exceptAll(whole).count() == 0 and passed.count() == whole.count()


def test_runs_across_ranges_are_found_in_one_reading(spark, monkeypatch):
    monkeypatch.setattr(redelivery, "RANGE", 5)
    # Unbroken through several ranges; ending with a range; beginning with one; only a last offset; every other offset.
    offsets = {0: range(3, 18), 1: [*range(5), *range(6, 10), 14], 2: [*range(5, 8), 9, 10, 19, 25], 3: range(0, 30, 2)}
    rows = [(partition, offset, True) for partition, found in offsets.items() for offset in found]
    rows += [(0, 4, False), (0, 9, False), (0, 9, False), (1, 4, False), (None, 1, True), (0, None, True)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    deliveries = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), "partition int, offset long, passed boolean")
    want = []
    for partition, found in offsets.items():
        for offset in found:
            again = rows.count((partition, offset, False))
            if want and want[-1][0] == partition and want[-1][2] == offset - 1:
                want[-1][2:] = [offset, want[-1][3] + 1, want[-1][4] + again]
            else:
                want.append([partition, offset, offset, 1, again])
    got = redelivery.offset_runs(deliveries).collect()
    assert sorted([r.partition, r.first_offset, r.last_offset, r.records, r.redeliveries] for r in got) == want
    assert read.value == len(rows)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 40)), max_size=5))
def test_runs_hold_exactly_the_offsets_read(batches):
    firsts = lasts = np.zeros(0, np.int64)
    seen = set()
    for batch in batches:
        if new := sorted(batch - seen):
            firsts, lasts = add_to_runs(firsts, lasts, np.array(new))
        seen |= batch
        assert sorted(seen) == [i for a, b in zip(firsts, lasts) for i in range(a, b + 1)]
        assert all(a > b + 1 for a, b in zip(firsts[1:], lasts[:-1]))
