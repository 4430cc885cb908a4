"""Reports along time and quantile sketches against plain-Python versions over whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta, timezone
from statistics import median

import pytest

from brute_force import compact_millis, facts_and_rejects, province_dim
from topupflow.operators import timelines
from topupflow.plans import jobs
from topupflow.plans.inputs import RechargeInputs

DAY = 86_400_000


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    """A folder of tables and its facts by position."""
    data_dir = os.path.join(data_root, request.param)
    inp = RechargeInputs(spark, data_dir)
    dim = province_dim([(r.line_no, r.line) for r in inp.province_lines.collect()])
    log = [r.asDict() for r in inp.log.select("topic", "partition", "offset", "value", "timestamp").collect()]
    return data_dir, facts_and_rejects(log, dim)[0]


def peaks(facts):
    """Per day, the largest number in flight and its first moment, from (start, duration, day, text) rows."""
    changes, texts = Counter(), {}
    for start, duration, day, text in facts:
        midnight = start // DAY * DAY
        changes[midnight] += 0
        texts.setdefault(midnight, day + "000000000")
        texts[start] = text
        if duration > 0:
            changes[start] += 1
            changes[start + duration] -= 1
    days, level, best = {f[0] // DAY: f[2] for f in facts}, 0, {}
    for time in sorted(changes):
        level += changes[time]
        if time // DAY in days and level > best.get(days[time // DAY], (0, None))[0]:
            best[days[time // DAY]] = (level, texts[time])
    return {day: best.get(day, (0, None)) for day in days.values()}


def test_peaks_equal_a_plain_sweep(spark, case):
    data_dir, facts = case
    want = peaks([(compact_millis(f["request_id"][:17]), f["duration_ms"], f["day_key"], f["request_id"][:17]) for f in facts.values()])
    got = {r.day_key: (r.peak, r.peak_time) for r in jobs.peak_recharges_in_flight(spark, data_dir).collect()}
    assert got == want


def test_peaks_past_midnight_and_at_equal_moments(spark):
    """Made-up recharges: one over two midnights, some that touch, and days without any in flight."""
    made = [("20260301235900000", 2 * DAY), ("20260302100000000", 1000), ("20260302100001000", 1000), ("20260303120000000", 0), ("20260305120000000", -5), ("20260306000000000", 7)]
    rows = spark.createDataFrame([(t[:8], t + "1", d) for t, d in made], "day_key string, request_id string, duration_ms long")
    got = {r.day_key: (r.peak, r.peak_time) for r in timelines.peak_recharges_in_flight(rows).collect()}
    assert got == {
        "20260301": (1, "20260301235900000"),
        "20260302": (2, "20260302100000000"),
        "20260303": (1, "20260303000000000"),
        "20260305": (0, None),
        "20260306": (1, "20260306000000000"),
    }


def test_streaks_equal_a_plain_scan(spark, case):
    data_dir, facts = case
    groups, want = defaultdict(list), {}
    for (partition, offset), f in facts.items():
        groups[f["day_key"], f["province"]].append((f["request_id"][:17], partition, offset, f["success"]))
    for key, rows in groups.items():
        run = []
        for row in sorted(rows):
            run = [] if row[3] else [*run, row[0]]
            if run and len(run) > want.get(key, (0,))[0]:
                want[key] = (len(run), run[0], run[-1])
    got = {(r.day_key, r.province): (r.failures, r.start_time, r.end_time) for r in jobs.province_failure_streaks(spark, data_dir).collect()}
    assert got == want


def test_restatements_grow_to_the_final_overview(spark, case):
    data_dir, facts = case
    arrived = defaultdict(list)
    for f in facts.values():
        day = (f["timestamp"].replace(tzinfo=timezone.utc) + timedelta(hours=8)).strftime("%Y%m%d")
        arrived[f["day_key"], day].append(f)
    want = {}
    for day_key, day in arrived:
        known = [f for (k, d), rows in arrived.items() if k == day_key and d <= day for f in rows]
        want[day_key, day] = (len(arrived[day_key, day]), len(known), sum(f["success"] for f in known), pytest.approx(sum(f["amount"] for f in known)))
    rows = jobs.daily_overview_restatements(spark, data_dir).collect()
    assert {(r.day_key, r.arrival_day): (r.new_orders, r.orders, r.successes, r.amount) for r in rows} == want
    last = {r.day_key: r.orders for r in sorted(rows, key=lambda r: r.arrival_day)}
    assert last == {r.day_key: r.orders for r in jobs.daily_overview(spark, data_dir).collect()}


def test_unusual_minutes_equal_plain_medians(spark, case):
    data_dir, facts = case
    orders = Counter(f["minute_key"] for f in facts.values())
    days = sorted({m[:8] for m in orders})
    want = {}
    for minute in range(1440):
        time = f"{minute // 60:02}{minute % 60:02}"
        values = [orders[d + time] for d in days]
        usual = median(values)
        spread = median(abs(v - usual) for v in values)
        want |= {d + time: (v, usual, spread, abs(v - usual) > 5 * max(spread, 1)) for d, v in zip(days, values)}
    got = {r.minute_key: (r.orders, r.usual_orders, r.spread, r.unusual) for r in jobs.unusual_minutes(spark, data_dir).collect()}
    assert got == want


def test_an_outage_and_a_surge_stand_out(spark):
    """Made-up days with 20 orders at noon, but for one outage and one surge."""
    noon = {f"202603{d:02}1200": 20 + d % 3 for d in range(1, 31)} | {"202603071200": 0, "202603091200": 900}
    rows = spark.createDataFrame([(m, n) for m, n in noon.items() if n] + [("202603070000", 1)], "minute_key string, orders long")
    assert {r.minute_key for r in timelines.unusual_minutes(rows).where("unusual").collect()} == {"202603071200", "202603091200"}


def test_percentiles_from_sketches_keep_their_rank_error(spark, case):
    data_dir, facts = case
    groups = defaultdict(list)
    for f in facts.values():
        for level, key in (("day_province", (f["day_key"], f["province"])), ("day", (f["day_key"], None)), ("province", (None, f["province"])), ("total", (None, None))):
            groups[level, *key].append(f["duration_ms"])
    rows = {(r.level, r.day_key, r.province): r for r in jobs.processing_time_sketches(spark, data_dir).collect()}
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        row, n = rows[key], len(values)
        assert row.orders == n and row.p50_ms <= row.p95_ms <= row.p99_ms
        for q, found in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert found in values
            assert sum(v <= found for v in values) >= (q - 0.01) * n
            assert sum(v < found for v in values) <= (q + 0.01) * n
