"""Generated inputs: Spark expressions against the plain-Python rules, row for row."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as bf
from topupflow.functions import compact_epoch_millis, parse_json_object

FIELDS = bf.FIELDS
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
scalar = st.one_of(text, st.integers(-10**20, 10**20), st.none(), st.booleans(),
                   st.sampled_from(["0000", "0", " 0000", "reChargeNotifyReq", "RECHARGENOTIFYREQ", ""]))
nested = st.one_of(st.lists(st.integers(0, 9), max_size=3), st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 9), max_size=2))
field_value = st.one_of(scalar, nested)
objects = st.dictionaries(st.sampled_from(FIELDS + ("extra", "Service", "servicename")), field_value, max_size=8)


@st.composite
def messages(draw):
    """Made-up message text: a JSON object, sometimes damaged or not an object."""
    body = json.dumps(draw(objects), ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "none", "cut", "junk", "array", "quotes", "pad", "scalar", "twice"]))
    if damage == "cut":
        return body[: draw(st.integers(0, max(len(body) - 1, 0)))]
    if damage == "junk":
        return body + draw(st.sampled_from([" x", "}", "]", ",{}", "{}", "\n1"]))
    if damage == "array":
        return "[" + body + "]"
    if damage == "quotes":
        return body.replace('"', "'")
    if damage == "pad":
        return draw(st.sampled_from([" ", "\n", "\t", "\r\n"])) + body + draw(st.sampled_from(["", " ", "\n"]))
    if damage == "scalar":
        return draw(st.sampled_from(["1", '"s"', "null", "true", "", "NaN"]))
    if damage == "twice":
        return body + body
    return body


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(messages(), min_size=40, max_size=40))
def test_json_fields_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = df.select("i", parse_json_object("value").alias("j")).orderBy("i").collect()
    for row, value in zip(rows, values):
        want = bf.parse_object(value)
        if want is None:
            assert not row.j.parsed, value
            assert all(row.j[f] is None for f in FIELDS)
        else:
            assert row.j.parsed, value
            assert {f: row.j[f] for f in FIELDS} == want, value


digits = st.text(alphabet="0123456789", min_size=17, max_size=17)
plausible = st.builds(
    lambda y, mo, d, h, mi, s, ms: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}",
    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
    st.integers(0, 60), st.integers(0, 60), st.integers(0, 999),
)
stamps = st.one_of(digits, plausible, plausible, st.text(alphabet="0123456789-: ", min_size=15, max_size=19))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(stamps, min_size=60, max_size=60))
def test_compact_timestamps_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r.ms for r in df.select("i", compact_epoch_millis(F.col("s")).alias("ms")).orderBy("i").collect()]
    assert got == [bf.compact_millis(v) for v in values]


# Made-up province file for generated records.
LINES = [(1, "100 北京"), (2, "200 广东"), (3, "210 上海"), (4, "220 O'Brannock")]


def stamp(y, mo, d, h, mi, s, ms):
    return f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}"


times = st.builds(stamp, st.integers(2025, 2026), st.integers(1, 13), st.integers(1, 31), st.integers(0, 23),
                  st.integers(0, 59), st.integers(0, 60), st.integers(0, 999))
request_ids = st.one_of(times.map(lambda t: t + "123456789012345"), times, st.sampled_from(["2026030", "", "x" * 20]))
notify_fields = st.fixed_dictionaries(
    {},
    optional={
        "serviceName": st.sampled_from(["reChargeNotifyReq", "RECHARGENOTIFYREQ", "rechargenotifyreq", " reChargeNotifyReq",
                                        "reChargeNotifyReq​", "sendRechargeReq", None]),
        "bussinessRst": st.sampled_from(["0000", "0000", "0", "00000", " 0000", "", "9999", None]),
        "chargefee": st.one_of(st.sampled_from(["5000", "1000.5", "-3", "abc", "NaN", "Infinity", "", "1.", None]),
                               st.integers(0, 100000)),
        "requestId": request_ids,
        "receiveNotifyTime": st.one_of(times, st.sampled_from(["202603011200000000", "2026-03-01 12:00"])),
        "provinceCode": st.one_of(st.sampled_from(["100", "200", "210", "220", "999", " 100", ""]), st.sampled_from([100, 200])),
    },
)


@st.composite
def notifications(draw):
    """Made-up notification text, sometimes damaged."""
    body = json.dumps(draw(notify_fields), ensure_ascii=False)
    if draw(st.integers(0, 9)) == 0:
        return body[:-1]
    return body


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(notifications(), min_size=60, max_size=60))
def test_classification_matches_python(spark, values):
    from datetime import datetime, timezone

    from topupflow.operators import facts
    from topupflow.schemas import LOG_SCHEMA
    from topupflow.sources.province import load_province_dim

    dim = load_province_dim(spark.createDataFrame(LINES, "line_no bigint, line string"))
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    log = spark.createDataFrame([("topup-events", 0, i, t0, None, v) for i, v in enumerate(values)], LOG_SCHEMA)
    classified = facts.classify_records(log, dim)
    got = {r.offset: r for r in classified.collect()}
    kept = {r.offset: r for r in facts.recharge_facts(log, dim).collect()}
    py_dim = bf.province_dim(LINES)
    for i, value in enumerate(values):
        reason, fact = bf.classify(value, py_dim)
        assert got[i].reject_reason == reason, value
        if fact is None:
            assert i not in kept, value
        else:
            row = kept[i]
            assert (row.day_key, row.hour_key, row.minute_key, row.province, row.amount, row.success, row.duration_ms) == (
                fact["day_key"], fact["hour_key"], fact["minute_key"], fact["province"],
                fact["amount"], fact["success"], fact["duration_ms"]), value
