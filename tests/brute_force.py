"""A plain-Python restatement of record validation and fact building.

It reads rows one by one with the standard ``json`` and ``datetime`` modules,
independently of the Spark expressions, so tests can compare the two on whole
tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

FIELDS = ("serviceName", "bussinessRst", "chargefee", "requestId", "receiveNotifyTime", "provinceCode")
_WS = re.compile(r"[ \t\r\n]+")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(value):
    """The six fields as text when ``value`` is one JSON object, else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        elif isinstance(v, str):
            out[name] = v
        elif isinstance(v, (dict, list)):
            out[name] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        else:
            out[name] = str(v)
    return out


def province_dim(lines):
    """``{code: name}`` from ``(line_no, line)`` pairs; the last line of a code wins."""
    best = {}
    for line_no, line in sorted(lines):
        tokens = [t for t in _WS.split(line.strip(" \t\r\n")) if t]
        if not tokens:
            continue
        if len(tokens) == 1:
            raise ValueError(f"line {line_no} has one token")
        best[tokens[0]] = tokens[1]
    return best


def compact_millis(text, offset_hours=0):
    if text is None or not re.fullmatch(r"[0-9]{17}", text):
        return None
    try:
        dt = datetime(
            int(text[0:4]), int(text[4:6]), int(text[6:8]), int(text[8:10]),
            int(text[10:12]), int(text[12:14]), int(text[14:17]) * 1000,
            tzinfo=timezone(timedelta(hours=offset_hours)),
        )
    except ValueError:
        return None
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)


def classify(value, dim):
    """``(reason, fact_fields)``: reason None and fields set for a fact; both None for other services."""
    rec = parse_object(value)
    if rec is None:
        return "malformed_json", None
    if rec["serviceName"] is None:
        return "missing_service", None
    if rec["serviceName"].lower() != "rechargenotifyreq":
        return None, None
    if any(rec[k] is None for k in ("bussinessRst", "requestId", "receiveNotifyTime", "provinceCode")):
        return "missing_field", None
    success = rec["bussinessRst"] == "0000"
    fee = rec["chargefee"]
    if success and (fee is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fee)):
        return "bad_fee", None
    if rec["provinceCode"] not in dim:
        return "unknown_province", None
    start = compact_millis(rec["requestId"][:17])
    end = compact_millis(rec["receiveNotifyTime"])
    if start is None or end is None:
        return "bad_timestamp", None
    rid = rec["requestId"]
    return None, {
        "day_key": rid[:8],
        "hour_key": rid[:10],
        "minute_key": rid[:12],
        "province": dim[rec["provinceCode"]],
        "amount": float(fee) if success else 0.0,
        "success": 1 if success else 0,
        "duration_ms": end - start,
        "request_id": rid,
        "result_code": rec["bussinessRst"],
    }


def facts_and_rejects(log_rows, dim, topic="topup-events"):
    """Facts keyed by (partition, offset) and rejects ``{(partition, offset): (value, reason)}``."""
    facts, rejects = {}, {}
    for row in log_rows:
        if row["topic"] != topic:
            continue
        key = (row["partition"], row["offset"])
        reason, fact = classify(row["value"], dim)
        if reason is not None:
            rejects[key] = (row["value"], reason)
        elif fact is not None:
            fact["timestamp"] = row["timestamp"]
            facts[key] = fact
    return facts, rejects
