"""Readers for the topic log, the province file, stored offsets and counters."""

from topupflow.sources.counters import counter_store_daily_view, read_counter_store, stored_counters
from topupflow.sources.ledger import ledger_parse, read_offset_ledger
from topupflow.sources.log import (
    DEFAULT_TOPIC,
    read_log,
    resume_from_ledger,
    topic_records,
)
from topupflow.sources.province import (
    load_province_dim,
    province_code_conflicts,
    province_tokens,
    read_province_lines,
)

__all__ = [
    "DEFAULT_TOPIC",
    "read_log",
    "topic_records",
    "resume_from_ledger",
    "read_province_lines",
    "province_tokens",
    "load_province_dim",
    "province_code_conflicts",
    "read_offset_ledger",
    "ledger_parse",
    "read_counter_store",
    "stored_counters",
    "counter_store_daily_view",
]
