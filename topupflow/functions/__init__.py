"""Column-level building blocks: strict JSON fields, compact timestamps, text checks."""

from topupflow.functions.json_fields import REPORT_FIELDS, parse_json_object
from topupflow.functions.text import DECIMAL_TEXT, is_decimal_text, whitespace_tokens
from topupflow.functions.timefmt import compact_epoch_millis, compact_timestamp

__all__ = [
    "REPORT_FIELDS",
    "parse_json_object",
    "DECIMAL_TEXT",
    "is_decimal_text",
    "whitespace_tokens",
    "compact_timestamp",
    "compact_epoch_millis",
]
