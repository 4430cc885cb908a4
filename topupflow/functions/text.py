"""Text predicates and tokenizers used by validation and the dimension loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# ASCII white space as the province file uses it: space, tab, CR, LF.
_WS = "[ \\t\\r\\n]"


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is digits with an optional minus sign and fraction."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of ASCII white space after trimming; a blank line gives []."""
    trimmed = F.regexp_replace(text, f"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{_WS}+")
    )
