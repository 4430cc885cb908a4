"""Strict parsing of one JSON object per message, reading chosen fields as text.

Spark's JSON reader is lenient in one way that matters here: it stops after the
first complete value and ignores whatever follows (``{"a":1} junk`` or two
concatenated objects parse as the first object). A message must be exactly one
JSON object, so the value is wrapped as the first element of a two-element
array whose second element is an end marker with the value's own hash::

    [ <value> , {"~end":<hash>} ]

The wrapped text parses to an array of exactly two elements, an object and the
marker, only when the value is one complete JSON object and nothing else. A
value cannot hold its own hash, so it cannot close the array early either. Anything left over, a missing
closing brace, a top-level array, a scalar, ``null`` or an empty string breaks
that shape. It costs a single parse per record and stays inside the JVM.

Field values are read as strings: a JSON string unchanged, a JSON number as it
is written in the message, nested values as their JSON text, JSON ``null`` as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six message fields the reports read, in their wire spelling.
REPORT_FIELDS = (
    "serviceName",
    "bussinessRst",
    "chargefee",
    "requestId",
    "receiveNotifyTime",
    "provinceCode",
)

_END_KEY = "~end"

# Standard JSON only: double quotes, no NaN/Infinity literals, no comments,
# no unquoted names, no leading zeros, no stray backslash escapes.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def parse_json_object(value: Column | str, fields=REPORT_FIELDS) -> Column:
    """Return a struct ``parsed: boolean`` plus one string field per name in ``fields``.

    ``parsed`` is true exactly when ``value`` is one JSON object; then each
    field holds its value as text (null when absent or JSON null). Otherwise
    ``parsed`` is false and every field is null. Field names match exactly.
    """
    value = F.col(value) if isinstance(value, str) else value
    element = T.StructType(
        [T.StructField(name, T.StringType()) for name in fields]
        + [T.StructField(_END_KEY, T.LongType())]
    )
    wrapped = F.from_json(
        F.concat(F.lit("["), value, F.lit(f',{{"{_END_KEY}":'), F.xxhash64(value).cast("string"), F.lit("}]")),
        T.ArrayType(element),
        STRICT_JSON_OPTIONS,
    )
    first = F.get(wrapped, 0)
    ok = F.coalesce(
        (F.size(wrapped) == 2)
        & first.isNotNull()
        & (F.get(wrapped, 1)[_END_KEY] == F.xxhash64(value)),
        F.lit(False),
    )

    def text(name: str) -> Column:
        # The parser respells fractions and exponents, so these numbers are looked up in the
        # message. A name that stands there with several numbers leaves it open which one counts.
        written = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}}]'), F.lit(1))
        literal = F.when(F.size(written) == 1, F.get(written, F.lit(0)))
        same = literal.try_cast("double") == first[name].try_cast("double")
        digits = F.try_variant_get(F.try_parse_json(value), f"$.{name}", "string")
        # Most values have no point, which is found sooner than a pattern is matched.
        respelled = first[name].contains(".") & first[name].rlike(r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z")
        return F.when(respelled, F.when(same, literal).otherwise(F.coalesce(F.when(first[name].contains("E"), digits), first[name]))).otherwise(first[name])

    return F.struct(ok.alias("parsed"), *[F.when(ok, text(name)).alias(name) for name in fields])
