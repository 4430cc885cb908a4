"""Pseudonyms for personal data that keep its format, by a keyed Feistel permutation.

Values that pass their own check (a card number's check digit, an address's range, a
real calendar date) are read as one number within everything of the same format. A
Feistel network permutes those numbers under a secret key, and the result is written
back in the same format, with a fresh check digit where there is one. Equal values get
equal pseudonyms in every document, so records stay linked; without the key they cannot
be turned back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import slices

ROUNDS = 8
HEX = "0123456789abcdef"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_CARD = r"(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?![\w-])"
_LOCAL_PHONE = r"\d{3}-\d{3}-\d{4}(?![\w-])"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_DATE = r"(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
#: A value of its own, with which a phone number before it does not go on.
_NEXT = "|".join([_CARD.replace("gap", "next_gap"), _LOCAL_PHONE, _ADDRESS, _DATE])

#: Kinds of values with their patterns; the first that matches a valid value at a place counts.
PATTERNS = {
    "secret": r"\b(?:AKIA[A-Z0-9]{16}|(?<=(?i:password=))[^\s\"']{6,}|(?<=(?i:token = \"))[^\s\"]{16,}(?=\"))",
    "email": r"(?<![\w.+-])[\w.+-]*\w@[\w-]+(?:\.[\w-]+)+",
    "card": rf"(?<![\w.-]){_CARD}",
    "phone": r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:(?: (?!" + _NEXT + r")|[.-]?)\d{2,4}){1,4}(?!\w)|(?<![\w.])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])" + _LOCAL_PHONE,
    "address": rf"(?<![\w.]){_ADDRESS}",
    "date": rf"(?<![\w-]){_DATE}",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_KINDS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_HINT = re.compile(r"[0-9@]|AKIA|(?i:password=|token = )")


class Permutation:
    """A keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        """The number that takes the place of ``value`` among ``size`` numbers of one kind."""
        if size < 2:
            return value
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:  # numbers beyond the size are permuted again until one is below it
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                mixed = blake2b(b"%d/%d/%d/%s" % (i, right, size, kind.encode()), key=self.key, digest_size=half + 7 >> 3).digest()
                left, right = right, left ^ int.from_bytes(mixed) & mask
            value = left << half | right
            if value < size:
                return value


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn's rule) when put after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _alphabet(c: str) -> str:
    return next((a for a in (DIGITS, LOWER, UPPER) if c in a), c)


def _respell(text: str, permute: Permutation, kind: str) -> str:
    """Permute the digits and ASCII letters of a text among all texts of the same shape."""
    hexadecimal = next((h for h in (HEX, HEX.upper()) if len(text) >= 16 and set(text) <= set(h)), None)
    kinds = [hexadecimal or _alphabet(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, kinds, strict=True):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, kind), []
    for alphabet in reversed(kinds):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """Put digits in the places of the digits of ``shape``."""
    found = iter(digits)
    return "".join(next(found) if "0" <= c <= "9" else c for c in shape)


def pseudonym(kind: str, value: str, permute: Permutation) -> str | None:
    """The pseudonym of a value of one kind; None where the value is not valid."""
    digits = "".join(c for c in value if "0" <= c <= "9")
    if kind == "secret":
        start = 4 if value.startswith("AKIA") else 0
        return value[:start] + _respell(value[start:], permute, kind)
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{_respell(name, permute, kind)}@{host}"
    if kind == "card":
        if len(set(digits)) < 2 or check_digit(digits[:-1]) != digits[-1]:
            return None
        body = _respell(digits[:-1], permute, kind)
        return _refill(value, body + check_digit(body))
    if kind == "phone":
        if not 7 <= len(digits) <= 15:
            return None
        country = re.match(r"\+\d{1,3}(?=\D)|\+1", value)
        kept = country.end() - 1 if country else 0
        return _refill(value, digits[:kept] + _respell(digits[kept:], permute, kind))
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, kind).to_bytes(4)))
    try:
        day = date.fromisoformat(value).toordinal()
    except ValueError:
        return None
    return date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind)).isoformat()


def _valid_at(text: str, start: int, permuted: Callable[[str, str], str | None]) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the first valid value at a place, of any kind; of a phone number, also a shorter one."""
    for kind, pattern in _KINDS.items():
        if not (match := pattern.match(text, start)):
            continue
        ends = [match.end()]
        if kind == "phone":
            ends += [i for i in range(match.end() - 1, start, -1) if text[i] in " .-"]
        for end in ends:
            if (end == match.end() or pattern.fullmatch(text, start, end)) and (new := permuted(kind, text[start:end])) is not None:
                return kind, end, new
    return None


def replace_values(text: str, permuted: Callable[[str, str], str | None]) -> tuple[str, list[dict]]:
    """The text with pseudonyms in place of valid values, and where they stand in it."""
    if not _HINT.search(text):
        return text, []
    out, found, at, size, after = [], [], 0, 0, 0
    while match := _FIND.search(text, after):
        start = match.start()
        if (valid := _valid_at(text, start, permuted)) is None:
            after = start + 1
            continue
        kind, after, new = valid
        out += [text[at:start], new]
        size += start - at
        found.append({"kind": kind, "start": size, "length": len(new)})
        size, at = size + len(new), after
    return "".join([*out, text[at:]]), found


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text with its personal data replaced: the id column, ``text`` and ``replaced``.

    ``replaced`` lists the kind, start and length (in characters) of each pseudonym. Use
    the same secret ``key`` to keep values linked between runs. Invalid values, such as a
    card number with a wrong check digit, stay as they are. A null text stays null.
    """
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("text", T.StringType()), T.StructField("replaced", spans)])
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        permuted = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, permute))
        for part in slices(batches):
            found = [(None, []) if t is None else replace_values(t, permuted) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], listed)], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
