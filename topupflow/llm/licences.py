"""Licence scans: passages of normalised text compared to licence templates.

Texts and templates lose case and punctuation, and their overlapping word pairs are
compared by the Dice coefficient. A passage can only reach the threshold if its size
lies within fixed bounds around the template's and it shares enough pairs, so most
templates are ruled out before anything is compared. Versions of a licence may differ by
one word, so a passage must also state the version of its template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.licence_texts import LICENCE_TEXTS
from topupflow.llm.texts import mix, slices, span_hashes, utf8, words

#: Bytes after normalisation: A-Z in lower case, and a space for all ASCII characters but letters and digits.
_PLAIN = np.frombuffer(bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower(), np.uint8)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the pairs of neighbouring words of normalised texts, their texts, and the number of each pair's first word."""
    starts, ends, first = words(_PLAIN[data], offsets)
    hashes = span_hashes(_PLAIN[data], starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    whole = np.flatnonzero(owner[:-1] == owner[1:])
    return pairs[whole], owner[whole], whole - first[owner[whole]]


def versions(text: str) -> set[str]:
    """The numbers in a text, such as 2.1, without zeros after the last point."""
    return {re.sub(r"(\.0)+$", "", number) for number in re.findall(r"[0-9]+(?:\.[0-9]+)*", text)}


class Passages:
    """Parts of a text by the numbers of their words."""

    def __init__(self, text: str):
        data, offsets = utf8(pa.array([text], pa.string()))
        self.data, (self.starts, self.ends, _) = data, words(_PLAIN[data], offsets)

    def __call__(self, first: int, last: int) -> str:
        return self.data[self.starts[first] : self.ends[last]].tobytes().decode(errors="replace")


class Templates:
    """Licence templates as sets of word pairs."""

    def __init__(self, texts: list[tuple[str, str]], threshold: float):
        self.names, self.threshold = [name for name, _ in texts], threshold
        pairs, owner, _ = word_pairs(*utf8(pa.array([t for _, t in texts], pa.string())))
        self.sets = [np.unique(pairs[owner == i]) for i in range(len(texts))]
        self.all = np.unique(pairs)
        # Names end in a version with a point, such as GPL-3.0; the 2 of BSD-2-Clause is none.
        named = [versions(" ".join(re.findall(r"-([0-9]+\.[0-9]+)", name))) for name, _ in texts]
        self.versions = [v & versions(text) for v, (_, text) in zip(named, texts, strict=True)]

    def best(self, pairs: np.ndarray, at: np.ndarray, text: str) -> tuple[float, int, int, int] | None:
        """The likeliest template for a text: Dice coefficient, template, and first and last word of the passage.

        ``pairs`` are those word pairs of the text that any template has, ``at`` their places.
        """
        found, passage = None, None
        for i, template in enumerate(self.sets):
            size = len(template)
            least = self.threshold * size / (2 - self.threshold)  # fewer shared pairs, or a shorter passage, cannot do
            most = (2 - self.threshold) * size / self.threshold
            own = np.isin(pairs, template)
            if np.count_nonzero(own) < least:
                continue
            mine, places = pairs[own], at[own]
            for a in range(len(mine)):
                seen: set[int] = set()
                for b in range(a, len(mine)):
                    length = int(places[b] - places[a]) + 1
                    if length > most:
                        break
                    seen.add(int(mine[b]))
                    dice = 2 * len(seen) / (size + length)
                    if length >= least and dice >= self.threshold and (found is None or (dice, size) > found[0]):
                        passage = passage or Passages(text)
                        if not self.versions[i] <= versions(passage(int(places[a]), int(places[b]) + 1)):
                            continue
                        found = (dice, size), i, int(places[a]), int(places[b]) + 1
        return found and (found[0][0], *found[1:])


def scan_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence that each whole text most likely states, for every row of ``docs``.

    ``texts`` are templates as (name, text), by default the usual notices and short
    licences. Columns: the id column, ``licence``, ``dice`` (0 where no passage reaches
    ``threshold``; ``licence`` is null then), ``first_word`` and ``last_word`` of the
    passage, counted from 0 in the normalised text. Among equals the longest template
    counts, then the first listed. Null and empty texts have no licence.
    """
    known = list(texts or LICENCE_TEXTS)
    fields = [("licence", T.StringType()), ("dice", T.DoubleType()), ("first_word", T.IntegerType()), ("last_word", T.IntegerType())]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(*f) for f in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(known, threshold)
        for part in slices(batches):
            pairs, owner, at = word_pairs(*utf8(part.column(1)))
            place = np.searchsorted(templates.all, pairs)
            place[place == len(templates.all)] = 0
            hits = np.flatnonzero(templates.all[place] == pairs) if len(templates.all) else place[:0]
            found: list = [None] * part.num_rows
            bounds = np.searchsorted(owner[hits], np.arange(part.num_rows + 1))
            for row in np.flatnonzero(np.diff(bounds)).tolist():
                own = hits[bounds[row] : bounds[row + 1]]
                found[row] = templates.best(pairs[own], at[own], part.column(1)[row].as_py())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([f and templates.names[f[1]] for f in found], pa.string()),
                    pa.array([f[0] if f else 0.0 for f in found]),
                    pa.array([f and f[2] for f in found], pa.int32()),
                    pa.array([f and f[3] for f in found], pa.int32()),
                ],
                names=schema.names,
            )

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
