"""Removal of lines that many documents share, decided on line hashes alone.

Each task first settles what it can see itself: if enough of its own documents hold
a line, all but the one with the largest id lose it, and only that one is sent on.
So a line that stands in a third of all documents sends a row or two from each slice
of texts, not one from each document. The open cases are range-partitioned by line
hash and sorted by document, largest id first, and position; one pass over that order
keeps the first document of each line and drops the others. The result is one
compressed bitmap of kept lines for each document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import slices

BLANKS = " \t\n\x0b\x0c\r"
#: Bytes of text over which one task settles lines before anything is sent.
SLICE = 8 << 20


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line without outer white space and with A-Z in lower case; None for short lines."""
    line = line.strip(BLANKS)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def _order(doc) -> tuple:
    """Documents by id, those without one first."""
    return doc is not None, doc


def _settled_lines(min_chars: int, min_docs: int, names: list[str]):
    """Rows of what a slice settles itself (``line`` null) and of what stays open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            docs, tags = part.column(0).to_pylist(), part.column(2).to_pylist()
            found: dict[bytes, dict] = {}
            counts = []
            for row, text in enumerate(part.column(1).to_pylist()):
                lines = (text or "").split("\n")
                counts.append(len(lines))
                for at, line in enumerate(lines):
                    if key := line_key(line, min_chars):
                        found.setdefault(key, {}).setdefault(docs[row], {}).setdefault(row, []).append(at)
            settled: dict[int, list[int]] = {}
            out = []
            for key, holders in found.items():
                if enough := len(holders) >= min_docs:
                    last = max(holders, key=_order)
                    for doc, rows in holders.items():
                        if doc != last:
                            for row, at in rows.items():
                                settled.setdefault(row, []).extend(at)
                    holders = {last: holders[last]}
                out += [(key, key, enough, row, at) for rows in holders.values() for row, at in rows.items()]
            for row, at in settled.items():  # dealt out by document, as no line needs them together
                out.append((blake2b(repr((docs[row], tags[row])).encode(), digest_size=16).digest(), None, True, row, at))
            rows = [x[3] for x in out]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x in out], pa.binary()),
                    pa.array([x[1] for x in out], pa.binary()),
                    pa.array([x[2] for x in out], pa.bool_()),
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([tags[r] for r in rows], pa.int64()),
                    pa.array([counts[r] for r in rows], pa.int32()),
                    pa.array([x[4] for x in out], pa.list_(pa.int32())),
                ],
                names=names,
            )

    return run


def _dropped_lines(min_docs: int):
    """Pass over lines sorted by hash and descending document; yields the rows that lose the line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = first = last = None
        docs, waiting = 0, []
        for batch in batches:
            names, out = batch.schema.names, []
            keys, enough, ids = batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for i, key in enumerate(keys):
                if key is None:
                    out.append(batch.slice(i, 1))
                    continue
                if key != line:
                    line, first, last, docs, waiting = key, ids[i], ids[i], 1, []
                elif ids[i] != last:
                    last, docs = ids[i], docs + 1
                if enough[i]:
                    docs = max(docs, min_docs)
                if ids[i] != first:
                    waiting.append(batch.slice(i, 1))
                if docs >= min_docs and waiting:
                    out += waiting
                    waiting = []
            if out:
                table = pa.Table.from_batches(out).combine_chunks()
                yield from table.select(names[3:]).to_batches()

    return run


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    A line counts by its text without outer white space, with A-Z in lower case. Lines of
    at least ``min_chars`` characters found in at least ``min_docs`` documents go from all
    documents but the one with the largest id. Columns: ``doc``, ``text_hash`` (the
    ``xxhash64`` of the text, which tells rows with the same id apart), ``n_lines`` and
    ``keep``, a zlib-compressed bitmap with a set bit for each line to keep.

    Rows with equal ids count as one document. A missing id is a document of its own that
    comes before all others; null and empty texts are one empty line.
    """
    id_type = docs.schema[id_col].dataType
    row = [T.StructField("doc", id_type), T.StructField("text_hash", T.LongType()), T.StructField("n_lines", T.IntegerType()), T.StructField("lines", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([T.StructField("dealt", T.BinaryType()), T.StructField("line", T.BinaryType()), T.StructField("enough", T.BooleanType()), *row])
    text = F.col(text_col).cast("string")
    lines = docs.select(F.col(id_col).alias("doc"), text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(_settled_lines(min_chars, min_docs, schema.names), schema)
    dropped = (
        lines.repartitionByRange("dealt")
        .sortWithinPartitions("dealt", F.desc_nulls_last("doc"), "lines")
        .mapInArrow(_dropped_lines(min_docs), T.StructType(row))
    )
    gathered = dropped.groupBy("doc", "text_hash").agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("lines"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for n, gone in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                keep = np.ones(n, dtype=bool)
                keep[gone] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(maps, pa.binary())], names=["doc", "text_hash", "n_lines", "keep"])

    return gathered.mapInArrow(pack, T.StructType([*row[:3], T.StructField("keep", T.BinaryType())]))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[int, int, str]:
    """Lines of a text, how many of them its bitmap drops, and the text that stays; no bitmap keeps all."""
    text = text or ""
    n = text.count("\n") + 1
    if keep is None:
        return n, 0, text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n).astype(bool).tolist()
    return n, n - sum(bits), "\n".join(line for line, bit in zip(text.split("\n"), bits, strict=True) if bit)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Apply ``line_bitmaps``: one row for each row of ``docs``, as ``row`` with all its columns, and what became of it.

    Further columns: ``n_lines`` (before), ``n_dropped`` and ``kept`` (the text that stays;
    a null text gives an empty one).
    """
    text = F.col(f"row.{text_col}").cast("string")
    bitmaps = line_bitmaps(docs, id_col, text_col, min_chars, min_docs).select("doc", "text_hash", "keep")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(bitmaps, F.col(f"row.{id_col}").eqNullSafe(F.col("doc")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    schema = T.StructType([rows.schema["row"], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), T.StructField("kept", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [kept_lines(t, k) for t, k in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)]
            n, gone, kept = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], names=schema.names)

    return joined.select("row", text.alias("text"), "keep").mapInArrow(run, schema)
