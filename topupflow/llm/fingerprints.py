"""Fingerprints of documents that can be subtracted: invertible Bloom lookup tables.

A text is cut into short paragraphs, and each paragraph's digest is added to three cells
of a small table. Subtracting the tables of two versions cancels what they share; peeling
then recovers the digests that only one of them has. Where too many differ for the size
of the tables, both are built again at twice the size. All texts of a slice are handled
together as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import mix, slices, span_hashes, utf8, words

#: Cells of a fingerprint, in three equal parts; each digest is in one cell of each part.
CELLS = 36
#: One word in so many ends a paragraph, besides the last of each line.
WORDS_PER_PARAGRAPH = 4


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of each text, and the number of paragraphs of each.

    A paragraph ends with its line, or after a word whose own hash says so; an edit
    therefore changes the paragraphs that it touches and no others. Digests of repeated
    paragraphs are numbered, so that all digests of a text differ.
    """
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    counts = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    last = span_hashes(data, starts, ends) % np.uint64(WORDS_PER_PARAGRAPH) == 0
    feeds = np.cumsum(data == 10)
    last[:-1] |= feeds[starts[1:]] != feeds[starts[:-1]]
    last[first[1:][counts > 0] - 1] = True
    to = np.flatnonzero(last)
    digests = span_hashes(data, starts[np.concatenate([[0], to[:-1] + 1])], ends[to])
    owner = np.searchsorted(first, to, side="right") - 1
    order = np.lexsort((digests, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (digests[order][1:] != digests[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    at = np.arange(len(order))
    digests[order] += (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    return mix(digests), np.bincount(owner, minlength=len(counts))


class Tables:
    """One table of cells for each text: how many digests are in a cell, their XOR and that of their checks."""

    def __init__(self, digests: np.ndarray, owner: np.ndarray, n: int, cells: int):
        self.cells = cells
        self.count, self.keys, self.checks = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)
        self.add(digests, owner, 1)

    def places(self, digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The three cells of each digest."""
        part = self.cells // 3
        return np.concatenate([owner * self.cells + i * part + ((digests >> np.uint64(20 * i)) % np.uint64(part)).astype(np.int64) for i in range(3)])

    def add(self, digests: np.ndarray, owner: np.ndarray, sign) -> None:
        """Add digests, or take them away where ``sign`` is -1."""
        at = self.places(digests, owner)
        np.add.at(self.count, at, np.tile(np.broadcast_to(sign, digests.shape), 3))
        np.bitwise_xor.at(self.keys, at, np.tile(digests, 3))
        np.bitwise_xor.at(self.checks, at, np.tile(mix(digests.copy()), 3))

    def less(self, other: Tables, mine: np.ndarray, theirs: np.ndarray) -> Tables:
        """The tables at ``mine`` less those of ``other`` at ``theirs``."""
        found = Tables.__new__(Tables)
        found.cells = self.cells
        pick = lambda x, rows: x.reshape(-1, self.cells)[rows]
        found.count = (pick(self.count, mine) - pick(other.count, theirs)).ravel()
        found.keys = (pick(self.keys, mine) ^ pick(other.keys, theirs)).ravel()
        found.checks = (pick(self.checks, mine) ^ pick(other.checks, theirs)).ravel()
        return found

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests, their tables, and which tables came out empty. Uses the tables up."""
        digests, tables = [], []
        while True:
            pure = np.flatnonzero(np.abs(self.count) == 1)
            pure = pure[mix(self.keys[pure]) == self.checks[pure]]
            if not len(pure):
                break
            owner, keys = pure // self.cells, self.keys[pure]
            _, one = np.unique(np.stack([owner.astype(np.uint64), keys]), axis=1, return_index=True)
            pure, owner, keys = pure[one], owner[one], keys[one]
            self.add(keys, owner, -self.count[pure])
            digests.append(keys)
            tables.append(owner)
        clean = ~(self.count.astype(bool) | self.keys.astype(bool)).reshape(-1, self.cells).any(axis=1)
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        return join(digests, np.uint64), join(tables, np.int64), clean

    def text(self) -> list[str]:
        """Each table in hexadecimal: for each cell its count (16 bits) and keys (64 bits), then 32 bits of all checks."""
        n = len(self.count) // self.cells
        sizes = self.count.astype("<u2").view(np.uint8).reshape(n, -1)
        keys = self.keys.astype("<u8").view(np.uint8).reshape(n, -1)
        checks = np.bitwise_xor.reduce(self.checks.reshape(n, -1), axis=1).astype("<u4").view(np.uint8).reshape(n, -1) if n else sizes
        return [row.tobytes().hex() for row in np.hstack([sizes, keys, checks])]


def likeness(digests: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared digests over all digests, for each pair of texts; 1 for two empty texts.

    Found by subtracting and peeling tables. Pairs whose difference does not come out whole
    are tried again with tables of twice the size.
    """
    found, todo, cells = np.ones(len(left)), np.arange(len(left)), CELLS
    ends = np.cumsum(counts)
    while len(todo):
        used, back = np.unique(np.concatenate([left[todo], right[todo]]), return_inverse=True)
        rows = np.repeat(np.arange(len(used)), counts[used])
        picks = np.repeat(ends[used] - np.cumsum(counts[used]), counts[used]) + np.arange(len(rows))
        tables = Tables(digests[picks], rows, len(used), cells)
        _, of, clean = tables.less(tables, back[: len(todo)], back[len(todo) :]).peel()
        differ = np.bincount(of, minlength=len(todo))
        both = counts[left[todo]] + counts[right[todo]]
        found[todo[clean]] = ((both - differ) / np.maximum(both + differ, 1))[clean]
        found[todo[clean & (both == 0)]] = 1.0
        todo, cells = todo[~clean], cells * 2
    return found


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following one."""
    part = len(text) // 3
    return text[: len(text) - part] + following[:part]


def compare_in_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare both with the next document.

    Ids are numbers. Documents follow each other by descending id (equal ids by text hash, missing ids at
    the end), and the first follows the last. The edit replaces the last third of the
    characters by as many, or all, of the next document. Columns: the id column,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. A null text counts as empty.

    Texts are dealt into stretches of ids once; the one row that begins a stretch also goes
    to the stretch before it, so that every document meets its successor.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("id", [i / n for i in range(1, n)]).alias("cuts"), F.max("id").alias("most"), F.min("tie").alias("tie")).first()
    cuts = sorted(set(found["cuts"] or []))  # stretch i ends with the id cuts[i]

    @F.pandas_udf("int")
    def stretch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids)))

    own, last = F.col("own"), F.lit(found["most"])
    # The largest id of a stretch follows the smallest of the next; the first document of all follows the last.
    begins = F.get(F.array(*map(F.lit, cuts)), own) == F.col("id") if cuts else F.lit(False)
    very_first = F.col("id") == last if found["most"] is not None else F.col("tie") == F.lit(found["tie"])
    also = F.when(very_first, 0).when(begins, own + 1)
    places = F.array(F.struct(own.alias("stretch"), F.lit(False).alias("guest")), F.struct(also.alias("stretch"), F.lit(True).alias("guest")))
    dealt = (
        rows.withColumn("own", stretch_of("id"))
        .select("id", "text", "tie", F.inline(F.filter(places, lambda place: place.stretch.isNotNull())))
        .repartition("stretch")
        .sortWithinPartitions("stretch", "guest", F.desc_nulls_last("id"), "tie")
    )
    return dealt.select("id", "text", "stretch", "guest").mapInArrow(_compared(id_col), _schema(docs, id_col))


def _schema(docs: DataFrame, id_col: str) -> T.StructType:
    texts = [T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_chars", T.LongType()), *texts, T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])


def _compared(id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in slices(batches):
            part = pa.Table.from_batches([held, part] if held is not None else [part]).combine_chunks().to_batches()[0]
            held = part.slice(part.num_rows - 1)  # its successor comes with the next slice
            yield from compare(part)

    def compare(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        stretch, guest = part.column(2).to_numpy(), part.column(3).to_numpy(zero_copy_only=False)
        mine = np.flatnonzero((stretch[:-1] == stretch[1:]) & ~guest[:-1])
        if not len(mine):
            return
        texts = part.column(1).to_pylist()
        edited = [edited_text(texts[i], texts[i + 1]) for i in mine.tolist()]
        digests, counts = paragraphs(pa.array([*texts, *edited], pa.string()))
        tables = Tables(digests, np.repeat(np.arange(len(counts)), counts), len(counts), CELLS).text()
        there = len(texts) + np.arange(len(mine))
        near = likeness(digests, counts, np.tile(mine, 2), np.concatenate([there, mine + 1]))
        yield pa.RecordBatch.from_arrays(
            [
                part.column(0).take(pa.array(mine)),
                pa.array([len(texts[i]) for i in mine.tolist()], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([tables[i] for i in mine.tolist()]),
                pa.array(tables[len(texts) :]),
                pa.array(near[: len(mine)]),
                pa.array(near[len(mine) :]),
            ],
            names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    return run
