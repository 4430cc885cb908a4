"""Removal of long passages that stand in an earlier document already.

Every repeat of ``width`` words holds a whole block of half that length, wherever the
blocks of a document begin. So the non-overlapping blocks of all documents are the
anchors, and every rolling window of a block's length is looked up among them. Hits are
then extended: all windows of the full width around them are compared, and those that
a document with a smaller id has too are removed, which leaves exactly the maximal repeats
out.

Documents are dealt into groups once. A group sends each of its hashes once, however many
of its documents share them, packed by bucket, and gets back those that matter to it. So
no task ever holds more than a group of texts or a bucket of hashes, and a passage in a
third of all documents weighs no more than one row for each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import span_hashes, utf8, window_hashes, window_starts, words

#: Bits of a window's hash that serve to find anchors; the full width is compared by 64 bits.
ANCHOR_BITS = 46
#: Bytes of text in a group, and bytes whose hashes meet in a bucket, on average at most.
GROUP_BYTES = 32 << 20
#: Stands for a missing id, which comes after all others.
LAST = np.iinfo(np.int64).max
_PACKED = "bucket int, part int, keys binary, docs binary"


class Windows:
    """Word windows of a group of documents."""

    def __init__(self, docs: pa.Table):
        docs = docs.combine_chunks()
        column = lambda name, empty: docs[name].chunk(0) if docs[name].num_chunks else pa.array([], empty)
        self.ids = column("doc", pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        data, offsets = utf8(column("text", pa.string()))
        starts, ends, self.first = words(data, offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(self.ids)), self.counts)
        self.hashes = span_hashes(data, starts, ends)

    def of(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of a width."""
        at = np.flatnonzero(window_starts(self.first, width))
        return at, window_hashes(self.hashes, width)[at]

    def earliest(self, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of windows by hash and id, where each hash begins in it, and the smallest id that has each."""
        ids = self.ids[self.owner[at]]
        order = np.lexsort((ids, found))
        ranked = found[order]
        begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(order) else order
        return order, begins, ids[order[begins]]


def _by_bucket(part: int, buckets: int, keys: np.ndarray, of: np.ndarray, width: int, docs: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket with its keys, ``width`` bytes each."""
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(buckets + 1))
    raw = np.ascontiguousarray(keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    used = np.flatnonzero(np.diff(bounds))
    cut = lambda x: [x[bounds[b] : bounds[b + 1]].tobytes() for b in used.tolist()]
    return pa.table(
        {
            "bucket": pa.array(used, pa.int32()),
            "part": pa.array(np.full(len(used), part), pa.int32()),
            "keys": pa.array(cut(raw), pa.binary()),
            "docs": pa.array([None] * len(used) if docs is None else cut(docs[order]), pa.binary()),
        }
    )


def _unpack(values: pa.ChunkedArray, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """All keys of some rows, and how many each row has."""
    rows = values.to_pylist()
    raw = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :width] = raw
    return keys.view("<u8").ravel(), np.array([len(r) // width for r in rows], np.int64)


def _replies(part: np.ndarray, keys: np.ndarray) -> pa.Table:
    """The keys that go back to each group."""
    order = np.argsort(part, kind="stable")
    parts, begins = np.unique(part[order], return_index=True)
    sent = [x.tobytes() for x in np.split(keys[order], begins[1:])] if len(parts) else []
    return pa.table({"part": pa.array(parts, pa.int32()), "keys": pa.array(sent, pa.binary())})


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that a passage of ``width`` words covers which an earlier document has too.

    Words are runs of characters other than ASCII white space and are compared as they
    are. Ids are whole numbers, and the smaller one is the earlier document. Passages are
    judged by the texts as given, not by what is left of them. Columns: the id column,
    ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by single spaces.

    One row comes out for each row that goes in. Null texts have no words. Rows with equal
    ids do not take anything from each other; a missing id comes after all others.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    enough = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // GROUP_BYTES
    groups, buckets, block = max(2 * partitions, enough), max(partitions, enough), width // 2
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), text.alias("text"), F.pmod(F.xxhash64(id_col), F.lit(groups)).cast("int").alias("part"))
    texts = rows.repartition(partitions, "part")  # dealt once; every step below reads the same shuffle
    spare = np.uint64(64 - ANCHOR_BITS)

    def probes(group: pa.Table) -> pa.Table:
        """Every rolling window once; marked if it is a block of a document, and if two documents have it."""
        mine = Windows(group)
        at, found = mine.of(block)
        order, begins, _ = mine.earliest(at, found)
        if not len(order):
            return _by_bucket(0, buckets, found, found, 6)
        aligned = (at - mine.first[mine.owner[at]]) % block == 0
        ids = mine.ids[mine.owner[at[order]]]
        ends = np.append(begins[1:], len(order)) - 1
        marks = np.maximum.reduceat(aligned[order].astype(np.uint64), begins) | (ids[begins] != ids[ends]).astype(np.uint64) << np.uint64(1)
        keys = found[order[begins]]
        return _by_bucket(group["part"][0].as_py(), buckets, keys >> spare << np.uint64(2) | marks, keys % np.uint64(buckets), 6)

    def anchors(bucket: pa.Table) -> pa.Table:
        """For each group, its windows that are a block somewhere and stand in two documents."""
        keys, sizes = _unpack(bucket["keys"], 6)
        part = np.repeat(bucket["part"].to_numpy(), sizes)
        order = np.argsort(keys)
        keys, part = keys[order], part[order]
        values = keys >> np.uint64(2)
        begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        lengths = np.diff(np.append(begins, len(keys)))
        marks = np.bitwise_or.reduceat(keys & np.uint64(3), begins)
        shared = np.repeat((marks & np.uint64(1)).astype(bool) & ((lengths > 1) | (marks > 1)), lengths)
        return _replies(part[shared], values[shared])

    def candidates(group: pa.Table, hits: pa.Table) -> pa.Table:
        """Each window of the full width around an anchor, with the earliest document of the group that has it."""
        mine = Windows(group)
        known, _ = _unpack(hits["keys"])
        at, found = mine.of(block)
        hit = np.zeros(len(mine.hashes) + 1, np.int64)
        hit[at[np.isin(found >> spare, known)] + 1] = 1
        hit = np.cumsum(hit)
        at, found = mine.of(width)
        near = hit[at + width - block + 1] > hit[at]
        at, found = at[near], found[near]
        order, begins, first = mine.earliest(at, found)
        keys = found[order[begins]]
        return _by_bucket(group["part"][0].as_py() if group.num_rows else 0, buckets, keys, keys % np.uint64(buckets), 8, first)

    def repeats(bucket: pa.Table) -> pa.Table:
        """For each group, its windows that an earlier document of another group has."""
        keys, sizes = _unpack(bucket["keys"])
        ids = np.frombuffer(b"".join(bucket["docs"].to_pylist()), np.int64)
        part = np.repeat(bucket["part"].to_numpy(), sizes)
        order = np.lexsort((ids, keys))
        keys, ids, part = keys[order], ids[order], part[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        later = ids > np.repeat(ids[begins], np.diff(np.append(begins, len(keys))))
        return _replies(part[later], keys[later])

    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def kept(group: pa.Table, found_elsewhere: pa.Table) -> pa.Table:
        """The texts without the words that any repeated window covers."""
        mine = Windows(group)
        known, _ = _unpack(found_elsewhere["keys"])
        at, found = mine.of(width)
        order, begins, first = mine.earliest(at, found)
        covered = np.isin(found, known)
        lengths = np.diff(np.append(begins, len(order)))
        covered[order] |= mine.ids[mine.owner[at[order]]] > np.repeat(first, lengths)
        edges = np.zeros(len(mine.hashes) + 1, np.int64)
        np.add.at(edges, at[covered], 1)
        np.add.at(edges, at[covered] + width, -1)
        stays = np.cumsum(edges)[:-1] == 0
        gone = mine.counts - np.bincount(mine.owner[stays], minlength=len(mine.ids))
        left = []
        for row, value in enumerate(group["text"].to_pylist()):
            parts = value.encode().split()
            if gone[row]:
                bits = stays[mine.first[row] : mine.first[row + 1]].tolist()
                parts = [p for p, bit in zip(parts, bits, strict=True) if bit]
            left.append(b" ".join(parts).decode())
        return pa.table([group["doc"], pa.array(mine.counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())], names=schema.names)

    by_part = texts.groupBy("part")
    hits = by_part.applyInArrow(probes, _PACKED).groupBy("bucket").applyInArrow(anchors, "part int, keys binary")
    around = by_part.cogroup(hits.groupBy("part")).applyInArrow(candidates, _PACKED)
    earlier = around.groupBy("bucket").applyInArrow(repeats, "part int, keys binary")
    return by_part.cogroup(earlier.groupBy("part")).applyInArrow(kept, schema)
