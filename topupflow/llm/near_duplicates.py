"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Every shingle of a text sends random arrivals at a rate equal to its count, and each
place of the signature keeps the shingle that arrives first. Arrivals later than all
places hold already cannot matter, so a shingle stops there. Two signatures agree at a
place with the probability Jaccard similarity of the texts. Bands of places bring
similar texts together, and their shingles are then compared exactly.

Copies of a text are one text here. Within a band's group, texts are compared with a few
of its members first, which joins most groups to one class at a cost in proportion to their
size. Where a group still falls into several classes, its texts are compared in blocks: all
pairs between different classes whose signatures are close enough are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.components import connected_components
from topupflow.llm.texts import ARRAY_SLICE, mix, slices, span_hashes, utf8, window_hashes, window_starts, words
from topupflow.operators.lookup import broadcast_if_small
from topupflow.session import checkpoint_root, new_work_dir

SHINGLE = 5
BANDS, ROWS = 20, 5
PLACES = BANDS * ROWS
#: Members of a group that all others are compared with.
HUBS = 3
#: Texts of a group, and bytes of their shingles, that one task compares with as many others at a time.
BLOCK, BLOCK_BYTES = 2048, 1 << 23
#: Agreeing places below which two texts are not compared further: five deviations below 0.8.
LEAST_AGREEING = 60
#: Texts to compare whose digests (16 bytes) are sent to all tasks; more are found by shuffling.
BROADCAST_TEXTS = 2_000_000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of each text, and their number; a shorter text is one shingle."""
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(window_starts(first, SHINGLE))
    found, of = window_hashes(hashes, SHINGLE)[inside], owner[inside]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    if len(short):
        whole = np.array([np.bitwise_xor.reduce(hashes[first[i] : first[i + 1]] * np.arange(1, 2 * (first[i + 1] - first[i]), 2, dtype=np.uint64)) for i in short], np.uint64)
        found, of = np.concatenate([found, whole]), np.concatenate([of, short])
    return found[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(texts))


def weighted(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text, their texts and how often each occurs in its text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return found[at], owner[at], np.diff(np.append(at, len(found)))


def signatures(found: np.ndarray, owner: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` texts, as one row of hashes each; zeros for texts without shingles."""
    soonest, winner = np.full(n * PLACES, np.inf), np.zeros(n * PLACES, np.uint64)
    time, step = np.zeros(len(found)), 0
    while len(found):
        step += 1
        draw = mix(found + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight
        place = owner * PLACES + (mix(draw ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(soonest, place, time)
        first = time == soonest[place]
        winner[place[first]] = found[first]
        latest = soonest.reshape(n, PLACES).max(axis=1)
        more = time < latest[owner]
        found, owner, weight, time = found[more], owner[more], weight[more], time[more]
    return winner.reshape(n, PLACES)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two texts, from their sorted shingles with repeats."""
    (x, x_count), (y, y_count) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    shared, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(shared):
        return 1.0 if not len(x) and not len(y) else 0.0
    p, q = x_count[i].astype(float), y_count[j].astype(float)
    only_x, only_y = x_count.sum() - p.sum(), y_count.sum() - q.sum()
    order = np.argsort(q / p)
    p, q = p[order], q[order]
    ratio = q / p
    # For each shared shingle, others count by the larger of their two relative weights.
    first, last = np.searchsorted(ratio, ratio, side="left"), len(p)
    p_below, q_above = np.concatenate([[0], np.cumsum(p)]), np.concatenate([[0], np.cumsum(q)])
    return float(np.sum(1 / ((only_x + p_below[first]) / p + (only_y + q_above[last] - q_above[first]) / q)))


def similarities(mine: np.ndarray, codes: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability Jaccard similarity of one text to each of several others, all at once.

    ``mine`` holds how often the text has each shingle. ``codes`` are the distinct shingles of
    the others, one text after the other, ``counts`` how often each occurs there, and
    ``sizes`` how many each text has.
    """
    starts, size = np.cumsum(sizes) - sizes, mine.sum()
    other_size, both = np.add.reduceat(counts, starts), mine[codes] * counts
    if both.max() <= 1:
        # No shared shingle is repeated, so this is the share that both have of all shingles.
        shared = np.add.reduceat(both, starts)
        return shared / (size + other_size - shared)
    inside = np.flatnonzero(both)
    text, p, q = np.repeat(np.arange(len(sizes)), sizes)[inside], mine[codes[inside]], counts[inside]
    # Shared shingles with the same two counts weigh the same, and there are few such kinds.
    width = int(counts.max()) + 1
    kinds = np.unique(p * width + q)
    kinds = kinds[np.argsort(kinds % width / (kinds // width), kind="stable")]
    by_value = np.argsort(kinds)
    kind = by_value[np.searchsorted(kinds, p * width + q, sorter=by_value)]
    cells, number = np.unique(text * len(kinds) + kind, return_counts=True)
    text, (p, q) = cells // len(kinds), np.divmod(kinds[cells % len(kinds)], width)

    # Others count by the larger of their two relative weights: up to a shingle's own ratio, by that in the first text.
    p_sums, q_sums = np.concatenate([[0], np.cumsum(p * number)]), np.concatenate([[0], np.cumsum(q * number)])
    first, last = np.searchsorted(text, text, side="left"), np.searchsorted(text, text, side="right")
    here = np.arange(1, len(text) + 1)
    above_x = size - (p_sums[last] - p_sums[here])
    above_y = other_size[text] - (q_sums[here] - q_sums[first])
    return np.bincount(text, number / (above_x / p + above_y / q), minlength=len(sizes))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, signature, bands and shingles of each text."""
    for part in slices(batches, ARRAY_SLICE):
        found, counts = shingles(part.column(1))
        signed = signatures(*weighted(found, counts), part.num_rows)
        bands = signed.reshape(-1, BANDS, ROWS)
        keys = mix((bands * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        short, ends = mix(found.copy()).astype(np.uint32), np.cumsum(counts)
        yield pa.RecordBatch.from_arrays(
            [
                part.column(0),
                pa.array([blake2b((t or "").encode(), digest_size=16).digest() for t in part.column(1).to_pylist()]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())),
                pa.array([row.tobytes() for row in signed.astype(np.uint8)]),
                pa.array([np.sort(short[e - n : e]).tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary()),
            ],
            names=["doc", "digest", "bands", "signature", "shingles"],
        )


def _links_in(block: pa.Table, similarity: float) -> pa.Table:
    """Pairs of texts of at least ``similarity`` that join the classes of a block.

    Every likely pair is compared exactly, unless a pair before it has brought its texts
    into one class. So all classes that the block can join are joined, by fewer pairs than
    there are classes, however many texts are alike.
    """
    digests = block.column("digest").to_pylist()
    signed = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
    texts = [np.frombuffer(s, np.uint32) for s in block.column("shingles").to_pylist()]
    classes = pd.factorize(pd.Series(block.column("component").to_pylist()))[0]
    known, codes = np.unique(np.concatenate(texts), return_inverse=True)
    codes, owner, counts = weighted(codes, np.array([len(t) for t in texts]))
    sizes = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(sizes)[:-1]
    coded, counted = np.split(codes, ends), np.split(counts, ends)
    mine, found = np.zeros(len(known), np.int64), []
    for i in range(len(texts)):
        others = i + 1 + np.flatnonzero(classes[i + 1 :] != classes[i])
        others = others[(signed[others] == signed[i]).sum(axis=1) >= LEAST_AGREEING]
        if not len(others):
            continue
        mine[coded[i]] = counted[i]
        alike = similarities(mine, np.concatenate([coded[j] for j in others]), np.concatenate([counted[j] for j in others]), sizes[others])
        mine[coded[i]] = 0
        for j in others[alike >= similarity]:
            if classes[j] != classes[i]:
                found.append(sorted((digests[i], digests[j])))
                classes[classes == classes[j]] = classes[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def _blocks_to_compare(placed: DataFrame) -> DataFrame:
    """Every text of a group that holds several classes, once for each pair of blocks that it is compared in.

    A large class fills blocks of its own, which are compared with those of other classes
    but never with each other. So a stray text in a large group meets each of its blocks
    once and does not multiply them. Small classes share blocks.
    """
    need = F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)
    classes = placed.groupBy("band", "component").agg(need.alias("need"))
    shared = classes.groupBy("band").agg(F.ceil(F.sum(F.when(F.col("need") <= 1, F.col("need")))).alias("shared"), F.count("*").alias("classes")).where("classes > 1").drop("classes")
    of_class = classes.join(shared, "band").select("band", "component", F.ceil("need").alias("own"), "shared")
    alone = F.col("own") > 1
    number = F.when(alone, F.pmod(F.xxhash64("digest"), "own")).otherwise(F.pmod(F.xxhash64("component"), "shared"))
    members = placed.join(of_class, ["band", "component"]).withColumn("block", F.struct(F.when(alone, F.col("component")).alias("only"), number.alias("number")))
    blocks = members.select("band", "block").distinct()
    other = blocks.withColumnRenamed("block", "other")
    pairs = blocks.join(other, "band").where("block.only IS NULL OR other.only IS NULL OR block.only != other.only")
    return members.join(pairs, ["band", "block"]).select("band", "digest", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _links_in_blocks(blocks: DataFrame, described: DataFrame, similarity: float) -> DataFrame:
    """Pairs of at least ``similarity`` that join the classes of each pair of blocks."""
    pairs = blocks.join(described, "digest").groupBy("band", "low", "high")
    return pairs.applyInArrow(lambda block: _links_in(block, similarity), "a binary, b binary").distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates of every document: the id column, ``class_id`` and ``class_size``.

    Documents are in one class if texts of at least ``similarity`` connect them; the class
    is named after its smallest id. One row comes out for each row that goes in. Null and
    empty texts are copies of each other. A row without an id keeps its class, but never
    gives it its name; a class in which no row has an id has none.

    Two texts of similarity 0.8 share a band with probability 0.9996. The signatures of all
    texts that share one are compared, unless a class holds them already, and so are the
    texts themselves where at least 60 of 100 places agree.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    work = new_work_dir(spark, "near-duplicates")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc", id_type), T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType()), T.StructField("shingles", T.BinaryType())])
    docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(_described, schema).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    # One row for each distinct text; its digest stands for it from here on.
    distinct = texts.where(F.length("shingles") > 0).groupBy("digest")
    members = distinct.agg(F.first("bands").alias("bands"), F.first(F.length("shingles")).alias("bytes")).select("digest", "bytes", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members.join(shared, "band").write.parquet(f"{work}/groups")
    crowd = spark.read.parquet(f"{work}/groups")
    orders = [F.min_by("digest", F.xxhash64("digest", F.lit(i))) for i in range(HUBS)]
    hubs = crowd.groupBy("band").agg(F.array_distinct(F.array(*orders)).alias("hubs")).select("band", F.explode("hubs").alias("hub"))
    pairs = crowd.join(hubs, "band").where("digest != hub").select(F.least("digest", "hub").alias("a"), F.greatest("digest", "hub").alias("b")).distinct()

    def described(digests: DataFrame) -> DataFrame:
        """Signature and shingles of the given texts alone; the others are not shuffled while these are few."""
        few = broadcast_if_small(digests.select("digest").distinct(), BROADCAST_TEXTS)
        return texts.join(few, "digest", "left_semi").groupBy("digest").agg(F.first("signature").alias("signature"), F.first("shingles").alias("shingles"))

    def with_texts(pairs: DataFrame, of: DataFrame) -> DataFrame:
        """The pairs with what ``of`` holds of both texts, as ``x`` and ``y``."""
        x, y = of.toDF("a", "x"), of.toDF("b", "y")
        return pairs.join(x, "a").join(y, "b")

    @F.pandas_udf("int")
    def agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(column), np.uint8).reshape(-1, PLACES) for column in (a, b))
        return pd.Series((x == y).sum(axis=1))

    with_texts(pairs, distinct.agg(F.first("signature"))).where(agreeing("x", "y") >= LEAST_AGREEING).select("a", "b").write.parquet(f"{work}/likely")
    likely = spark.read.parquet(f"{work}/likely")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [probability_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= similarity for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    compared = described(likely.select(F.explode(F.array("a", "b")).alias("digest"))).select("digest", "shingles")
    links = with_texts(likely, compared).select("a", "b", "x", "y").mapInArrow(verified, "a binary, b binary")
    first = connected_components(links)

    # Groups whose texts are not all in one class yet are compared in full.
    placed = crowd.where("size > 2").join(first.withColumnRenamed("node", "digest"), "digest", "left")
    _blocks_to_compare(placed.withColumn("component", F.coalesce("component", "digest"))).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    rest = _links_in_blocks(blocks, described(blocks), similarity)
    found = connected_components(rest.union(first.select("node", "component")))

    by_text = texts.select("doc", "digest").join(found.withColumnRenamed("node", "digest"), "digest", "left").select("doc", F.coalesce("component", "digest").alias("class"))
    classes = by_text.groupBy("class").agg(F.min("doc").alias("class_id"), F.count("*").alias("class_size"))
    return by_text.join(classes, "class").select(F.col("doc").alias(id_col), "class_id", "class_size")
