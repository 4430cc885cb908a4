"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes a few words at fixed distances and ignores those between, so a
substituted word only spoils the seeds that look at it. Seeds of all documents meet the
seeds of the benchmark in a broadcast join. Every hit fixes how the passage lies over
the document. There, all its words are compared with the document's, and those that agree
are the overlap; inserted or missing words shift the rest of a passage, so neighbouring
shifts count together. Only DataFrame functions are used, in one pass over the documents
for each block of the benchmark and one more to compare the words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.session import new_work_dir

#: Words that each seed looks at, counted from its first word.
MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
#: Words that they all reach over.
SPAN = 7
#: Groups of documents by hash that are marked as holding places, to leave out the texts of all others.
GROUPS = 1 << 20


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    found = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda word: word != ""), lambda word: F.xxhash64(word))


def span(mask: tuple[int, ...]) -> int:
    """How many words a seed reaches over."""
    return 1 + max(mask)


def seeds(text: Column, masks: Sequence[tuple[int, ...]] = MASKS) -> Column:
    """The seeds of a text in order; those of every mask at one word stand together, null where the text ends before."""
    shortest = min(map(span, masks))

    def at(words: Column, i: Column) -> Column:
        hashes = [F.xxhash64(F.lit(n), *[F.get(words, i + k) for k in mask]) for n, mask in enumerate(masks)]
        fits = [span(mask) == shortest or i + span(mask) <= F.size(words) for mask in masks]
        return F.array(*[h if fit is True else F.when(fit, h) for h, fit in zip(hashes, fits, strict=True)])

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(starts, lambda i: at(words, i)))

    return F.flatten(F.transform(F.array(word_hashes(text)), of))


def _overlap(words: Column, item: Column, shifts: Column) -> Column:
    """The largest share of an item's words that a document has at shifts no further apart than the item is long.

    ``shifts`` rise and are all different, so those near one are among the next few.
    """

    def agreeing(first: Column, i: Column) -> Column:
        near = F.filter(F.slice(shifts, i + 1, F.size(item) + 1), lambda shift: shift <= first + F.size(item))
        return F.size(F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda k: F.exists(near, lambda shift: F.get(words, k + shift) == F.get(item, k))))

    return F.array_max(F.transform(shifts, agreeing)) / F.size(item)


def texts_with_places(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Texts whose ``doc`` is a ``hit_doc`` of ``places``, and a few others that share a group with one.

    There are at most :data:`GROUPS` groups, so their list is small enough to broadcast whatever
    the number of documents.
    """

    def group(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(GROUPS)).cast("int")

    marked = places.select(group("hit_doc").alias("hit_group")).distinct()
    return texts.join(F.broadcast(marked), group("doc") == F.col("hit_group"), "left_semi")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Documents that hold benchmark items: the id column, the item column and ``overlap``.

    ``overlap`` is the share of the item's words that stand at the right places of the
    document, at least the value given; seeds find the places. Each document and item come out once. A benchmark
    of more than ``broadcast_words`` words is taken in blocks of about that size, each
    compared with all documents. Items too short for the seeds, of fewer than seven words,
    must stand in the document word for word. Null and empty texts match nothing.

    The places found are written to the shared folder first. Texts without any are then left
    out where they are read, so a join that has to move texts moves few.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col).cast("string")).alias("item_words"), F.col(item_text_col).cast("string").alias("item_text"))
    length = F.size("item_words")
    size, short = items.agg(F.sum(length), F.collect_set(F.when(length.between(1, SPAN - 1), length))).first()
    blocks = 1 + (size or 0) // broadcast_words
    masks = [*MASKS, *[tuple(range(words)) for words in sorted(short)]]
    n, spans = len(masks), F.array(*[F.lit(span(mask)) for mask in masks])
    index = items.select("item", length.alias("length"), F.posexplode(seeds(F.col("item_text"), masks)).alias("item_place", "item_seed"))
    index = index.where(F.get(spans, F.col("item_place") % n) == F.least("length", F.lit(SPAN))).drop("length")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = texts.select("doc", F.posexplode(seeds(F.col("text"), masks)).alias("place", "seed"))

    def block(i: int) -> DataFrame:
        part = index.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i) if blocks > 1 else index
        hits = found.join(F.broadcast(part), F.col("seed") == F.col("item_seed")).where(F.col("place") % n == F.col("item_place") % n)
        return hits.select("doc", "item", ((F.col("place") - F.col("item_place")) / n).cast("int").alias("shift"))

    hits = reduce(DataFrame.unionAll, [block(i) for i in range(blocks)])
    laid = hits.groupBy(F.col("doc").alias("hit_doc"), F.col("item").alias("hit_item")).agg(F.sort_array(F.collect_set("shift")).alias("shifts"))
    places = new_work_dir(docs.sparkSession, "leaks") + "/places"
    laid.join(items.drop("item_text"), F.col("hit_item").eqNullSafe(F.col("item"))).drop("hit_item").write.parquet(places)
    found_places = docs.sparkSession.read.parquet(places)
    pairs = texts_with_places(texts, found_places).join(found_places, F.col("hit_doc").eqNullSafe(F.col("doc")))
    # The one-element array keeps the words from being hashed again at every use.
    overlaps = F.transform(F.array(word_hashes(F.col("text"))), lambda words: _overlap(words, F.col("item_words"), F.col("shifts")))
    best = pairs.select("doc", "item", F.get(overlaps, F.lit(0)).alias("overlap")).where(F.col("overlap") >= overlap)
    return best.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(F.max("overlap").alias("overlap"))
