"""Spelling variants: frequent words one edit apart, grouped under their most common form.

Each word's possible edits are generated as hashes and probed against Bloom filters of
the vocabulary, one filter for each word length, which every task holds. Almost all edits
are no words and end there. Only the few that pass are written out and shuffled to an
exact join with the vocabulary, which takes out the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm.texts import lower_ascii, mix, runs, slices, span_hashes, utf8
from topupflow.session import new_work_dir

#: Bits of the filters for each word. At 32 bits, about one in a thousand edits passes by chance.
WORD_BITS = 32
#: Words whose filters are sent to all tasks at once (64 MB); a larger vocabulary is probed part by part.
FILTER_WORDS = 16_000_000
#: Blocks of 64 bits that one task fills.
SEGMENT = 1 << 17
#: Characters that are edited at a time.
CELLS = 1 << 20

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_P = 0xD1342543DE82EF95
_P_INVERSE = np.uint64(pow(_P, -1, 1 << 64))


def _counted(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column(1))
            # U+00C0 to U+00FF are the characters of two bytes whose first is C3.
            lead = data == 0xC3
            inside = _ASCII_LETTER[data] | lead
            inside[1:] |= lead[:-1]
            starts, ends, _ = runs(inside, offsets)
            leads = np.concatenate([[0], np.cumsum(lead)])
            long = ends - starts - (leads[ends] - leads[starts]) >= least_length
            data, starts, ends = lower_ascii(data), starts[long], ends[long]
            _, at, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([text[starts[i] : ends[i]].decode() for i in at], pa.string()), pa.array(n)], names=["word", "n"])

    return run


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for each word of at least ``least_length`` characters that occurs ``least_count`` times or more.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    Null and empty texts have no words.
    """
    counts = docs.select(F.lit(0).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(_counted(least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _terms(codes: np.ndarray) -> np.ndarray:
    """A random number for each character."""
    return mix((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of words of one length, their characters as a matrix, and the powers that weigh these in hashes."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths):
        powers = np.full(length, _P, np.uint64)
        powers[:1] = 1
        powers, places = np.multiply.accumulate(powers), np.flatnonzero(lengths == length)
        rows = max(1, CELLS // max(1, int(length)))
        for start in range(0, len(places), rows):
            at = places[start : start + rows]
            yield at, np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), -1), powers


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and hash of each word."""
    for batch in batches:
        for at, codes, powers in _by_length(batch.column(0).to_pylist()):
            hashes = mix((_terms(codes) * powers).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), codes.shape[1], np.int64)), pa.array(hashes.view(np.int64))], names=["length", "hash"])


def _block(hashes: np.ndarray, blocks: int | np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits that a hash sets in its block."""
    found = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        found |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return found


def _filters(hashes: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, filled in segments of at most 1 MB."""
    sizes = {r.length: max(1, r.n * WORD_BITS // 64) for r in hashes.groupBy("length").agg(F.count("*").alias("n")).collect()}

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Spark deals rows into new batches between two steps, so a batch holds words of several lengths.
            of_length = np.array([sizes[length] for length in batch.column(0).to_pylist()], np.uint64)
            blocks = _block(batch.column(1).to_numpy().view(np.uint64), of_length)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((blocks // np.uint64(SEGMENT)).astype(np.int64))], names=["length", "hash", "segment"])

    def filled(group: pa.Table) -> pa.Table:
        length, segment = group.column("length")[0].as_py(), group.column("segment")[0].as_py()
        values = group.column("hash").to_numpy().view(np.uint64)
        bits = np.zeros(min(SEGMENT, sizes[length] - segment * SEGMENT), np.uint64)
        np.bitwise_or.at(bits, _block(values, sizes[length]).astype(np.int64) - segment * SEGMENT, _bits(values))
        return pa.table({"length": [length], "segment": [segment], "bits": [bits.tobytes()]})

    dealt = hashes.mapInArrow(segments, "length long, hash long, segment long")
    found = dealt.groupBy("length", "segment").applyInArrow(filled, "length long, segment long, bits binary")
    filters = {length: np.zeros(n, np.uint64) for length, n in sizes.items()}
    for row in found.collect():  # FILTER_WORDS bounds their size
        bits = np.frombuffer(row.bits, np.uint64)
        filters[row.length][row.segment * SEGMENT : row.segment * SEGMENT + len(bits)] = bits
    return filters


def edits(words: list[str], letters: str, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Place of a word and its edit, for edits that pass the filters.

    Of two words one edit apart, only one leads to the other: the longer one by a deletion,
    or the one with the smaller character by a replacement. So each pair comes out once.
    """

    def passing(hashes: np.ndarray, wanted: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, int]]:
        rows, columns = np.nonzero(wanted)
        found = mix(hashes[rows, columns])
        set_bits = _bits(found)
        hits = np.flatnonzero(bits[_block(found, len(bits)).astype(np.int64)] & set_bits == set_bits)
        return zip(rows[hits].tolist(), columns[hits].tolist(), strict=True)

    for at, codes, powers in _by_length(words):
        length = codes.shape[1]
        terms = _terms(codes) * powers
        whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
        if length - 1 in filters:
            before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
            first = np.ones(codes.shape, dtype=bool)  # within equal characters, it does not matter which one goes
            first[:, 1:] = codes[:, 1:] != codes[:, :-1]
            for row, i in passing(before + (whole - before - terms) * _P_INVERSE, first, filters[length - 1]):
                word = words[at[row]]
                yield at[row], word[:i] + word[i + 1 :]
        if length in filters:
            for letter in letters:
                new = _terms(np.array([ord(letter)]))
                for row, i in passing(whole - terms + new * powers, codes < ord(letter), filters[length]):
                    word = words[at[row]]
                    yield at[row], word[:i] + letter + word[i + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words of ``vocabulary`` (``word``, ``n``) that are one edit apart, once each: ``a``, ``a_n``, ``b``, ``b_n``."""
    spark = vocabulary.sparkSession
    letters = "".join(sorted(r[0] for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()))
    parts = 1 + vocabulary.count() // FILTER_WORDS
    hashes = vocabulary.select("word").mapInArrow(_hashed, "length long, hash long")
    found = None
    for part in range(parts):
        filters = spark.sparkContext.broadcast(_filters(hashes.where(F.pmod("hash", F.lit(parts)) == part)))

        def probed(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(edits(batch.column(0).to_pylist(), letters, filters.value))
                of = batch.take(pa.array([i for i, _ in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays([*of.columns, pa.array([w for _, w in hits], pa.string())], names=["a", "a_n", "b"])

        positives = vocabulary.select("word", "n").repartition("word").mapInArrow(probed, "a string, a_n long, b string")
        found = positives if found is None else found.union(positives)
    # An edit can pass the filters of several parts by chance.
    found = found.distinct() if parts > 1 else found
    return found.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").select("a", "a_n", "b", "b_n")


def spelling_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """The common form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``vocabulary`` has each ``word`` once with its number ``n``. ``form`` is the most frequent
    word one inserted, deleted or replaced character away (the first in code-point order of
    equally frequent ones), if it is at least ``times`` as frequent as the word, else null.
    ``root`` follows the forms to the last one. ``n_near`` counts the words one edit away.
    """
    spark, work = vocabulary.sparkSession, new_work_dir(vocabulary.sparkSession, "spelling")
    vocabulary.select("word", "n").write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    nearest = near_words(words).select(both.alias("p")).select("p.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    joined = words.join(nearest, "word", "left").withColumn("form_n", F.when(form_n >= times * F.col("n"), form_n))
    joined.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").write.parquet(f"{work}/forms")
    forms = spark.read.parquet(f"{work}/forms")

    # A form is several times as frequent as its word, so chains are short; each step doubles what it follows.
    roots, step = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{work}/roots{step}")
        roots = spark.read.parquet(f"{work}/roots{step}")
        if not roots.where("moved").limit(1).count():
            return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        roots, step = roots.select("word", "root"), step + 1
