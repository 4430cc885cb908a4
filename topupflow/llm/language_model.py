"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and word pairs of the corpus. The counts are stored as sorted arrays
of hashes and pair keys in the shared folder, in shards of bounded size. Scoring tasks map
these files into memory and look up the words and pairs of many texts at once, in sorted
order, so the model takes no memory of its own and may be larger than a worker.

A pair is seen with its discounted share of the first word's pairs. The discounted rest
goes to the second word's share of all different pairs, and its rest to any word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import lower_ascii, slices, span_hashes, utf8, words
from topupflow.session import new_work_dir

#: Stand before the first word of a text and after its last one.
BEGIN, END = np.uint64(1), np.uint64(2)
#: Text whose words share a shard of the vocabulary, and tokens whose pairs share a shard of pairs.
SHARD_BYTES, SHARD_TOKENS = 1 << 25, 1 << 21
#: Discounts of counts 1, 2 and more where a corpus is too small to estimate them.
DISCOUNTS = np.array([0.5, 1.0, 1.5])


def mounted(path: str) -> str:
    """The folder as tasks open it; the arrays can only be mapped where the shared folder is mounted."""
    local = path.removeprefix("file://").removeprefix("file:")
    if "://" in local:
        raise ValueError(f"language models are memory-mapped, so spark.checkpoint.dir must be a mounted folder, not {path}")
    return local


@dataclass
class Shards:
    """Sorted keys in files, with further values for each. A key's place counts over all files."""

    folder: str
    name: str
    first: np.ndarray
    sizes: np.ndarray

    def save(self, shard: int, **fields: np.ndarray) -> None:
        """Store values of one shard. A task that runs twice puts the same file in its place."""
        for field, values in fields.items():
            new = f"{self._path(shard, field)}.{uuid.uuid4().hex}"
            with open(new, "wb") as file:
                np.save(file, values)
            os.replace(new, self._path(shard, field))

    def _path(self, shard: int, field: str) -> str:
        os.makedirs(self.folder, exist_ok=True)
        return f"{self.folder}/{self.name}-{shard}-{field}.npy"

    def load(self, shard: int, field: str) -> np.ndarray:
        return np.load(self._path(shard, field), mmap_mode="r")

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of sorted keys, -1 for those that are missing."""
        places = np.full(len(keys), -1, np.int64)
        cuts = np.append(np.searchsorted(keys, self.first), len(keys))
        for shard in np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 0)):
            wanted, known = keys[cuts[shard] : cuts[shard + 1]], self.load(shard, "keys")
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            places[cuts[shard] : cuts[shard + 1]] = np.where(known[at] == wanted, at + self.starts[shard], -1)
        return places

    def take(self, places: np.ndarray, *fields: str) -> list[np.ndarray]:
        """Values at sorted places, 0 for a place of -1."""
        order = np.argsort(places, kind="stable")
        ordered, found = places[order], [np.zeros(len(places), np.int64) for _ in fields]
        starts = self.starts
        cuts = np.searchsorted(ordered, starts)
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            for values, field in zip(found, fields, strict=True):
                values[order[part]] = self.load(shard, field)[ordered[part] - starts[shard]]
        return found


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal weight side by side, which compress well in a shuffle."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _dealt(shard: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their values with one row for each shard; ``shard`` rises with the keys."""
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else np.zeros(1, np.int64)
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    columns = [pa.array([_pack(np.diff(keys[a:b].view(np.int64), prepend=0)) for a, b in parts], pa.binary())]
    columns += [pa.array([_pack(v[a:b]) for a, b in parts], pa.binary()) for v in values]
    names = ["shard", "keys", *[f"v{i}" for i in range(len(values))]]
    return pa.RecordBatch.from_arrays([pa.array([int(shard[a]) for a, _ in parts], pa.int64()), *columns], names=names)


def _merged(group: pa.Table) -> tuple[int, np.ndarray, list[np.ndarray]]:
    """Shard, keys and summed values of the rows that :func:`_dealt` made for one shard; keys come back as signed numbers."""
    keys = np.concatenate([np.cumsum(_unpack(k)) for k in group.column("keys").to_pylist()])
    order = np.argsort(keys.view(np.uint64), kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    names = [n for n in group.column_names if n.startswith("v")]
    values = [np.add.reduceat(np.concatenate([_unpack(v) for v in group.column(n).to_pylist()])[order], first) for n in names]
    return group.column("shard")[0].as_py(), keys[first], values


def _small(values: np.ndarray) -> np.ndarray:
    """The numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with the end after each text, and the number of tokens of each text."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    found = np.empty(len(starts) + len(texts), np.uint64)
    found[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))] = span_hashes(data, starts, ends)
    found[first[1:] + np.arange(len(texts))] = END
    return found, np.diff(first) + 1


def _before(values: np.ndarray, sizes: np.ndarray, begin: int) -> np.ndarray:
    """What stands before each token."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[np.cumsum(sizes) - sizes] = begin
    return before


def discounts(numbers: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and more, from how many things occur once, twice, three and four times."""
    one, two, three, four = (float(n) for n in numbers)
    if not min(one, two, three, four):
        return DISCOUNTS
    y = one / (one + 2 * two)
    return np.clip([1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [1, 2, 3])


def _discounted(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.maximum(counts - np.concatenate([[0], by])[np.minimum(counts, 3)], 0)


def _numbers(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass
class LanguageModel:
    """Counts of a corpus in mapped files, and what follows from all of them."""

    words: Shards
    pairs: Shards
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    rest: float  # share of pairs that the discounts of words leave to any word

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens and log10 probabilities of each text, by this model and by word counts alone."""
        found, sizes = tokens(texts)
        known, at = np.unique(np.append(found, BEGIN), return_inverse=True)
        places = self.words.find(known)
        counts, one, two, more, continued = self.words.take(places, "counts", "one", "two", "more", "continued")
        alone = _discounted(continued, self.word_discounts) / max(1, self.n_pairs) + self.rest / (self.n_words + 1)
        left = np.where(counts > 0, (np.stack([one, two, more], axis=1) @ self.pair_discounts) / np.maximum(counts, 1), 1.0)

        token, before = at[:-1], _before(at[:-1], sizes, at[-1])
        keys = np.where((places[token] < 0) | (places[before] < 0), -1, places[before] * len_of(self.words) + places[token])
        pairs, which = np.unique(keys, return_inverse=True)
        seen = self.pairs.take(self.pairs.find(pairs), "counts")[0]
        chance = (_discounted(seen, self.pair_discounts)[which] / np.maximum(counts[before], 1)) + left[before] * alone[token]
        base = (counts[token] + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        ends = np.cumsum(sizes) - sizes
        return {
            "n_tokens": sizes,
            "n_known": np.add.reduceat((counts[token] > 0).astype(np.int64), ends),
            "base_score": np.add.reduceat(np.log10(base), ends),
            "score": np.add.reduceat(np.log10(chance), ends),
        }


def len_of(shards: Shards) -> int:
    return int(shards.sizes.sum())


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words and pairs of all texts and store them under ``spark.checkpoint.dir``, which must be a mounted folder.

    Words are parted by white space, with A to Z lower-cased. Null and empty texts are texts
    without words, of which only the end is learnt. Memory is bounded: words are dealt out by
    hash, and pairs by how often their words occur, so that even the pairs of the most
    frequent word are spread over many shards.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    folder = mounted(work)
    texts = docs.select(F.lit(0).alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // SHARD_BYTES).bit_length()
    counted = "shard long, keys binary, v0 binary"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, n = np.unique(np.append(tokens(part.column(1))[0], np.full(part.num_rows, BEGIN)), return_counts=True)
            yield _dealt((keys >> np.uint64(64 - bits) if bits else keys * np.uint64(0)).astype(np.int64), keys, n)

    shards = Shards(folder, "words", np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64), np.zeros(1 << bits, np.int64))

    def store_words(group: pa.Table) -> pa.Table:
        shard, keys, (n,) = _merged(group)
        shards.save(shard, keys=keys.view(np.uint64), counts=_small(n), before=np.cumsum(n) - n)
        return pa.table({"shard": [shard], "size": [len(keys)], "total": [int(n.sum())]})

    totals = np.zeros(1 << bits, np.int64)
    for row in texts.mapInArrow(count_words, counted).groupBy("shard").applyInArrow(store_words, "shard long, size long, total long").collect():
        shards.sizes[row.shard], totals[row.shard] = row.size, row.total
    n_all, n_places, earlier = int(totals.sum()), len_of(shards), np.cumsum(totals) - totals
    if n_places**2 >= 1 << 63:
        raise ValueError(f"{n_places} different words are too many for 64-bit keys of pairs")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, sizes = tokens(part.column(1))
            known, at = np.unique(np.append(found, BEGIN), return_inverse=True)
            places = shards.find(known)
            counts, before = shards.take(places, "counts", "before")
            before += earlier[np.searchsorted(shards.starts, places, side="right") - 1]
            keys, first, n = np.unique(places[_before(at[:-1], sizes, at[-1])] * n_places + places[at[:-1]], return_index=True, return_counts=True)
            a, b = _before(at[:-1], sizes, at[-1])[first], at[:-1][first]
            # Rises with the keys, and a shard gets about as many tokens as any other.
            yield _dealt((before[a] + (counts[a] * (before[b] / n_all)).astype(np.int64)) // SHARD_TOKENS, keys, n)

    n_shards = n_all // SHARD_TOKENS + 1
    pairs = Shards(folder, "pairs", np.zeros(n_shards, np.int64), np.zeros(n_shards, np.int64))

    def store_pairs(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Store a shard; return how its pairs are spread over their first and second words."""
        shard, keys, (n,) = _merged(group)
        pairs.save(shard, keys=keys, counts=_small(n))
        touched, which = np.unique(np.concatenate([keys // n_places, keys % n_places]), return_inverse=True)
        a, b = which[: len(keys)], which[len(keys) :]
        spread = [np.bincount(a, weights, len(touched)) for weights in (n == 1, n == 2, n > 2)] + [np.bincount(b, minlength=len(touched))]
        dealt = pa.Table.from_batches([_dealt(np.searchsorted(shards.starts, touched, side="right") - 1, touched, *spread)])
        about = {"pairs": shard, "first": int(keys[0]), "size": len(keys), "numbers": _numbers(n)}
        kinds = {"numbers": pa.list_(pa.int64())}
        for name, value in about.items():
            dealt = dealt.append_column(name, pa.array([value] * len(dealt), kinds.get(name, pa.int64())))
        return dealt

    spread = "shard long, keys binary, v0 binary, v1 binary, v2 binary, v3 binary, pairs long, first long, size long, numbers array<long>"
    texts.mapInArrow(count_pairs, counted).groupBy("shard").applyInArrow(store_pairs, spread).write.parquet(f"{work}/spread")
    stored, pair_numbers = spark.read.parquet(f"{work}/spread"), np.zeros(4)
    for row in stored.select("pairs", "first", "size", "numbers").distinct().collect():
        pairs.first[row.pairs], pairs.sizes[row.pairs] = row.first, row.size
        pair_numbers += row.numbers
    # A shard without pairs starts where the next one does.
    for shard in reversed(range(n_shards)):
        if not pairs.sizes[shard]:
            pairs.first[shard] = pairs.first[shard + 1] if shard + 1 < n_shards else np.iinfo(np.int64).max

    def store_spread(group: pa.Table) -> pa.Table:
        shard, places, values = _merged(group.select(["shard", "keys", "v0", "v1", "v2", "v3"]))
        whole = np.zeros((4, shards.sizes[shard]), np.int64)
        whole[:, places - shards.starts[shard]] = values
        shards.save(shard, **{name: _small(v) for name, v in zip(("one", "two", "more", "continued"), whole, strict=True)})
        continued = whole[3]
        return pa.table({"numbers": pa.array([[*_numbers(continued), int((continued > 2).sum())]], pa.list_(pa.int64()))})

    found = [r.numbers for r in stored.groupBy("shard").applyInArrow(store_spread, T.StructType([T.StructField("numbers", T.ArrayType(T.LongType()))])).collect()]
    numbers, n_pairs = np.sum(found or [[0] * 5], axis=0), int(pairs.sizes.sum())
    by = discounts(numbers[:4])
    rest = float(by @ numbers[[0, 1, 4]]) / n_pairs if n_pairs else 1.0
    begins = int(shards.take(shards.find(np.array([BEGIN])), "counts")[0][0]) if n_all else 0
    return LanguageModel(shards, pairs, n_all - begins, max(0, n_places - 1), n_pairs, discounts(pair_numbers), by, rest)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is: the id column, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the text by the model, ``base_score`` by counts of
    single words, ``n_known`` the tokens that the model has learnt. The end of a text is a
    token, so null and empty texts have one. One row comes out for each row that goes in.
    """
    fields = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType()), ("perplexity", T.DoubleType())]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *[T.StructField(n, t) for n, t in fields]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = model.score(part.column(1))
            found["perplexity"] = 10 ** np.minimum(-found["score"] / found["n_tokens"], 300)
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(found[n]) for n, _ in fields]], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
