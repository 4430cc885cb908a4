"""Quality scores for documents: kernel ridge regression on text statistics, calibrated.

Statistics of each text (lengths, kinds of characters, repeated words and lines) are
mapped to random Fourier features, whose inner products approximate a Gaussian kernel.
Every partition of labelled rows sums its part of the normal equations; the sums have a
fixed size, and the driver solves them. An isotonic step turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.texts import ARRAY_SLICE, slices, span_hashes, utf8, words

_ASCII = np.arange(256)
_KINDS = {
    "upper": (_ASCII >= 65) & (_ASCII <= 90),
    "lower": (_ASCII >= 97) & (_ASCII <= 122),
    "digit": (_ASCII >= 48) & (_ASCII <= 57),
    "stop": np.isin(_ASCII, [*b".,;:?"]),
    "bang": _ASCII == 33,
    "pipe": _ASCII == 124,
    "sign": np.isin(_ASCII, [*b"#$%&*+/<=>@\\^_`~{}[]()-\"'"]),
    "line": _ASCII == 10,
    "far": _ASCII >= 128,
}
#: The number of each byte's kind, from 1; 0 for bytes of no kind.
_KIND_OF = sum(i * mask.astype(np.int64) for i, mask in enumerate(_KINDS.values(), 1))
STATISTICS = (*_KINDS, "bytes", "words", "word_length", "word_spread", "again", "distinct", "distinct_3", "signed", "same_line", "line_words", "ended")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty or null text has zeros."""
    data, offsets = utf8(texts)
    n_texts, sizes = len(texts), np.diff(offsets)
    share = lambda counts, whole: counts / np.maximum(whole, 1)

    def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(float)

    starts, ends, first = words(data, offsets)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(n_texts), n_words)
    hashes = span_hashes(data, starts, ends)
    length = (ends - starts).astype(float)

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Distinct values of each text over all its values."""
        order = np.lexsort((values, of))
        v, o = values[order], of[order]
        new = np.ones(len(v), dtype=bool)
        new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
        return share(np.bincount(o[new], minlength=n_texts), np.bincount(of, minlength=n_texts))

    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    triples = hashes[2:] + hashes[1:-1] * np.uint64(3) + hashes[:-2] * np.uint64(7) if len(hashes) > 2 else hashes[:0]
    whole = owner[2:] == owner[:-2]
    # Lines are spans between line feeds and the ends of texts.
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets[1:] - 1])) if len(data) else np.zeros(0, np.int64)
    breaks = breaks[breaks >= 0]
    begins = np.concatenate([[0], breaks[:-1] + 1]).astype(np.int64)[: len(breaks)]
    line_owner = np.searchsorted(offsets, begins, side="right") - 1
    filled = breaks > begins
    lines = span_hashes(data, begins[filled], breaks[filled]) if len(data) else hashes[:0]
    tail = data[ends - 1] if len(ends) else data[:0]
    mean = share(per_text(length, first), n_words)
    kinds = np.bincount(np.repeat(np.arange(n_texts) * 16, sizes) + _KIND_OF[data], minlength=n_texts * 16)
    columns = [share(kinds.reshape(n_texts, 16)[:, i], sizes) for i in range(1, len(_KINDS) + 1)]
    columns += [
        np.log1p(sizes),
        np.log1p(n_words),
        mean,
        np.sqrt(np.maximum(share(per_text(length**2, first), n_words) - mean**2, 0)),
        share(per_text(again, first), n_words),
        distinct(hashes, owner),
        distinct(triples[whole], owner[2:][whole]),
        share(per_text(_KINDS["sign"][tail] | _KINDS["bang"][tail], first), n_words),
        distinct(lines, line_owner[filled]),
        np.log1p(share(n_words, np.bincount(line_owner, minlength=n_texts)[:n_texts])),
        share(per_text(_KINDS["stop"][tail], first), n_words),
    ]
    return np.nan_to_num(np.stack(columns, axis=1)).astype(np.float32)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every whole text: ``doc`` and ``stats``, an array in the order of ``STATISTICS``."""
    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("stats", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ARRAY_SLICE):
            found = statistics(part.column(1))
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], names=["doc", "stats"])

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


@dataclass
class QualityModel:
    """A fitted scorer; a text's score is the calibrated probability of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant at the end."""
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        """Ridge scores before calibration."""
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        return np.interp(self.raw(stats), self.levels, self.chances)


def isotonic(levels: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing shares of ones by ascending level that fit best by least squares (pooled neighbours)."""
    pools: list[list[float]] = []
    for one, n in zip(ones, rows, strict=True):
        pools.append([one, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(size), one / n) for one, n, size in pools]) if pools else np.zeros(0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_quality(labelled: DataFrame, features: int = 384, width: float = 5.0, ridge: float = 1e-4, max_rows: int = 200_000, seed: int = 7) -> QualityModel:
    """Fit on rows of ``stats`` and ``label`` (0 or 1; other rows are left out).

    ``max_rows`` bounds the labelled rows used: beyond it, rows are drawn at random, in
    proportion. ``features`` is the number of random Fourier features, ``width`` the
    kernel's width in standard deviations, ``ridge`` the penalty for each row. Every
    tenth row calibrates the scores and takes no part in the fit. Without any labelled
    rows every text scores 0.5.
    """
    rows = labelled.where(F.col("label").isin(0, 1) & F.col("stats").isNotNull()).select("stats", F.col("label").cast("double").alias("label"))
    size = len(STATISTICS)
    sums = rows.select(*[f(F.col("stats")[i]).alias(f"{k}{i}") for i in range(size) for k, f in (("m", F.avg), ("s", F.stddev_pop))], F.count("*").alias("n")).first()
    total = sums["n"]
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array([sums[f"m{i}"] or 0.0 for i in range(size)]),
        np.array([sums[f"s{i}"] or 1.0 for i in range(size)]),
        random.normal(size=(size, features)) / width,
        random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if not total:
        return model
    if total > max_rows:
        rows = rows.sample(fraction=max_rows / total, seed=seed)
    rows = rows.select("stats", "label", (F.pmod(F.xxhash64("stats"), F.lit(10)) == 0).alias("calibrates")).repartition(16)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for batch in batches:
            use = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            x = model.features(_matrix(batch.column(0), size)[use])
            left += x.T @ x
            right += x.T @ batch.column(1).to_numpy()[use]
        yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()], pa.binary()), pa.array([right.tobytes()], pa.binary())], names=["left", "right"])

    left, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
    for part in rows.mapInArrow(add_up, "left binary, right binary").collect():  # 16 sums of fixed size
        left += np.frombuffer(part["left"]).reshape(left.shape)
        right += np.frombuffer(part["right"])
    penalty = np.eye(features + 1) * ridge * min(total, max_rows)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(left + penalty + np.eye(features + 1) * 1e-9, right)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = np.round(model.raw(_matrix(batch.column(0), size)).clip(-1, 2), 3)
            yield pa.RecordBatch.from_arrays([pa.array(levels), batch.column(1)], names=["level", "label"])

    by_level = rows.where("calibrates").select("stats", "label").mapInArrow(raw, "level double, label double").groupBy("level").agg(F.sum("label").alias("ones"), F.count("*").alias("n"))
    found = sorted(by_level.collect())  # levels are rounded: 3,001 rows at most
    if found:
        levels, ones, n = (np.array(x, dtype=float) for x in zip(*found, strict=True))
        model.levels, model.chances = levels, isotonic(levels, ones, n)
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Scores for rows of ``text_statistics``: ``doc`` and ``score``, from 0 to 1; higher means label 1 is likelier."""
    schema = T.StructType([stats.schema["doc"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1), len(STATISTICS))))], names=schema.names)

    return stats.select("doc", "stats").mapInArrow(run, schema)
