"""Encoding and decoding of whole texts with byte-level BPE by prefix dynamic programming.

For every prefix of a piece there is exactly one token that can end it. The table of
those last tokens is filled from left to right and never changes afterwards, so text
can be appended at the cost of the new bytes, and after an edit only the bytes from
the edit onwards are encoded again. Reading the table backwards gives the tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.bpe import MEMO, Pairs, classes_of_ranks, read_ranks
from topupflow.llm.splitter import Splitter
from topupflow.llm.texts import slices


class PrefixTable:
    """The last token of every prefix of one piece."""

    def __init__(self, pairs: Pairs, piece: bytes = b""):
        self.pairs, self.piece = pairs, b""
        self.last: list[bytes] = [b""]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the prefixes before them stays."""
        tokens, fit, last = self.pairs.tokens, self.pairs.fit, self.last
        piece = self.piece + more
        for end in range(len(self.piece) + 1, len(piece) + 1):
            for start in range(max(0, end - self.pairs.longest), end):
                token = piece[start:end]
                if token in tokens and fit(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token of the vocabulary holds the byte {piece[end - 1]}")
        self.piece = piece

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` for the bytes from ``start`` to ``end``; only prefixes beyond ``start`` are worked out again."""
        after = self.piece[end:]
        self.piece = self.piece[:start]
        del self.last[start + 1 :]
        self.append(new + after)

    def tokens(self) -> list[bytes]:
        """The encoding of the whole piece."""
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.last[end])
        return found[::-1]


class PieceIds(dict):
    """The token ids of pieces as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, pairs: Pairs):
        super().__init__({"": b""})
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        tokens = self.pairs.tokens
        parts = [raw] if raw in tokens else PrefixTable(self.pairs, raw).tokens()
        ids = b"".join(tokens[t].to_bytes(4, "little") for t in parts)
        if len(piece) <= 32:
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes texts as the ``tiktoken`` library does for the same ranks and split pattern."""

    def __init__(self, path: str, classes: dict):
        ranks = read_ranks(path)
        self.splitter = Splitter(classes)
        self.ids = PieceIds(Pairs(ranks, ranks))
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled[rank] = token

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        if len(self.ids) > MEMO:
            self.ids = PieceIds(self.ids.pairs)
        pieces, sizes = self.splitter.pieces(texts)
        ids = list(map(self.ids.__getitem__, pieces))
        bounds = [0, *np.cumsum(sizes).tolist()]
        return [b"".join(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(path: str, classes: tuple) -> Codec:
    return Codec(path, dict(classes))


def _classes() -> tuple:
    return tuple((k, tuple(v)) for k, v in classes_of_ranks().items())


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: the id column and ``token_ids``, the ids as little-endian 32-bit integers in one binary value.

    ``ranks`` is the path of a file of token ranks, readable on every executor. Null and
    empty texts have an empty value. One row comes out for each row that goes in. Every
    text is decoded again in its task, and the job fails if a byte differs.
    """
    classes = _classes()
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, classes)
        for part in slices(batches):
            texts = part.column(1).fill_null("").to_pylist()
            ids = codec.encode(texts)
            if any(codec.decode(i) != t.encode() for i, t in zip(ids, texts, strict=True)):
                raise ValueError("a text differs from what its tokens decode to")
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, ranks: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Decode every row of token ids: the id column and ``text_bytes``; a null gives no bytes."""
    schema = T.StructType([T.StructField(id_col, encoded.schema[id_col].dataType), T.StructField("text_bytes", T.BinaryType())])
    classes = _classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, classes)
        for part in batches:
            texts = [codec.decode(ids or b"") for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(id_col, ids_col).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, returning digests in place of the ids and bytes.

    Columns: the id column, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes), both in lowercase hex.
    Ids and bytes stay in the task that made them. Null texts count as empty.
    """
    classes = _classes()
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, classes)
        for part in slices(batches):
            encoded = codec.encode(part.column(1).fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                    pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded]),
                ],
                names=schema.names,
            )

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
