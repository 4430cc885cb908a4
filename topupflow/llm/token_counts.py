"""Token counts of whole texts by a finite-state transducer compiled from a BPE vocabulary.

Counting needs no token list. Reading a piece byte by byte, everything that the rest
of the encoding depends on is finite: the longest suffix that may still grow into a
token, and the token that ended at each byte of that suffix. Those are the states.
A transition carries how many tokens the encoding gains or loses by one more byte,
so the count of a piece is the sum along its path. States and transitions are
compiled when a text first needs them. Where pieces begin comes from the transducer
in ``splitter``, whose blocks compose by a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.llm.bpe import MEMO, Pairs, classes_of_merges, read_merges
from topupflow.llm.splitter import Splitter
from topupflow.llm.texts import slices


class CountingTransducer:
    """Counts the tokens of a piece; transitions are made on demand and kept."""

    def __init__(self, pairs: Pairs):
        self.pairs = pairs
        self.prefixes = {token[:i] for token in pairs.tokens for i in range(1, len(token) + 1)}
        self.restart()

    def restart(self) -> None:
        """Forget the compiled states."""
        #: A state: the suffix, then for each place in it the last token before that place and its count less the newest.
        start = (b"", ((b"", 0),))
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def compile(self, number: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens gained, from a state on a byte."""
        suffix, ended = self.states[number]
        suffix += bytes([byte])
        for i in range(len(suffix)):  # the longest token first
            token = suffix[i:]
            if token in self.pairs.tokens and self.pairs.fit(ended[i][0], token):
                gained = ended[i][1] + 1
                break
        else:
            raise ValueError(f"no token of the vocabulary holds the byte {byte}")
        ended = (*((last, count - gained) for last, count in ended), (token, 0))
        cut = next((i for i in range(len(suffix)) if suffix[i:] in self.prefixes), len(suffix))
        state = (suffix[cut:], ended[cut:])
        to = self.numbers.setdefault(state, len(self.states))
        if to == len(self.states):
            self.states.append(state)
            self.moves.append({})
        self.moves[number][byte] = to, gained
        return to, gained

    def count(self, piece: bytes) -> int:
        """Number of tokens of one piece."""
        if len(self.states) > MEMO // 2:
            self.restart()
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, gained = moves[state].get(byte) or self.compile(state, byte)
            total += gained
        return total


class PieceCounts(dict):
    """Token counts by piece, worked out when first asked for."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__({"": 0})
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        count = self.transducer.count(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= 32:
            self[piece] = count
        return count


class TokenCounter:
    """Counts tokens of whole texts as the ``tokenizers`` library does for the same file."""

    def __init__(self, path: str, classes: dict):
        tokens, merges, self.special = read_merges(path)
        self.splitter = Splitter(classes)
        self.counts = PieceCounts(CountingTransducer(Pairs(tokens, merges)))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; a special token's own text counts as that one token."""
        parts, owners = texts, None
        extra = np.zeros(len(texts), np.int64)
        for mark in self.special:
            if any(mark in t for t in texts):
                owners = owners if owners is not None else list(range(len(parts)))
                cut = [(o, t.split(mark)) for o, t in zip(owners, parts, strict=True)]
                for o, found in cut:
                    extra[o] += len(found) - 1
                owners, parts = [o for o, found in cut for _ in found], [t for _, found in cut for t in found]
        pieces, sizes = self.splitter.pieces(parts)
        if len(self.counts) > MEMO:
            self.counts = PieceCounts(self.counts.transducer)
        each = np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))
        sums = np.add.reduceat(each, np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0, np.int64)
        return extra + (sums if owners is None else np.bincount(owners, sums, len(texts)).astype(np.int64))


@lru_cache(maxsize=2)
def _counter(path: str, classes: tuple) -> TokenCounter:
    return TokenCounter(path, dict(classes))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text: the id column, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer in JSON, readable on every
    executor. One row comes out for each row that goes in. Null and empty texts have
    neither bytes nor tokens.
    """
    classes = tuple((k, tuple(v)) for k, v in classes_of_merges(tokenizer).items())
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer, classes)
        for part in slices(batches):
            texts = part.column(1).fill_null("")
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(counter.count(texts.to_pylist()))], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
