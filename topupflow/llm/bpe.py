"""Byte-level BPE vocabularies and the rule that says which tokens may stand side by side.

Byte-pair encoding of a piece is the only way to write it as tokens in which every
two neighbours are exactly what encoding those two alone gives. So a piece can be
encoded from left to right without undoing anything: of all tokens that end at a
byte, only one may follow what was encoded before it.
"""

from __future__ import annotations

import base64
import json
import os
from math import inf

from topupflow.llm.splitter import every_character, ranges_of

#: Entries after which a memo of pieces or pairs starts afresh; results do not depend on it.
MEMO = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary written as JSON."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int], list[str]]:
    """Token ids, the rank of each merge, and the special tokens of a byte-level BPE tokenizer in JSON."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    table = printable_bytes()
    raw = lambda token: bytes(table[c] for c in token)
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    special = [t["content"] for t in spec["added_tokens"]]
    ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return ids, {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}, special


def classes_of_merges(path: str) -> dict[str, list[tuple[int, int]]]:
    """Letters, numbers and white space as the ``tokenizers`` library knows them."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    text = every_character()
    found = {}
    for name, pattern in (("letters", r"\p{L}"), ("numbers", r"\p{N}"), ("blanks", r"\s")):
        drop, chars = Split(Regex(pattern), behavior="removed"), []
        for i in range(0, len(text), 512):  # the library takes longer for long texts than for many short ones
            part = text[i : i + 512]
            others = {c for rest, _ in drop.pre_tokenize_str(part) for c in rest}
            chars += [ord(c) for c in part if c not in others]
        found[name] = ranges_of(chars)
    return found


def classes_of_ranks() -> dict[str, list[tuple[int, int]]]:
    """Letters, numbers and white space as the ``tiktoken`` library knows them."""
    import tiktoken

    text = every_character()
    found = {}
    for name, pattern in (("letters", r"\p{L}"), ("numbers", r"\p{N}"), ("blanks", r"\s")):
        only = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found[name] = ranges_of(map(ord, bytes(only.encode_ordinary(text)).decode()))
    return found


class Pairs:
    """Tells whether one token may follow another.

    ``ranks`` has the rank of a merge, by the pair of tokens or by the bytes that it makes.
    """

    def __init__(self, tokens: dict[bytes, int], ranks: dict):
        self.tokens, self.ranks = tokens, ranks
        self.by_pair = isinstance(next(iter(ranks)), tuple)
        self.longest = max(map(len, tokens))
        self.known: dict[tuple[bytes, bytes], bool] = {}
        self.spines: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}

    def rank(self, a: bytes, b: bytes) -> float:
        """Rank of the merge of two parts; infinite where there is none."""
        return self.ranks.get((a, b) if self.by_pair else a + b, inf)

    def merged(self, piece: bytes, least: int = 1) -> list[bytes]:
        """Byte-pair encoding by its definition: the pair of lowest rank merges first, the leftmost of equals.

        Stops early where only ``least`` parts are left.
        """
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > least:
            best, at = min((self.rank(parts[i], parts[i + 1]), i) for i in range(len(parts) - 1))
            if best == inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def spine(self, token: bytes, last: bool) -> list[tuple[bytes, float]]:
        """What the last (or first) byte of a token grows into as the token is merged, each with the rank of its next merge."""
        found = self.spines.get((token, last))
        if found is None:
            if len(token) == 1:
                found = [(token, inf)]
            else:
                parts = self.merged(token, 2)
                below = self.spine(parts[-last], last)
                found = [*below[:-1], (below[-1][0], self.rank(*parts)), (token, inf)]
            self.spines[token, last] = found
        return found

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether encoding both together leaves them as they are; an empty ``left`` is the start of a piece.

        Both tokens grow merge by merge, lowest rank first, towards the edge between
        them. They fit if no merge over that edge ever comes first.
        """
        if not left:
            return True
        found = self.known.get((left, right))
        if found is None:
            if len(self.known) >= MEMO:
                self.known.clear()
            before, after, i, j = self.spine(left, True), self.spine(right, False), 0, 0
            while True:
                (a, a_next), (b, b_next) = before[i], after[j]
                over = self.rank(a, b)
                if found := over < a_next and over <= b_next:
                    break
                if a_next == b_next == inf:
                    break
                if a_next <= b_next:
                    i += 1
                else:
                    j += 1
            self.known[left, right] = found = not found
        return found
