"""The split pattern of byte-level BPE tokenizers as a finite-state transducer.

The pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

cuts a text into pieces that are encoded one by one. It is compiled here to ten
states over twelve character classes. Texts are cut into blocks of equal length;
each block is reduced to its state map (where each possible state leads), the maps
are composed by a parallel prefix scan, and then every block emits its cuts from
the state it really starts in. All blocks advance together as numpy arrays.
"""

from __future__ import annotations

import numpy as np

LETTER, NUMBER, SPACE, BLANK, QUOTE, OTHER, STMD, R, V, L, E, END = range(12)
START, LETTERS, NUMBERS, SIGNS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(10)
#: Emitted by a transition: a piece starts at this character, at the one before it.
HERE, BEFORE = 1, 2

BLOCK = 128


def _compile() -> tuple[np.ndarray, np.ndarray]:
    """Next state and emission for each state and class."""
    letters = {LETTER, STMD, R, V, L, E}
    to, out = np.zeros((10, 12), np.intp), np.zeros((10, 12), np.uint8)

    def fresh(c: int) -> int:
        """State after a character that starts a piece."""
        if c in letters:
            return LETTERS
        return {NUMBER: NUMBERS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, QUOTE: QUOTED, OTHER: SIGNS, END: START}[c]

    def within(state: int, c: int) -> tuple[int, int]:
        """From the inside of a run of letters, numbers or signs."""
        same = {LETTERS: letters, NUMBERS: {NUMBER}, SIGNS: {OTHER, QUOTE}}[state]
        return (state, 0) if c in same else (fresh(c), HERE)

    for c in range(12):
        to[START, c], out[START, c] = fresh(c), HERE
        for state in (LETTERS, NUMBERS, SIGNS):
            to[state, c], out[state, c] = within(state, c)
        for state in (AFTER_SPACE, AFTER_BLANK):
            if c in (SPACE, BLANK):
                to[state, c] = fresh(c)
            elif c == END:
                to[state, c], out[state, c] = START, HERE
            elif state == AFTER_SPACE:  # the last space belongs to what follows
                to[state, c], out[state, c] = SIGNS if c == QUOTE else fresh(c), BEFORE
            else:
                to[state, c], out[state, c] = fresh(c), BEFORE | HERE
        to[QUOTED, c], out[QUOTED, c] = within(SIGNS, c)
        for state in (QUOTED_R, QUOTED_V, QUOTED_L):  # no ending after all: a word began at the letter
            to[state, c], out[state, c] = within(LETTERS, c)
            out[state, c] |= BEFORE
    for c, state in ((STMD, START), (R, QUOTED_R), (V, QUOTED_V), (L, QUOTED_L)):
        to[QUOTED, c], out[QUOTED, c] = state, 0
    for state, c in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
        to[state, c], out[state, c] = START, 0
    return to, out


_TO, _OUT = _compile()
_TO_FLAT, _OUT_FLAT = _TO.ravel(), _OUT.ravel()


class Splitter:
    """Cuts texts into pieces; ``ranges`` has the letters, numbers and white space of the tokenizer's Unicode version."""

    def __init__(self, ranges: dict[str, list[tuple[int, int]]]):
        self.classes = np.full(0x110000, OTHER, dtype=np.uint8)
        for name, cls in (("letters", LETTER), ("numbers", NUMBER), ("blanks", BLANK)):
            for first, last in ranges[name]:
                self.classes[first : last + 1] = cls
        for chars, cls in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
            for c in chars:
                self.classes[ord(c)] = cls

    def starts(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """The texts joined by one character each, where pieces start in them, and the place after each text."""
        joined = "\0".join([*texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        blocks = -(-len(chars) // BLOCK)
        classes = np.full(blocks * BLOCK, END, dtype=np.uint8)
        classes[: len(chars)] = self.classes[chars]
        classes[ends] = END
        columns = np.ascontiguousarray(classes.reshape(blocks, BLOCK).T).astype(np.intp)

        maps = np.repeat(np.arange(10, dtype=np.intp)[:, None], blocks, axis=1)
        for column in columns:
            maps = _TO_FLAT[maps * 12 + column]
        step = 1
        while step < blocks:  # compose the maps of ever longer stretches
            later = np.take_along_axis(maps[:, step:], maps[:, :-step], axis=0)
            maps = np.concatenate([maps[:, :step], later], axis=1)
            step *= 2
        state = np.concatenate([[START], maps[START, :-1]]).astype(np.intp)

        emitted = np.empty((BLOCK, blocks), dtype=np.uint8)
        for i, column in enumerate(columns):
            at = state * 12 + column
            emitted[i] = _OUT_FLAT[at]
            state = _TO_FLAT[at]
        emitted = np.ascontiguousarray(emitted.T).ravel()[: len(chars)]
        cut = (emitted & HERE).astype(bool)
        cut[:-1] |= (emitted[1:] & BEFORE).astype(bool)
        return joined, np.flatnonzero(cut), ends

    def pieces(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """All pieces of all texts in order, and the number of pieces of each text."""
        if not texts:
            return [], np.zeros(0, np.int64)
        joined, starts, ends = self.starts(texts)
        bounds = starts.tolist()
        found = [joined[a:b] for a, b in zip(bounds, bounds[1:], strict=False)] + [joined[bounds[-1] :]]
        closing = np.searchsorted(starts, ends)  # each text is followed by a piece for its end
        for i in closing.tolist():
            found[i] = ""
        return found, np.diff(closing, prepend=-1)


def ranges_of(code_points) -> list[tuple[int, int]]:
    """Ascending code points as inclusive ranges."""
    found = np.fromiter(code_points, np.int64)
    if not len(found):
        return []
    breaks = np.flatnonzero(np.diff(found) != 1)
    return list(zip(found[[0, *(breaks + 1)]].tolist(), found[[*breaks, -1]].tolist(), strict=True))


def every_character() -> str:
    """All code points that a text can hold."""
    return "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
