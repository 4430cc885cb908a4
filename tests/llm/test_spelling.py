"""Spelling variants against a plain-Python version. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from topupflow.llm import spelling
from topupflow.llm.spelling import count_words, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = others[0] if others and -others[0][0] >= 5 * n else None
        forms[word] = form and form[1]
        out[word] = (forms[word], n, len(others), form and -form[0])
    for word, (form, *rest) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, *rest)
    return out


def vocabulary(seed: int, n: int) -> dict[str, int]:
    pick = random.Random(seed)
    words = {"".join(pick.choices("abéz", k=pick.randint(6, 8))): pick.choice([5, 6, 30, 200, 1200]) for _ in range(n)}
    return words | {"o" * 3000: 5, "o" * 2999: 25, "o" * 2998: 125, "alone": 9, "aaaaaa": 40, "aaaaaaa": 40}


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    counts = vocabulary(2, 700)
    want = expected(counts)
    assert any(form and root != form for form, root, *_ in want.values())
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    for words_at_once in (spelling.FILTER_WORDS, 300):  # the second takes the vocabulary in parts
        monkeypatch.setattr(spelling, "FILTER_WORDS", words_at_once)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
        assert got == want


def test_filters_of_several_segments(spark, monkeypatch):
    counts = vocabulary(3, 500)
    monkeypatch.setattr(spelling, "SEGMENT", 16)  # most lengths fill several segments, others one
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").coalesce(1)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
    assert got == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Élan ÉLANÉE élanée1élanée élanée", "ABCDEF abcdef-abcdef\nabcdef×abcdef", "abcdef " * 5000, "中abcdef中", None, "", "abcdef", "x" * 100_000]
    found = Counter()
    for text in texts:
        found.update("".join(c.lower() if c < "\x80" else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: r.n for r in count_words(rows, least_count=2).collect()}
    assert got == {w: n for w, n in found.items() if len(w) >= 6 and n >= 2}


def test_an_empty_vocabulary_has_no_variants(spark):
    assert spelling_variants(count_words(spark.createDataFrame([(None,)], "text string"))).collect() == []
