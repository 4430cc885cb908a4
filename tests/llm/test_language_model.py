"""The language model against a plain-Python one. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from topupflow.llm import language_model
from topupflow.llm.language_model import discounts, fit_language_model, score_texts


def tokens_of(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = tokens_of(text)
            self.words.update(found)
            self.pairs.update(zip(["", *found[:-1]], found))
        self.firsts, self.seconds = Counter(), Counter(b for _, b in self.pairs)
        for (a, _), n in self.pairs.items():
            self.firsts[a] += n
        of = lambda counts: discounts(np.array([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]))
        self.by_pair, self.by_word = [0, *of(self.pairs)], [0, *of(self.seconds)]

    def chance(self, a, b):
        types = len(self.pairs)
        rest = sum(self.by_word[min(n, 3)] for n in self.seconds.values()) / types if types else 1
        alone = (max(0, self.seconds[b] - self.by_word[min(self.seconds[b], 3)]) / types if types else 0) + rest / (len(self.words) + 1)
        if not self.firsts[a]:
            return alone
        left = sum(self.by_pair[min(n, 3)] for (first, _), n in self.pairs.items() if first == a) / self.firsts[a]
        n = self.pairs[a, b]
        return max(0, n - self.by_pair[min(n, 3)]) / self.firsts[a] + left * alone

    def scores(self, text):
        found, total = tokens_of(text), sum(self.words.values())
        base = sum(math.log10((self.words[t] + 0.5) / (total + 0.5 * (len(self.words) + 1))) for t in found)
        score = sum(math.log10(self.chance(a, b)) for a, b in zip(["", *found[:-1]], found))
        return len(found), sum(self.words[t] > 0 for t in found), base, score


def made_up(seed, n):
    pick = random.Random(seed)
    return [" ".join(pick.choices(["a", "B", "é", "the", "of", *map(str, range(60))], [30, 20, 9, 50, 40, *[1] * 60], k=pick.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("sizes", [None, (500, 300)])
def test_scores_equal_a_plain_model(spark, monkeypatch, sizes):
    if sizes:  # many shards, and the pairs of one frequent word in several of them
        monkeypatch.setattr(language_model, "SHARD_BYTES", sizes[0])
        monkeypatch.setattr(language_model, "SHARD_TOKENS", sizes[1])
    train = [*made_up(1, 150), None, "", " \n", "the " * 2000]
    other = [*made_up(2, 30), "never seen", "THE the", None, "", "É é\x85x"]
    schema = "doc_id long, text string, keys string"
    model = fit_language_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(train)], schema).repartition(3))
    got = score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(other)], schema), model).collect()
    plain = PlainModel(train)
    assert (model.n_tokens, model.n_words) == (sum(plain.words.values()), len(plain.words))
    assert len(got) == len(other)
    for row in got:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(plain.scores(other[row.doc_id]))


def test_chances_of_all_words_add_up_to_one():
    plain = PlainModel(made_up(3, 100))
    for before in ("", "the", "7", "never seen"):
        assert sum(plain.chance(before, w) for w in [*plain.words, "never seen"]) == pytest.approx(1)


def test_without_texts_every_text_is_scored(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(empty)
    rows = score_texts(spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string"), model).collect()
    assert [(r.n_tokens, r.n_known, r.score, r.base_score) for r in rows] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert score_texts(empty, model).collect() == []
