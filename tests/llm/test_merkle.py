"""The Merkle manifest against a plain-Python tree. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from topupflow.llm.merkle import prove_rows, record_digest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each one what stands before and after it on every level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            proofs[i].append((run[0] if place % 2 else "", run[1] if place % 2 == 0 and len(run) == 2 else ""))
            at[i] = place // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    """(id, group, leaf, received) rows as (id, leaf, subroot, root, proof, folded_root)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [root_and_proofs([r[2] for r in groups[g]]) for g in names]
    root, upper = root_and_proofs([t[0] for t in trees])
    out = []
    for g, (subroot, proofs), above in zip(names, trees, upper, strict=True):
        for (id_, _, leaf, received), proof in zip(groups[g], proofs, strict=True):
            folded = received
            for before, after in [*proof, *above]:
                folded = h(before, folded, after)
            out.append((id_, leaf, subroot, root, "".join(b + a for b, a in [*proof, *above]), folded))
    return out


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string").repartition(5)
    found = prove_rows(frame).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted([tuple(r)[:6] for r in found], key=key) == sorted(expected(rows), key=key)
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    return found


def test_proofs_equal_a_plain_tree(spark):
    pick = random.Random(3)
    rows = []
    for i in range(2600):  # one group is higher than a stored node climbs
        leaf = h(str(i))
        rows.append((i, pick.choice(["en"] * 6 + ["é", "", None]), leaf, h("changed", leaf) if i % 7 == 0 else leaf))
    rows += [(9000, "alone", h("x"), h("x")), (9001, "Z", h("y"), h("z"))]
    found = check(spark, rows)
    changed = {r[0] for r in rows if r[2] != r[3]}
    assert {r.doc_id for r in found if not r.verified} == changed


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_small_and_odd_tables(spark, n):
    rows = [(None if i == 1 else 7, None if n < 3 else "a", h("same"), h("same")) for i in range(n)]
    check(spark, rows)


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")
    assert prove_rows(rows).collect() == []


def test_record_digest_tells_nulls_empty_texts_and_lengths_apart(spark):
    rows = spark.createDataFrame([(12, "é", None), (1, "2é", ""), (None, None, None)], "a int, b string, c string")
    found = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [h("2:12", "2:é", "-"), h("1:1", "3:2é", "0:"), h("-", "-", "-")]
