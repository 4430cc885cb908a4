"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows form one hash tree per group (a partition of the dataset, such as a language), and
the roots of these trees form the tree above them. The built levels are stored as rows
that link to their parent; a recursive query then ascends from every row to the root,
collects the siblings on the way and folds the digest of the row as received. Rows whose
fold misses the root were changed since the manifest was made.

A stored node climbs ten levels of the binary tree at once: it keeps its siblings on
these levels. So the query takes one step where a node for every level would take ten.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.operators.lookup import broadcast_if_small
from topupflow.session import new_work_dir

#: Levels of the binary tree that a stored node climbs to reach its parent.
LEVELS = 10
#: Nodes above the leaves (under 1 kB each) that are sent to all tasks; more are joined by shuffling.
BROADCAST_NODES = 50_000
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_FOLD = "unhex(aggregate({}, {}, (h, s) -> sha2(if(s LIKE '<%', substr(s, 2) || h, h || substr(s, 2)), 256)))"
_JOINED = "unhex(array_join(transform({}, s -> substr(s, 2)), ''))"
#: Ascends from every row; the sides of siblings are marked with "<" and ">". Digests travel as bytes, half as long as their text.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT row, unhex(leaf) AS leaf, parent, {_FOLD.format("siblings", "received")} AS folded,
           {_JOINED.format("siblings")} AS proof, CAST(NULL AS BINARY) AS subroot
    FROM {{leaves}}
  UNION ALL
    SELECT c.row, c.leaf, n.parent, {_FOLD.format("n.siblings", "lower(hex(c.folded))")},
           c.proof || {_JOINED.format("n.siblings")}, coalesce(c.subroot, unhex(n.subroot))
    FROM climb c JOIN {{nodes}} AS n ON c.parent = n.node
)
SELECT row.*, leaf, subroot, proof, folded FROM climb WHERE parent = {{root}}
"""


def record_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a record: of each value its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The node ``levels`` above consecutive nodes, and each one's siblings on the way, marked by their side."""
    siblings: list[list[str]] = [[] for _ in digests]
    nodes = list(digests)
    for level in range(levels):
        for i, found in enumerate(siblings):
            at = i >> level
            found.append("<" + nodes[at - 1] if at % 2 else ">" + nodes[at + 1] if at + 1 < len(nodes) else ">")
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@F.pandas_udf(T.StructType([T.StructField("top", T.StringType()), T.StructField("siblings", T.ArrayType(T.ArrayType(T.StringType())))]))
def _climbed(digests: pd.Series, size: pd.Series) -> pd.DataFrame:
    found = [climb(list(d), min(LEVELS, (int(n) - 1).bit_length())) for d, n in zip(digests, size, strict=True)]
    return pd.DataFrame({"top": [top for top, _ in found], "siblings": [siblings for _, siblings in found]})


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, counted from 0 in the given order, and the tree's ``size``.

    Rows are dealt out by range of tree and order, so a tree of any size is spread over
    many tasks. Places follow from the number of rows in the ranges before.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    dealt = rows.sparkSession.read.parquet(folder)
    ranges = dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.expr("sum(n) OVER (PARTITION BY tree ORDER BY range) - n - first")
    ranges = ranges.select("tree", "range", before.alias("shift"), F.expr("sum(n) OVER (PARTITION BY tree)").alias("size"))
    return dealt.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _built(rows: DataFrame, name: str, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``rows``: the nodes of each pass with the link to their parent, and the trees' roots.

    ``rows`` has ``tree``, ``place``, ``size``, ``node`` and ``digest``; the roots have the
    same columns. Every pass joins up to 1,024 consecutive nodes and is stored.
    """
    spark, passes, most = rows.sparkSession, [], None
    while most is None or most > 1:
        height = len(passes) + 1
        above = F.shiftright("place", LEVELS)
        members = F.array_sort(F.collect_list(F.struct("place", "node", "digest", *[c for c in ("row", "received") if c in rows.columns])))
        blocks = rows.groupBy("tree", above.alias("above")).agg(F.max("size").alias("size"), members.alias("members"))
        parent = F.concat_ws("/", F.lit(f"{name}{height}"), F.col("above").cast("string"), "tree")
        blocks.select("tree", "above", "size", parent.alias("parent"), "members", _climbed("members.digest", "size").alias("climbed")).write.parquet(f"{folder}/{name}{height}")
        stored = spark.read.parquet(f"{folder}/{name}{height}")
        passes.append(stored.select("parent", F.explode(F.arrays_zip("members", F.col("climbed.siblings").alias("siblings"))).alias("m")).select("parent", "m.members.*", "m.siblings"))
        rows = stored.select("tree", F.col("above").alias("place"), F.ceil(F.col("size") / 2**LEVELS).alias("size"), F.col("parent").alias("node"), F.col("climbed.top").alias("digest"))
        most = rows.agg(F.max("size")).first()[0] or 0
    return passes, rows


def prove_rows(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", received_col: str = "received") -> DataFrame:
    """The manifest's root, and for every row its proof and whether it still belongs to the dataset.

    ``leaf_col`` holds each row's digest when the manifest is made (:func:`record_digest`),
    ``received_col`` the digest to check now. Returns the id column, ``leaf``, ``subroot``
    (the root of the row's group), ``root``, ``proof`` (the digests of all siblings, from
    the leaf up), ``folded_root`` and ``verified``.

    Leaves ascend by id within their group, and groups by their name as UTF-8 bytes, null
    first. Every two consecutive nodes become one, the SHA-256 of their digests; a last
    single one is hashed alone. Rows without an id come first, and rows that share one are
    ordered by their digests. One row comes out for each row that goes in.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "merkle")
    group = F.col(group_col).cast("string")
    tree = F.when(group.isNull(), "").otherwise(F.concat(F.lit(":"), group))
    # The last column tells equal rows apart, so that a range can end between them.
    rows.select(F.struct(id_col).alias("row"), tree.alias("tree"), F.col(leaf_col).alias("digest"), F.col(received_col).alias("received"), F.monotonically_increasing_id().alias("copy")).write.parquet(f"{work}/rows")
    leaves = _placed(spark.read.parquet(f"{work}/rows"), ["row", "digest", "received", "copy"], f"{work}/sorted")
    passes, subroots = _built(leaves.withColumn("node", F.lit(None).cast("string")), "node", work)
    groups = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", "digest"), ["group"], f"{work}/groups")
    upper, top = _built(groups, "group", work)

    first = upper[0].withColumn("subroot", F.col("digest"))
    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [first, *passes[1:], *upper[1:]]).select("node", "parent", "siblings", "subroot")
    nodes = broadcast_if_small(nodes, BROADCAST_NODES)
    root = top.first()
    limit = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")  # a row for each leaf and step, however many there are
    try:
        start = passes[0].select("row", F.col("digest").alias("leaf"), "received", "parent", "siblings")
        spark.sql(CLIMB, leaves=start, nodes=nodes, root=root.node if root else "").write.parquet(f"{work}/proofs")
    finally:
        spark.conf.unset(_ROW_LIMIT) if limit is None else spark.conf.set(_ROW_LIMIT, limit)
    digest = F.lit(root.digest if root else None).cast("string")
    text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "proof", "folded")}
    proofs = spark.read.parquet(f"{work}/proofs")
    return proofs.select(id_col, text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), digest.alias("root"), text["proof"].alias("proof"), text["folded"].alias("folded_root"), (text["folded"] == digest).alias("verified"))
