"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are ranked within their part of the dataset, and the digits of the rank are the way from the
root to the row. Blocks of a bounded number of rows are rolled up by grouping the lowest digit away
again and again; every group nests its children in a struct beside their common digest. One
transform then walks a block's struct from its top and emits every row with its proof. Block tops
are the rows of the next tree up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import number_rows, stored

LEVELS = 6  # digits grouped away within one block
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' byte counts and values, so that no two different rows read the same.

    A null is ``-``, any other value its UTF-8 byte count, ``:`` and the value.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by its path; equal to the dataset's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path in one string, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _merges(count: Column, fan: int, level: int) -> Column:
    """Whether ``level`` levels up more than one node remains of ``count``, so that another level is hashed."""
    return count > fan ** level


def _rolled(nodes: DataFrame, fan: int) -> DataFrame:
    """(tree, count, block, node) of blocks of fan ** LEVELS nodes (tree, count, rank, digest, row)."""
    rank, digits = F.col("rank"), [f"digit{i}" for i in range(LEVELS)]
    keys = ["tree", "count", "block"]
    rolled = nodes.select("tree", "count", F.floor(rank / fan ** LEVELS).alias("block"),
                          *[(F.floor(rank / fan ** i) % fan).cast("int").alias(d) for i, d in enumerate(digits)],
                          F.struct("digest", "rank", "row").alias("node")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        rolled = rolled.groupBy(*keys, *digits[i + 1:]).agg(children.alias("children"))
        joined = F.array_join(F.transform("children", lambda c: c["node"]["digest"]), "")
        digest = F.when(_merges(F.col("count"), fan, i), F.sha2(joined, 256)).otherwise(joined)
        rolled = rolled.select(*keys, *digits[i + 1:], F.struct(digest.alias("digest"), "children").alias("node"))
    return rolled


def _climb(nodes: DataFrame, fan: int) -> list[DataFrame]:
    """Block tables from the leaves (tree, at, digest, row) upwards; the last has one block per tree."""
    counts = nodes.groupBy("tree").agg(F.count("*").alias("count"))
    most = counts.agg(F.max("count")).first()[0] or 0
    nodes = number_rows(nodes, ["tree"], ["at", "digest"], "rank").join(counts, "tree")
    blocks = []
    while True:
        blocks.append(stored(_rolled(nodes, fan), "blocks"))
        most = -(-most // fan ** LEVELS)
        if most <= 1:
            return blocks
        nodes = blocks[-1].select("tree", F.ceil(F.col("count") / fan ** LEVELS).alias("count"), F.col("block").alias("rank"),
                                  F.col("node.digest").alias("digest"), F.lit(0).alias("row"))


def _leaves(node: Column, level: int, path: Column, count: Column, fan: int) -> Column:
    """Every node ``level`` levels below ``node`` with its path: the steps beside it, then ``path``."""
    if level == 0:
        return F.array(F.struct(node.alias("node"), path.alias("path")))
    children = node["children"]

    def beside(start: Column, length: Column) -> Column:
        return F.array_join(F.transform(F.slice(children, start, length), lambda c: c["node"]["digest"]), "")

    def below(child: Column, at: Column) -> Column:
        step = F.array(F.struct(beside(F.lit(1), at).alias("left"), beside(at + 2, F.lit(fan)).alias("right")))
        step = F.when(_merges(count, fan, level - 1), step).otherwise(F.array().cast(PATH))
        return _leaves(child["node"], level - 1, F.concat(step, path), count, fan)

    return F.flatten(F.transform(children, below))


def _descend(blocks: list[DataFrame], tops: DataFrame, fan: int) -> DataFrame:
    """(digest, row, path, top) of every leaf, from what is known of each tree's top (tree, path, top)."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for table in reversed(blocks):
        found = table.join(above, ["tree", "block"])
        found = found.select("tree", "top", F.explode(_leaves(F.col("node"), LEVELS, F.col("path"), F.col("count"), fan)).alias("leaf"))
        above = found.select("tree", F.col("leaf.node.rank").alias("block"), "top", F.col("leaf.path").alias("path"),
                             F.col("leaf.node.digest").alias("digest"), F.col("leaf.node.row").alias("row"))
    return above.select("digest", "row", "path", "top")


def manifest(docs: DataFrame, digest: Column, part: str = "lang", order: str = "doc_id", keep: tuple[Column | str, ...] = ("doc_id",),
             fan: int = 2) -> DataFrame:
    """Digest tree over all rows of ``docs`` with the proof of each row.

    Rows form one tree per value of ``part`` in ascending ``order``; the trees' roots, ordered by
    ``part`` (null first), form the last tree. While more than one node remains, every ``fan``
    consecutive ones become one. Returns ``doc`` (a struct of the ``keep`` columns, so no name can
    clash), ``leaf``, ``subroot``, ``root`` and ``path``: for each level that is hashed the digests
    left and right of the row's own. ``fold(leaf, path)`` gives the root again.

    Nulls in ``order`` come first; rows equal in ``order`` are placed by digest, so repeated rows
    give the same root in any run. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(order).alias("at"), digest.alias("digest"), F.struct(*keep).alias("row")), "leaves")
    blocks = _climb(leaves, fan)
    roots = blocks[-1].select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("node.digest").alias("digest"),
                              F.col("tree").alias("row"))
    upper = _climb(roots, fan)
    root = upper[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("node.digest").alias("top"))
    tops = _descend(upper, root, fan).select(F.col("row").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _descend(blocks, tops, fan).select(F.col("row").alias("doc"), F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")
