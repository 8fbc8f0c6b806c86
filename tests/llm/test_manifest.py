"""Digest trees and proofs against a tree built in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from featurelab.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fan):
    """The root over ``nodes`` and, for each node, the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // fan * fan:place // fan * fan + fan]
            beside[i] += run[:place % fan] + run[place % fan + 1:]
            at[i] = place // fan
        nodes = [digest(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0], beside


def check(docs, fan):
    leaves = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    rows = sorted(((r.lang, r.doc_id, r.leaf) for r in docs.select("lang", "doc_id", leaves.alias("leaf")).collect()),
                  key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2]))
    parts = {}
    for lang, doc_id, leaf in rows:
        parts.setdefault(lang, []).append((doc_id, leaf))
    trees = {lang: plain_tree([leaf for _, leaf in own], fan) for lang, own in parts.items()}
    root, above = plain_tree([t[0] for t in trees.values()], fan)
    want = sorted((str(doc_id), leaf, trees[lang][0], root, "".join(beside + up))
                  for (lang, own), up in zip(parts.items(), above) for (doc_id, leaf), beside in zip(own, trees[lang][1]))
    got = merkle.manifest(docs, leaves, fan=fan).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))) \
        .withColumn("beside", merkle.siblings(F.col("path"))).collect()
    assert sorted((str(r.doc.doc_id), r.leaf, r.subroot, r.root, r.beside) for r in got) == want
    assert {r.folded for r in got} == {root}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)


def test_trees_of_many_sizes(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # blocks of 4 or 9 rows, so that trees span several
    sizes = {None: 3, "": 1, "a": 2, "b": 16, "é": 17, "z": 45}
    rows = [(i * 7 % 1000, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    for fan in (2, 3):
        check(documents(spark, rows), fan)


def test_repeated_rows_and_null_ids(spark):
    check(documents(spark, [(1, "a", "x"), (1, "a", "x"), (1, "a", None), (None, "a", "y"), (None, None, ""), (4, "b", "é")] * 20), 2)


def test_rows_read_differently_give_different_digests(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("-", None), (None, "-"), ("", None), (None, "é")], "x string, y string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(got)) == 6 and got[0] == digest("1:a2:bc") and got[5] == digest("-2:é")


def test_changed_leaf_misses_the_root_and_names_may_clash(odd_docs, no_docs):
    docs = odd_docs.withColumns({"lang": F.col("bits"), "digest": F.lit(1), "path": F.lit("p"), "tree": F.lit(2)})
    rows = merkle.manifest(docs, merkle.row_digest(F.col("text")), keep=("doc_id", "digest", "path", "tree"))
    assert rows.where(merkle.fold(merkle.row_digest(F.lit("other")), F.col("path")) == F.col("root")).count() == 0
    assert {(r.doc.digest, r.doc.path, r.doc.tree) for r in rows.collect()} == {(1, "p", 2)}
    assert merkle.manifest(no_docs.withColumn("lang", F.lit("a")), merkle.row_digest(F.col("text"))).count() == 0
