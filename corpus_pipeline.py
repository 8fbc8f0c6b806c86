"""A training corpus from raw documents: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, tables_dir), works on all documents it is given and returns those it
keeps. ``run`` writes every stage's result to the shared work folder and reads it for the next.

Stages need the columns ``doc_id`` and ``text`` only. They carry the whole row in one struct beside
their own columns, so other columns may have any name and pass through unchanged. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import bpe, decontaminate, jobs, quality, simhash, toxicity
from featurelab.llm.tables import stored


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row as the struct ``doc``."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their accuracy, keep.

    Null, empty and blank texts go. Repeated rows are judged alike.
    """
    return quality.judge_quality(packed(docs), keep=["doc"]).where("kept").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half.

    Null and empty texts get the share of toxic texts as their score. Repeated rows are judged alike.
    """
    scored = toxicity.toxicity(packed(docs), jobs.table(spark, tables_dir, "labels"), F.lit(True), keep=["doc"])
    return scored.where("predicted = 0").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of every group of near-duplicates.

    Null, empty and blank texts are one group. Of repeated rows one stays. A document without an id
    stays only if its whole group has none.
    """
    found = simhash.near_duplicates(packed(docs), keep=["doc"])
    return found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"]).select("doc.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none. All rows with the id of a leaked document go, those without an id alike.
    """
    leaked = decontaminate.find_leaks(docs, jobs.table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to.

    Null and empty texts have no ids. Repeated rows stay.
    """
    return jobs.digest(bpe.encode_decode(docs, jobs.tokenizer_path()))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
