"""Corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import (alignment, bpe, decontaminate, importance, merkle, mixing, ppm, quality, records, shards, simhash,
                            token_counts, toxicity)
from featurelab.session import fresh_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
RECORD_END = 2
SHORT_WORDS = 20  # a text of so many words has about half the odds of a long one to be drawn into the mix
TARGET_ROWS = 50_000  # documents labelled good that the target model learns from, at most


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def id_fold(folds: int) -> Column:
    """A fixed random part (0 to folds - 1) for each document id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model that has not seen the held-out seventh."""
    scored = ppm.score_texts(table(spark, tables_dir, "documents"), id_fold(7) != 2)
    return scored.select("doc_id", F.coalesce(id_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def write_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into checksummed record files, then read them back and describe each record."""
    path = fresh_path(spark, "records")
    index = records.write_records(table(spark, tables_dir, "documents"), path, tokenizer_path(), RECORD_END)
    return records.read_records(index, path, ["doc_id", "start"], "n_tokens long, ids_crc32 long",
                                lambda ids: (len(ids), zlib.crc32(ids.astype("<u4").tobytes())))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    scored = toxicity.toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), id_fold(5) != 0)
    return scored.select("doc_id", F.coalesce(id_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, copied or reworded."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 shards of equal row count, with equal texts together where they fit."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("same_text"))
    placed = shards.balanced_shards(docs, ["doc_id", "size", "text_crc32"], "same_text", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return digest(bpe.encode_decode(table(spark, tables_dir, "documents"), tokenizer_path()))


def digest(encoded: DataFrame) -> DataFrame:
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether weighed rules keep it."""
    return quality.judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bad")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_path())


def resample_like_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw four fifths of all documents, by how much their words look like those labelled good."""
    good = table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS).withColumn("good", F.lit(True))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    return importance.resample(docs, F.col("good"), 0.8)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer group together in every document."""
    left, right = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE, PIECE_BPE))
    aligned = alignment.align_tokens(table(spark, tables_dir, "documents"), left, right)
    groups = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.select("doc.doc_id", "n_left", "n_right", groups.alias("groups_sha256"), "links")
    n_links = F.col("n_links")
    return alignment.weigh_links(aligned, alignment.aligner(left, right).right.get_piece_size()).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), n_links.alias("n_groups"), n_links,
        "n_best", "count_sum", "groups_sha256")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest digests of every document, and whether a row tampered with in every seventh id still passes its proof."""
    docs = table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if name == 3 else field for name, field in enumerate(fields)]
    tampered = F.when((id_fold(7) == 0) & F.col("n_chars").isNotNull(), merkle.row_digest(*changed))
    proofs = merkle.manifest(docs, merkle.row_digest(*fields), keep=("doc_id", tampered.alias("tampered")))
    folded = merkle.fold(F.coalesce("doc.tampered", "leaf"), F.col("path"))
    return proofs.select("doc.doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, half as large again as the corpus, takes from every document."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    size = F.coalesce(words, F.lit(0))
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"), size, [3, 1, 2], prefer=(size + 1) / (size + SHORT_WORDS))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
