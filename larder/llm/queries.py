"""Corpus operators applied to the ``documents`` table of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (decontamination, exact_dedup, filter_audit, gated_lm, language_id, licenses, line_dedup, merkle,
                        mixing, packing, simhash, substring_dedup, suffix_arrays)
from larder.llm.tables import written
from larder.session import scratch_path
from larder.sources.tables import load, table_path


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the row of equal text that stays, with the SHA-256 of the text."""
    found = exact_dedup.exact_duplicates(spark, table_path(tables_dir, "documents"), scratch_path(spark, "registry"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"),
                        "kept_file", "kept_row")


def boilerplate_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return line_dedup.remove_boilerplate(load(spark, tables_dir, "documents"))


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage and the edits between them."""
    return decontamination.find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the words that stay."""
    found = substring_dedup.remove_repeats(load(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                        "cuts")


def _remainder(number: int):
    """A stable split of the documents: CRC-32 of the id as text, modulo ``number``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(number))


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; two thirds of the documents may be learned from."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = language_id.fit_models(docs.where(_remainder(3) != 1))
    found = language_id.identify(docs, models).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "bits", "accepted")


def licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1 and 2 in turn."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.weighted_quotas(), F.array("source"))
    sizes = mixed.groupBy("mix_pattern").agg(F.sum("mix_size").alias("source_size"))
    return mixed.join(F.broadcast(sizes), "mix_pattern").select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_uses")).alias("taken"))


def document_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model that learned from nine tenths of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = gated_lm.score_documents(docs, _remainder(10) != 0)
    return found.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def repeated_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another."""
    return suffix_arrays.repeated_spans(load(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of the corpus, and whether each document still proves true.

    Line feeds are deleted from every second document, by a hash of its id, before it is checked.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.digest(*fields, F.col("text")).alias("leaf"),
                         merkle.digest(*fields, tampered).alias("present"))
    found = merkle.merkle_proofs(leaves, "source", "doc_id", "leaf")
    found = found.withColumn("folded_root", merkle.fold(F.col("row.present"), F.col("steps")))
    return found.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def filter_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in each order: few words (A), repetitive (B), capitals (C), symbols (D), copies (E)."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    flagged = filter_audit.flag_repeats(written(filter_audit.text_failures(docs), "failures"), "doc_id", "digest")
    labels = load(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    names = dict(zip("ABCDE", ("few_words", "repetitive", "many_capitals", "symbols", "repeats")))
    return filter_audit.audit_filters(flagged.join(labels, "doc_id", "left"), F.col("source"), {k: F.col(v) for k, v in names.items()},
                                      {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def packed_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document in training sequences of 1,024 tokens; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer).withColumnRenamed("id", "doc_id")
