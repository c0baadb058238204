"""The text operators applied to a folder of tables, one report per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField

from marketstream.llm import (byte_bpe, decontaminate, html_text, lexical_search, line_dedup, near_dup, repeats, secret_scan, token_counts,
                              toxicity, vector_dedup, word_runs)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: lines, lines dropped as shared, and the digest of the remaining text."""
    kept = line_dedup.dedup_lines(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its near-duplicate group and whether it is the one to keep."""
    return near_dup.near_duplicates(_table(spark, base, "documents"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes, tokens of the word-end vocabulary, and whether they exceed a 2,048-token window."""
    counts = token_counts.count_tokens(_table(spark, base, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes they decode to."""
    from hashlib import sha256

    def digests(coder: byte_bpe.ByteBpe, text: str) -> tuple:
        ids = coder.encode(text)
        return len(ids), sha256(byte_bpe.little_endian(ids)).hexdigest(), sha256(coder.decode(ids)).hexdigest()

    return byte_bpe.apply_coder(
        _table(spark, base, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"), ["doc_id"], "text",
        [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
         StructField("decoded_sha256", StringType())], digests)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure the classifier on it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: chance of being toxic, learned from two thirds of the labels."""
    docs = _table(spark, base, "documents")
    model = toxicity.train(docs, _table(spark, base, "labels").where(~held_out()))
    return toxicity.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, with how much of it was found."""
    return decontaminate.find_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Per embedding: its number of links, its group and whether it is the one to keep."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base, "embeddings")).withColumns(
        {c: F.col(c).cast("long") for c in ("n_links", "component_id")})


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes, bytes and stretches removed as repeated, and the digest of the rest."""
    kept = repeats.cut_repeats(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per web page: its main text and the text's length."""
    return html_text.extract_texts(_table(spark, base, "pages"), ["page_id", "url"]) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item's 50 best documents by the terms they share."""
    return lexical_search.rank_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document: assigned secrets, access keys and long hexadecimal numbers, and where all secrets lie."""
    found = secret_scan.find_secrets(_table(spark, base, "documents"))
    known = [kind for kind, *_ in secret_scan.FORMS]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in known]
    return found.select("doc_id", *counts, F.sha2(listed(of(*known)), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def word_run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the longest of them, and digests of all runs and of the text without repeats."""
    # The longest run; of equally long ones the first, then the one with the shorter period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return word_runs.collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(rows, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
