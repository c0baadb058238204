"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes all documents that the one before it kept, and its result is
written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketstream.llm import byte_bpe, decontaminate, line_dedup, near_dup, toxicity
from marketstream.llm.jobs import vocabulary
from marketstream.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, doesn't find toxic (score below 0.7)."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, docs.columns).where("score < 0.7").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those that had no other lines go."""
    return line_dedup.dedup_lines(docs, keep=docs.columns) \
        .where(r"n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return docs.join(near_dup.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    They are told apart by their texts, as ids may be missing or repeated.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    leaks = decontaminate.find_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "text_key")
    return keyed.join(leaks.select("text_key"), "text_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number, ready for packing."""
    keep = [c for c in docs.columns if c not in ("text", "n_chars")]
    return byte_bpe.encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), keep) \
        .withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
