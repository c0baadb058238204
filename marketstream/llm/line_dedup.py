"""Remove lines that several documents share, keeping each line's first home."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same line."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _LOWER)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_key_chars: int = 10, max_documents: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """(id, text, n_lines, n_dropped) of every row of ``docs``, without shared lines.

    The columns ``keep`` follow unchanged; one named like a new one gives way to it.

    Lines are split at newlines and compared by ``line_key``.  A key of at least
    ``min_key_chars`` characters found in more than ``max_documents`` documents
    loses all its lines, except those in the document with the smallest id.
    Short lines always stay.  A null or empty text is one empty line.  Rows that
    repeat an id are one document when documents are counted.  A row without an
    id keeps all its lines.

    Only hashes of lines (128 bits) are shuffled; documents per key are counted
    with map-side combining, so a line in every document costs one row per task.
    """
    keep = [c for c in keep if c not in (id_col, text_col, "n_lines", "n_dropped")]
    others = [F.col(c).alias(f"_kept_{k}") for k, c in enumerate(keep)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *others) \
        .withColumn("row", F.xxhash64("text"))
    lines = rows.where("id is not null") \
        .select("id", "row", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")) \
        .select("id", "row", "pos", line_key(F.col("line")).alias("key")) \
        .where(F.char_length("key") >= min_key_chars) \
        .select("id", "row", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    if max_documents == 1:
        homes = lines.groupBy("h1", "h2").agg(F.min("id").alias("home"), F.max("id").alias("last")).where("home < last")
    else:
        homes = lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2") \
            .agg(F.min("id").alias("home"), F.count("*").alias("n")).where(F.col("n") > max_documents)
    # The hint gives the join an exchange on both sides, whose hot partitions Spark can split.
    dropped = lines.join(homes.select("h1", "h2", "home").hint("rebalance"), ["h1", "h2"]) \
        .where("id <> home").groupBy("id", "row").agg(F.collect_list("pos").alias("dropped"))
    kept = rows.join(dropped, ["id", "row"], "left").withColumn("lines", F.split("text", "\n", -1))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(places, lambda k: F.get("lines", k)), "\n"))
    return kept.select(F.col("id").alias(id_col), text.alias(text_col),
                       F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                       *[F.col(f"_kept_{k}").alias(c) for k, c in enumerate(keep)])
