"""Rank all documents for each text of a query set by the terms they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from marketstream.llm.texts import annotate, written

#: ASCII letters in lower case, digits, and every byte beyond ASCII; all else parts terms.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Cells of the largest matrix that scoring makes, and characters looked at together.
_CELLS = 1 << 23
_PIECE = 1 << 22


def plain_bytes(text: str) -> bytes:
    """``text`` in UTF-8 with A-Z in lower case and one blank for each character that is no part of a term."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN)


def _pieces(data: bytes) -> Iterator[str]:
    """``data`` between blanks, cut between terms where it is very long, one character per byte."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield f" {data[start:end].decode('latin-1')} "
        start = end


def term_finder(terms: list[bytes]) -> ahocorasick.Automaton:
    """An automaton of whole terms: each stands between blanks, which neighbours share."""
    finder = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        finder.add_word(f" {term.decode('latin-1')} ", number)
    finder.make_automaton()
    return finder


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict]:
    """The terms of each query id, in blocks whose ids times distinct terms fit one matrix."""
    block, terms = {}, set()
    rows = queries.select(queries[id_col].alias("id"), queries[text_col].alias("text")).orderBy("id").toLocalIterator()
    for query, same in groupby(rows, key=itemgetter("id")):
        own = {t for row in same for t in plain_bytes(row["text"] or "").split()}
        if not own:
            continue
        if block and (len(block) + 1) * len(terms | own) > _CELLS:
            yield block
            block, terms = {}, set()
        block[query] = own
        terms |= own
    if block:
        yield block


def _count_terms(docs: DataFrame, id_col: str, text_col: str, terms: list[bytes]) -> DataFrame:
    """(id, n_terms, terms, counts) of each document with terms: how many it has, and how often each of ``terms`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def start():
        finder = term_finder(shared.value) if shared.value else None

        def of_text(text: str) -> tuple:
            data = plain_bytes(text)
            found: Counter = Counter()
            if finder:
                for piece in _pieces(data):
                    found.update(map(itemgetter(1), finder.iter(piece)))
            return len(data.split()), list(found), list(found.values())
        return of_text

    ints = ArrayType(IntegerType())
    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_body"))
    return annotate(rows, ["_id"], "_body", [StructField("n_terms", LongType()), StructField("terms", ints), StructField("counts", ints)],
                    start).where("n_terms > 0")


def _best_in_order(table: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query: highest score first, then smallest id."""
    table = table.sort_by([("query", "ascending"), ("score", "descending"), ("_id", "ascending")], null_placement="at_start")
    query = table.column("query").to_numpy()
    first = np.searchsorted(query, query)
    return table.filter(pa.array(np.arange(len(query)) - first < top))


def _score(counted: DataFrame, uses: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(query, _id, score) of each task's best documents; ``uses`` has a row per term and a column per query."""
    schema = StructType([StructField("query", IntegerType()), counted.schema["_id"], StructField("score", LongType())])
    arrow = to_arrow_schema(schema)
    shared = counted.sparkSession.sparkContext.broadcast((np.packbits(uses), uses.shape, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shape, weights = shared.value
        uses = np.unpackbits(bits, count=shape[0] * shape[1]).reshape(shape)
        # Whole numbers below 2 ** 53 are exact in doubles, whose products are much faster.
        exact = float((weights @ uses).max()) * 1e6 < 2 ** 53
        uses = uses.astype(np.float64 if exact else np.int64)
        least = np.zeros(shape[1], np.int64)
        best = arrow.empty_table()
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, _CELLS // max(shape))):
                part = batch.slice(at, max(1, _CELLS // max(shape)))
                length = part.column("n_terms").to_numpy()
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                term = terms.flatten().to_numpy()
                norm = 100 - 50 + 50 * length * n_docs // n_terms
                values = np.zeros((len(part), shape[0]), uses.dtype)
                values[row, term] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[row]))
                scores = (values @ uses).astype(np.int64)
                doc, query = np.nonzero(scores > least)
                if not len(doc):
                    continue
                new = pa.table([pa.array(query, pa.int32()), part.column("_id").take(pa.array(doc)), pa.array(scores[doc, query])], schema=arrow)
                best = _best_in_order(pa.concat_tables([best, new]), top)
                # Once a query has enough documents, only scores like its last one or higher count.
                query, scores = best.column("query").to_numpy(), best.column("score").to_numpy()
                full = np.flatnonzero(np.bincount(query, minlength=shape[1]) == top)
                least[full] = scores[np.searchsorted(query, full, "right") - 1] - 1
        yield from best.combine_chunks().to_batches()

    return counted.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text", top: int = 50) -> DataFrame:
    """(query id, rank, id, score) of the ``top`` documents with the highest scores above 0 for each query.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z
    ignore case.  A term counts once per query.  Its weight grows with its
    rarity; its frequency in a document counts less the longer the document is.
    All is whole numbers, so results are the same on any cluster.  Ties go to
    the smallest id, null first.

    A null or empty text has no terms: such a document isn't counted, and such a
    query has no result.  Queries that share an id are one query with the terms
    of all.  Documents that repeat an id are ranked row by row.

    Each text is scanned once per block of queries by an automaton of their
    terms; a block is as large as one matrix of queries by terms allows.  The
    counts are kept, as weights need all of them.  Each task hands on its own
    best documents only.
    """
    spark = docs.sparkSession
    result = StructType([StructField("query", IntegerType()), StructField("_id", docs.schema[id_col].dataType), StructField("score", LongType()),
                         StructField("_query", queries.schema[query_id].dataType)])
    results = [spark.createDataFrame([], result)]
    for block in _query_blocks(queries, query_id, query_text):
        terms = sorted(set().union(*block.values()))
        places = {term: k for k, term in enumerate(terms)}
        uses = np.zeros((len(terms), len(block)), np.uint8)
        for k, own in enumerate(block.values()):
            uses[[places[t] for t in own], k] = 1
        counted = written(_count_terms(docs, id_col, text_col, terms))
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(k, 0) + 1))) for k in range(len(terms))], np.int64)
        ids = spark.createDataFrame(list(enumerate(block)), StructType([result["query"], result["_query"]]))
        results.append(_score(counted, uses, weights, n_docs, max(n_terms, 1), top).join(F.broadcast(ids), "query"))
    found = reduce(DataFrame.unionAll, results)
    best = [F.col("score").desc(), F.col("_id").asc()]
    # Tasks are many on a large corpus: their lists are merged in groups first.
    some = Window.partitionBy("_query", "group").orderBy(*best)
    everyone = Window.partitionBy("_query").orderBy(*best)
    found = found.withColumn("group", F.spark_partition_id() % 200) \
        .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top) \
        .withColumn("rank", F.row_number().over(everyone)).where(F.col("rank") <= top)
    return found.select(F.col("_query").alias(query_id), "rank", F.col("_id").alias(id_col), "score")
