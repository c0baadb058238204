"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of the seven old harbours froze over first in that long winter? the northern one by the mill."


def made(spark, rows):
    return spark.createDataFrame([(k, text, "en", source, len(text or "")) for k, text, source in rows], SCHEMA)


def test_line_dedup_keeps_every_document_with_lines_of_its_own(spark, scratch):
    shared = "a line that several have"
    docs = made(spark, [(1, shared, "a"), (2, f"{shared}\nown", "b"), (2, f"other\n{shared}", "c"), (2, "third", "d"),
                        (None, f"{shared}\nno id", "e"), (None, None, "f"), (3, "twice", "g"), (3, "twice", "g"), (9, f"{shared}\n ", "h")])
    found = corpus_pipeline.drop_shared_lines(spark, docs, scratch)
    assert found.columns == docs.columns
    assert sorted((r.source, r.doc_id, r.text, r.n_chars) for r in found.collect()) == [
        ("a", 1, shared, 24), ("b", 2, "own", 3), ("c", 2, "other", 5), ("d", 2, "third", 5),
        ("e", None, f"{shared}\nno id", 30), ("f", None, "", 0), ("g", 3, "twice", 5), ("g", 3, "twice", 5)]


def test_decontamination_looks_at_each_text(spark, scratch):
    # A made-up benchmark item.
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    plain = "nothing of the kind is told in this short text about gardens and their many gates"
    docs = made(spark, [(1, f"{plain} {ITEM}", "a"), (1, plain, "b"), (None, f"{ITEM} {plain}", "c"), (None, f"{plain} too", "d"),
                        (2, None, "e")] + [(k, f"{plain} {k}", "f") for k in range(10, 30)])
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted({r.source for r in found.collect()}) == ["b", "d", "e", "f"] and found.count() == 23
