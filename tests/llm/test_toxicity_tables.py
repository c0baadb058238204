"""The toxicity classifier trained and applied on tables.  All texts are made up for the tests."""

import os

from pyspark.sql import functions as F

from marketstream.llm import toxicity
from marketstream.llm.jobs import toxicity_scores
from tests.llm.test_operators import invented


def test_training_skips_odd_rows_and_every_text_gets_a_score(spark):
    rows = [(k, f"{invented(k, 20)} you scumbag" if k % 4 == 0 else invented(k, 20), 0) for k in range(200)]
    odd = [(None, "what a scumbag", 0), (500, None, 0), (501, "", 0), (502, "SCUMBAG " * 20_000, 0), (3, rows[3][1], 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(0, 1), (None, 1), (1, None), (500, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = [(r.doc_id, r.score) for r in toxicity.score(docs, model, ["doc_id", "score"]).collect()]
    assert len(found) == len(rows) + len(odd) and all(0 <= s <= 1 for _, s in found)
    scores = dict(found)
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(150, 200))
    assert scores[500] == scores[501] < 0.5 < scores[502] and scores[None] > 0.5
    assert toxicity.score(docs.where("false"), model, ["doc_id"]).count() == 0
    plain = toxicity.train(docs, labels.where("false"))
    assert len({r.score for r in toxicity.score(docs, plain, ["doc_id"]).collect()}) == 1


def test_held_out_labels_are_predicted_and_never_used(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    found = {r.doc_id: r for r in toxicity_scores(spark, base).collect()}
    held = {r.doc_id: r.toxic for r in labels.where("toxic is not null").collect() if found[r.doc_id].held_out}
    toxic = [found[k].predicted for k, y in held.items() if y == 1]
    clean = [found[k].predicted for k, y in held.items() if y == 0]
    assert sum(toxic) >= 0.7 * len(toxic) > 5 and sum(clean) <= 0.05 * len(clean)
    # Wrong labels on held-out documents change nothing.
    flipped = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("toxic", flipped).write.parquet(f"{scratch}/labels.parquet")
    again = {r.doc_id: r.predicted for r in toxicity_scores(spark, scratch).collect()}
    assert again == {k: r.predicted for k, r in found.items()}
