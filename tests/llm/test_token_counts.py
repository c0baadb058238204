"""Token counts on rows made up for the test: repeats, nulls, clashing columns and an empty table."""

import os

from tokenizers import Tokenizer

from marketstream.llm import token_counts


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_frequent_words_cover_every_row(spark):
    """The commonest words stand in the last rows only, behind a long start."""
    rows = [(k, f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)} rare") for k in range(1000)] + [(k, "x" * 30_000 + " It's the end, the END ") for k in range(1000, 1900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert set(token_counts.frequent_words(docs, "text", 2)) == {"the", "end"}
    assert token_counts.frequent_words(docs.limit(0), "text", 3) == []


def test_counts_do_not_depend_on_the_shared_words(spark):
    texts = ["It's the end", "It's the end", None, "", "ΣΑΣ naïve é 12345", "a" * 5000, "日本語" * 200, "<|endoftext|> x"]
    docs = spark.createDataFrame([(k % 7, t, -1, "clash") for k, t in enumerate(texts)] + [(None, "no id", -1, "x")],
                                 "doc_id long, text string, n_tokens long, _text string")
    library = Tokenizer.from_file(vocabulary())
    want = sorted(len(library.encode(t or "", add_special_tokens=False).ids) for t in [*texts, "no id"])
    for shared in (1, 20_000):
        found = token_counts.count_tokens(docs, vocabulary(), shared_words=shared)
        assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
        assert sorted(r.n_tokens for r in found.collect()) == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary()).count() == 0
