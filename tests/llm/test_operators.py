"""Each text operator against a plain version on small tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketstream.llm import (byte_bpe, components, decontaminate, html_blocks, html_text, line_dedup, near_dup, repeats,
                              revisits, token_counts, toxicity, vector_dedup)

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, id string, n_dropped string"


def invented(seed: int, words: int) -> str:
    """Made-up prose for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, shared lines, null, empty, and a very long text."""
    base = [invented(k, 120) for k in range(8)]
    rows = [None, "", " \n ", "one two", "one two", "Übung " * 30, invented(99, 60_000)]
    rows += base + base[:3] + [t + " changed end" for t in base[:4]] + [f"{base[k]}\n A shared line here\nend {k}" for k in range(4)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], SCHEMA)


def test_shared_lines_go_but_for_their_first_home(docs, texts):
    home = {}
    lines = {k: (t or "").split("\n") for k, t in texts.items()}
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    for k in sorted(lines):
        for line in lines[k]:
            home.setdefault(key(line), k)
    for row in line_dedup.dedup_lines(docs).collect():
        kept = [x for x in lines[row.doc_id] if len(key(x)) < 10 or home[key(x)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == (
            "\n".join(kept), len(lines[row.doc_id]), len(lines[row.doc_id]) - len(kept))


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    for row in near_dup.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (
            len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_repeated_strings_match_all_windows(docs, texts):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    for row in repeats.cut_repeats(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 399):
            if seen[own[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())


def test_benchmark_items_are_found_when_changed_but_not_by_their_question(spark):
    items = [invented(500 + k, 25) + "? " + invented(600 + k, 5) + "." for k in range(20)]
    changed = items[3].split()
    changed[4] = changed[12] = "other"
    rows = [invented(700 + k, 300) for k in range(40)]
    rows[5] += " " + items[2] + " " + invented(1, 50)
    rows[6] += " " + " ".join(changed) + " " + invented(2, 50)
    rows[7] += " " + items[4].split("?")[0] + " " + invented(3, 50)
    docs = spark.createDataFrame(list(enumerate(rows)) + [(90, None), (91, "")], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, "too short")], "item_id long, text string")
    found = decontaminate.find_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 2), (6, 3)}
    assert decontaminate.find_items(docs, bench.where("false")).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((60, 64))
    rows[20:40] = rows[:20] + rng.normal(0, 0.12, (20, 64))
    rows[40] = rows[41]
    labels = [k % 2 for k in range(20)] * 3
    data = [(k, v.tolist(), y) for k, (v, y) in enumerate(zip(rows, labels))]
    odd = [(100, None, 0), (101, [0.0] * 64, 0), (102, [float("nan")] * 64, 0), (103, rows[0].tolist(), None), (104, [None] * 64, 1)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table, tile=7).collect()}
    assert [found[k].n_links for k in range(60)] == (linked.sum(1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(100, 105))


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.a.org/x/?b=1&utm_source=s", 10, "response", {"ETag": '"1"', "Type": "t", "Date": "d1"}, "one"),
            (2, "https://A.org/x?b=1#top", 20, "revisit", {"etag": 'W/"1"', "Date": "d2"}, None),
            (3, "http://a.org/x?b=1", 200_000, "revisit", {"ETag": '"2"'}, None),
            (4, "http://a.org/x?b=1", 5, "revisit", {}, None),
            (5, None, 5, "revisit", None, None), (None, "http://a.org", 5, "response", {}, "lost")]
    table = spark.createDataFrame(rows, "capture_id long, url string, at long, kind string, headers map<string,string>, body string") \
        .selectExpr("*", "timestamp_seconds(at) captured_at")
    found = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: r.outcome for k, r in found.items()} == {2: "resolved", 3: "changed", 4: "orphan", 5: "orphan"}
    assert (found[2].body, found[2].headers) == ("one", {"etag": 'W/"1"', "type": "t", "date": "d2"})


def test_revisits_with_ties_and_repeated_rows(spark):
    rows = [(1, "http://a.org", 10, "response", {}, "one", 0), (2, "http://a.org", 10, "response", {}, "two", 0),
            (3, "http://a.org", 10, "revisit", {}, None, 0), (4, "http://a.org", 11, "revisit", {}, None, 0), (4, "http://a.org", 11, "revisit", {}, None, 0)]
    table = spark.createDataFrame(rows, "capture_id long, url string, at long, kind string, headers map<string,string>, body string, source int") \
        .selectExpr("*", "timestamp_seconds(at) captured_at")
    assert sorted((r.capture_id, r.outcome, r.response_id, r.body) for r in revisits.resolve_revisits(table).collect()) == [
        (3, "orphan", None, None), (4, "resolved", 2, "two")]
    assert revisits.resolve_revisits(table.where("false")).count() == 0


def test_identity_terms_weigh_less_with_the_fairness_term():
    def row(text, label):
        other = toxicity.swapped(text)
        return toxicity.features(text), toxicity.features(other) if other != text else None, label
    # Made-up sentences in which one group is named mostly beside an insult.
    rows = [row(f"the muslim neighbour is a scumbag {invented(k, 5)}", 1) for k in range(80)]
    rows += [row(f"the friendly neighbour {invented(k, 8)}", 0) for k in range(80)]
    rows += [row(f"what a scumbag {invented(k, 8)}", 1) for k in range(40)] + [row(f"the christian neighbour {invented(k, 8)}", 0) for k in range(40)]
    def weight(model):
        return abs(sum(w for s, w in zip(model.slots, model.weights) if s in toxicity.features("muslim")))
    assert weight(toxicity.fit(rows, fairness=20.0)) < 0.5 * weight(toxicity.fit(rows, fairness=0.0))


def test_token_counts_and_ids_match_the_libraries(docs, texts):
    import tiktoken
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    words = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(words)
    for row in token_counts.count_tokens(docs, words).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
    ranks_file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    coder = byte_bpe.ByteBpe(ranks)
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for text in [t or "" for t in texts.values()] + ["½ Ⅷ it's\x1c  x", "a" * 500, "日本語 😀", "  \n\n  "]:
        assert coder.encode(text).tolist() == encoding.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=a>Home</a></nav><article><h1>Caf&eacute;  news</h1>"
            "<p>First  <b>words</b> of it.<p>More words &amp; more of them here.</article>"
            "<section class=comments><p>I liked this a lot.</p></section><footer>&copy; site</footer></body></html>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>x</nav>")], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_texts(table, ["page_id"]).collect()}
    assert found == {1: "Café news\nFirst words of it.\nMore words & more of them here.", 2: "", 3: "", 4: ""}


def test_main_text_of_a_page_without_head_end_and_body_tag(spark):
    article = "<article><h1>News of the day</h1><p>First words of it, and more of them.</article><footer>&copy; site</footer>"
    heads = ["<head><title>T</title>", "<html><head><meta charset=utf-8><noscript><p>Turn scripts on</p></noscript><style>p {}</style>"]
    table = spark.createDataFrame([(k, head + article) for k, head in enumerate(heads)], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_texts(table, ["page_id"]).collect()}
    assert found == dict.fromkeys(range(2), "News of the day\nFirst words of it, and more of them.")


def test_formulas_stay_in_their_line():
    formula = ("<math{}><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
               "<annotation>E=mc^2</annotation><annotation-xml><apply><eq/><ci>E</ci></apply></annotation-xml></semantics></math>")
    page = f"<body><p>The energy {formula.format('')}, or{formula.format(' display=block')}at rest.</p>"
    assert [b.text for b in html_blocks.read_blocks(page)] == ["The energy E=mc2, or E=mc2 at rest."]


def test_broken_markup_never_stops_a_page():
    def texts(body):
        return [b.text for b in html_blocks.read_blocks(f"<body><p>Before</p>{body}")]
    for section in ("<![foo[x]]>", "<![ x]>", "<![if !IE]>", "<![endif]-->", "<!weird>", "</ 3>", "<!-->", "<!--->", "<!-- a > b --!>", "<!doctype x>"):
        assert texts(f"{section}<p>After</p>")[:1] + texts(f"{section}<p>After</p>")[-1:] == ["Before", "After"], section
    assert texts("<!-- no end <p>After</p>") == texts("<![CDATA[ no end <p") == ["Before"]
    rng = random.Random(4)
    parts = ["<", ">", "<!", "[", "]", "--", "<![", "<!--", "&#", "&amp", ";", "x", " ", '"', "=", "'", "</", "/>", "<p", "<a href=", "<script", "<math", "</p>", "<?", "\0", "CDATA["]
    for _ in range(3000):
        html_blocks.read_blocks("".join(rng.choices(parts, k=rng.randint(1, 25))))


def test_main_text_of_long_empty_and_repeated_pages(spark):
    words = invented(8, 40_000)
    page = f"<body><nav><a href=a>Home</a></nav><article><h1>A long report</h1><p>{words}</p></article></body>"
    table = spark.createDataFrame([(1, page, 0), (1, page, 0), (None, "<!-- nothing", 0)], "page_id long, html string, text int")
    found = html_text.extract_texts(table, ["page_id", "text"])
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, "")] + [(1, f"A long report\n{words}")] * 2
    assert html_text.extract_texts(table.where("false"), ["page_id"]).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for made in (line_dedup.dedup_lines(docs), near_dup.near_duplicates(docs), repeats.cut_repeats(docs)):
        assert made.count() == 0


def test_close_pairs_equal_all_pairs():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 32, 200, dtype=np.uint32)
    sets = [np.unique(np.r_[base[random.random(200) < 0.9], random.integers(0, 1 << 32, k, dtype=np.uint32)]) for k in range(40)]
    marks = np.array([near_dup.signature(x.astype(np.uint64)).astype(np.uint8) for x in sets])
    places, everyone = np.arange(40) // 2, np.arange(40)
    want = {(i, j) for i in everyone for j in everyone[i + 1:] if places[i] != places[j]
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    least = near_dup.least_matches(0.75, 1e-6)
    assert want and set(zip(*near_dup.close_pairs(places, marks, sets, everyone, everyone, least, 75))) == want
    halves = near_dup.close_pairs(places, marks, sets, everyone[::2], everyone[1::2], least, 75)
    assert {tuple(sorted(p)) for p in zip(*halves)} == {(i, j) for i, j in want if (i - j) % 2}
