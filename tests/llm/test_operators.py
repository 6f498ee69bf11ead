"""Operators against plain versions, over rows built to be awkward.

All texts, addresses and card numbers are made up for these tests.
"""

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain

import corpus_pipeline
from lakeshift.llm import bpe, html_text, line_dedup, near_dedup, pii, quality_rules, sharding, topk, toxicity

_RNG = random.Random(5)
_WORDS = ["".join(_RNG.choices("abcdefghiklmnoprstu", k=_RNG.randint(2, 9))) for _ in range(400)]


def _prose(n, rng=_RNG):
    return " ".join(rng.choices(_WORDS, k=n))


_LONG = _prose(3000)
_BASE = _prose(120).split()
_TEXTS = [
    None, "", "  \n\t ", "one", "Some Longer Line\nsome longer line \nx\n", "some longer line", "\x0bsome longer LINE\r\nunique here too",
    _LONG, _LONG, _LONG + " end", " ".join(_BASE), " ".join([*_BASE[:60], "other", *_BASE[61:]]), " ".join(_BASE[:90]), " ".join(_BASE[40:]),
    "ring ding " * 40, "a b c d", "A B C D", "é ü 中文 \U0001F600 ß",
    "Mail a.b@c.example.org or x@y, call +1 (017) 555-7713; ip 10.0.0.256 and 10.0.0.25.1; card 4111 1111-1111 1111, 4111111111111112",
    "\U0001F600 a@b.c_d@e.f +12345 1.2.3.4.5.6.7.8", "1" * 3000, "q" * 5000, "#$%& | <b>\n#$%& | <b>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x" if i % 3 else None) for i, t in enumerate(_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"size": F.lit("own"), "n": F.lit(1)}).repartition(3)


def _pairs():
    return [(i * 3, t) for i, t in enumerate(_TEXTS)]


def test_lines(docs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, plain.sha(r.kept_text)) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == plain.kept_lines(_pairs())


def test_many_lines_are_taken_in_many_batches(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BATCH_LINES", 1)
    seen = line_dedup.SeenLines()
    got = {r.doc_id: (r.n_lines, r.n_dropped, plain.sha(r.kept_text)) for r in line_dedup.dedup_lines(docs, seen=seen).collect()}
    assert got == plain.kept_lines(_pairs()) and len(seen.levels) > 1


def test_seen_lines_are_compacted_and_kept(spark):
    seen = line_dedup.SeenLines(fanout=2)
    for doc in range(5):
        seen.add(spark.createDataFrame([(k, 0, doc) for k in range(doc + 1)], "h1 long, h2 long, doc long"))
    assert {r.h1: r.first_doc for r in seen.first_holders().collect()} == {k: k for k in range(5)}
    assert [len(level) for level in seen.levels] == [1, 0, 1]


def test_base_values(docs):
    spans = {r.doc_id: [(s["start"], s["rank"], s["kind"], s["end"]) for s in r.base] for r in pii.find_spans(docs).collect()}
    assert spans == {doc: plain.base_spans(text) for doc, text in _pairs()}


def test_words_that_reveal_a_value_are_found(spark):
    rng = random.Random(3)
    rows = [(i, f"{_prose(12, rng)} zanzibar ann{i % 2}@mail.example.com {_prose(12, rng)}" if i % 2 else
             f"{_prose(12, rng)} ann{i % 2}@mail.example.com {_prose(12, rng)}") for i in range(20)]
    found = pii.sanitise(spark.createDataFrame(rows, "id long, text string")).collect()
    assert all(("zanzibar" in r.text) > ("zanzibar" in r.clean) or "zanzibar" not in r.text for r in found)
    assert all("[EMAIL]" in r.clean and "@" not in r.clean for r in found)


def test_disclosure_rests_on_the_whole_corpus(spark):
    rng = random.Random(4)
    near = [f"{_prose(9, rng)} weather Quagga ann@mail.example.com {_prose(9, rng)}" for _ in range(4)]
    rest = [f"{_prose(30, rng)} weather {_prose(9, rng)}" for _ in range(60)]
    rows = [*enumerate([*near, *rest, f"the quagga, {_prose(40, rng)} quaggas"])]
    clean = [r.clean for r in pii.sanitise(spark.createDataFrame(rows, "id long, text string")).orderBy("id").collect()]
    assert all("weather" in text for text in clean[:-1]) and not any("Quagga" in text for text in clean)
    assert clean[-1].startswith("the , ") and clean[-1].endswith(" quaggas")


def test_quality_measures(docs):
    judged = quality_rules.measures(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged} == {
        doc: plain.quality(text) for doc, text in _pairs()}
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_prose_in_other_languages_passes(spark):
    polish = ("Każdego ranka piekarz otwierał okno i słuchał, jak miasto budzi się powoli. Później stawiał świeże bułki na półce, "
              "żeby sąsiedzi mogli wybierać śniadanie przed pracą. Dzieci śmiały się głośno.")
    rows = [(1, polish), (2, " ".join(f"xq{i}z" for i in range(40))), (3, "the sun and " + _prose(30))]
    assert {r.id for r in quality_rules.keep_good(spark.createDataFrame(rows, "id long, text string")).collect()} == {1, 3}


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == plain.near_duplicate_groups(_pairs())


def test_a_family_of_edited_copies_is_linked(spark):
    rng = random.Random(8)
    original, rows = _prose(150, rng).split(), []
    for i in range(400):
        words = original[:]
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4, 5, 6, 12])):
            words[at] = f"w{i}x{at}"
        rows.append((i + 5, " ".join(words)))
    rows += [(500, " ".join(original)), (501, "on its own " * 3)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()}
    assert got == plain.near_duplicate_groups(rows)


def test_a_large_family_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(9)
    original = _prose(150, rng).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 401):
        words = original[:]
        # Every other copy is edited just too much to be linked with the original.
        for at in range(4, 29, 5) if i % 2 else [rng.randrange(40, 150)]:
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    compared, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()}
    assert got == plain.near_duplicate_groups(rows)
    assert sum(compared) < 4 * len(rows)


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    text, other = _prose(60), _prose(60)
    docs = spark.createDataFrame([(1, text), (2, f"{text} end"), (2, other), (3, f"{other} end"), (None, text)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in near_dedup.keep_first(docs).collect()} == {(1, text), (2, other), (None, text)}


def test_shards(docs):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert {r.doc_id: r.text_crc32 for r in rows} == {doc: plain.crc32(text) for doc, text in _pairs()}
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


@pytest.mark.parametrize("sizes, shards, largest", [([1] * 10, 3, 4), ([9, 1, 1, 1], 3, 9), ([5, 5], 4, 5), ([3, 4, 5, 6], 2, 11)])
def test_smallest_capacity(sizes, shards, largest):
    edges = [0, *sharding.cut_evenly(sizes, shards), len(sizes)]
    assert max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) == largest and len(edges) <= shards + 1


def test_shards_stay_even_beside_a_large_group(spark):
    rows = [(i, "same text " * 30 if i % 3 == 0 else f"{i:06d}" * 50) for i in range(900)]
    sizes = {r.shard: r.bytes for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=12)
             .groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    largest, *others = sorted(sizes.values(), reverse=True)
    assert sorted(sizes) == list(range(12)) and largest == 300 * 308 and max(others) < 1.05 * min(others)


@pytest.mark.parametrize("sizes, shards, wanted", [([1] * 10, 4, [2, 2, 3, 3]), ([5] * 6, 4, [5, 5, 10, 10]), ([5, 5], 4, [5, 5]), ([7], 1, [7])])
def test_no_shard_stays_empty(sizes, shards, wanted):
    edges = [0, *sharding.cut_evenly(sizes, shards), len(sizes)]
    assert sorted(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) == wanted


def test_tokens(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    marked = docs.select("doc_id", F.concat("text", F.lit(" aaaaa ΑΣ <|endoftext|>it's\x1cno")).alias("text"))
    for r in bpe.encode(docs.select("doc_id", "text").union(marked), path).collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), own.decode(ids, skip_special_tokens=False))


def test_tokens_replace_columns_of_their_name_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(docs.withColumn("ids", F.lit("own")), path)
    assert sorted(encoded.columns) == sorted({*docs.columns, "n_tokens", "ids", "decoded"})
    again = bpe.decode(encoded.withColumnRenamed("decoded", "first"), path)
    assert again.filter("NOT first <=> decoded").count() == 0 and again.filter("n_tokens > 100").count() > 0


def test_top_matches(spark):
    rng = random.Random(1)
    vectors = {i: [rng.uniform(-2, 2) * (1 + i % 3) for _ in range(6)] for i in range(700)} | {i: [0.5] * 6 for i in range(700, 790)}
    rows = [*vectors.items(), (900, None), (950, [1.0, None] * 3), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6)]
    frame = topk.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    got = {tuple(r) for r in topk.search(frame, 5, F.col("id") % 50 == 0).collect()}
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    expected = set(plain.top_matches(whole, [i for i in whole if i % 50 == 0], 5))
    assert got == expected
    assert {tuple(r) for r in topk.search(frame, 5, F.col("id") % 50 == 0, page_rows=40).collect()} == expected


def test_top_matches_skip_pages_of_far_clusters(spark):
    rng = random.Random(2)
    vectors = {i: [1000 * (i % 8 == j) + rng.randrange(20) for j in range(8)] for i in range(1600)}
    frame = spark.createDataFrame([(i, list(map(float, v))) for i, v in vectors.items()], "id long, vector array<double>")
    tree = topk.PagedTree(frame, page_rows=50)
    asked = tree.entries.filter("id % 50 = 0").withColumn("floor", F.lit(900_000.0))
    blocks = tree.blocks(asked)
    everywhere = blocks.count() * tree.pages.count()
    assert 0 < tree.open_pages(blocks).count() < everywhere / 3
    got = {tuple(r) for r in topk.search(frame, 5, F.col("id") % 50 == 0, page_rows=50).collect()}
    assert got == set(plain.top_matches(vectors, [i for i in vectors if i % 50 == 0], 5))


def test_page_text(spark):
    menu = '<div class="x1"><a href="/a">Start page</a> <a href="/b">About this site</a></div>'
    rows = [(i, f"http://h.example.com/{i}", f"<title>t</title><body>{menu}<article><h1>No {i}</h1><p>Fish {i} &amp; <b>ch</b>ips<br>now<p>{_prose(9)}"
             f"</article><script>if (a < b) x('</p>')</script><footer>f</footer>") for i in range(12)]
    rows += [(20, None, None), (21, "x", "plain  text &lt;3"), (22, "http://h.example.com/z", f"<body>{menu}<p>Only here</p>")]
    got = {r.id: r.text for r in html_text.extract(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert got[3].startswith("No 3 Fish 3 & chips now ") and len(got[3].split()) == 16
    assert (got[20], got[21], got[22]) == ("", "plain text <3", "Only here")


def test_article_keeps_a_passage_that_sidebars_repeat(spark):
    teaser = "<p>The harbour opens again in early spring.</p>"
    rows = [(i, f"http://h.example.com/{i}", f"<body><div class='x1'>{teaser if i else ''}</div><article><p>Story {i} {_prose(9)}</p>"
             f"{'' if i else teaser}</article>") for i in range(12)]
    got = {r.id: r.text for r in html_text.extract(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert got[0].endswith("The harbour opens again in early spring.") and "harbour" not in got[1]


def test_names_of_the_layout_are_hints(spark):
    texts = {'<body class="has-sidebar"><p>All of it</p>': "All of it", '<div class="post-content no-sidebar">Whole story</div>': "Whole story",
             '<p title="Hidden gems of Rome">Rome at night</p><p hidden="">not this</p><p HIDDEN>nor this</p>': "Rome at night",
             '<div id=search><h1>Found</h1>all the pages</div><div class="site-footer x">by us</div>': "Found all the pages",
             "<div class='cookie-banner'>We care</div><p data-role='menu'>Soup and bread, twice a day</p>": "Soup and bread, twice a day"}
    rows = [(i, f"http://{i}.example.com/", page, "own") for i, page in enumerate(texts)]
    got = html_text.extract(spark.createDataFrame(rows, "id int, url string, html string, hash string")).orderBy("id").collect()
    assert [r.text for r in got] == [*texts.values()] and {r.hash for r in got} == {"own"}


def test_menus_without_telling_names_are_found_by_recurring(spark):
    rng = random.Random(9)
    menu = "<div><ul><li><a href=/>Home</a><li>Us</ul></div>"
    rows = [(i, f"http://h.example.com/{i}", f"<body>{menu}<div><div><h2>T{i}</h2><p>{_prose(9, rng)}</div><div>Ours</div></div>") for i in range(14)]
    got = html_text.extract(spark.createDataFrame(rows, "id int, url string, html string")).collect()
    assert all(r.text.startswith(f"T{r.id} ") and len(r.text.split()) == 10 for r in got)


def test_deep_pages_take_time_by_their_length():
    page = "<div>" * 20000 + "deep " * 20000
    assert html_text.main_text(page, set(), set()).startswith("deep deep") and len(html_text.subtree_hashes(page)) == 20000


def test_toxicity_ignores_who_is_mentioned(spark):
    rng = random.Random(2)
    rows = [(f"{_prose(20, rng)} {'you muslim idiot' if i % 2 else 'hello'} {_prose(20, rng)}", i % 2) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    insult, neutral, plain_text, empty = model.score(["what an idiot", "my muslim neighbour", "my neighbour", ""])
    assert insult > 0.5 > neutral and abs(neutral - plain_text) < 0.2 and 0 <= empty <= 1
