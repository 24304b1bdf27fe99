"""Text-corpus operators against brute force on small tables.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import decontaminate, quality, simhash, suffixes, tokens, webpages

DOCS = "doc_id long, text string, lang string, source string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, repeated rows and texts without words."""
    rng = random.Random(5)
    base = [_sentence(rng, rng.randrange(5, 160)) for _ in range(40)]
    passage = _sentence(rng, 30)
    rows = [(i, text, "en", "a") for i, text in enumerate(base)]
    rows += [(100 + i, base[i], "en", None) for i in range(6)]
    rows += [(200 + i, base[i] + " tail", None, "b") for i in range(6)]
    rows += [(300 + i, f"{_sentence(rng, 20)} {passage} {_sentence(rng, 20)}", "de", "b") for i in range(5)]
    rows += [(400, None, None, None), (401, "", "en", "a"), (402, " \n\t ", "en", "a"), (403, "é" * 80 + " naïve", "fr", "a"), (7, base[7], "en", "a")]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a<|endoftext|>b  c", "x \x1c!\x1c y", "one\n\n two three ", "'s don't", "  ", "word " * 400_000]
    frame = docs.select("text").union(spark.createDataFrame([(x,) for x in odd], "text string"))
    library = Tokenizer.from_file(path)
    for row in frame.select("text", tokens.token_count(F.col("text"), path).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False)), (row.text or "")[:50]


def test_long_texts_are_cut_where_counts_add_up():
    text = "one two  three\n four" * 50
    parts = list(tokens.cut_long(text, 100))
    assert "".join(parts) == text and len(parts) > 5
    assert all(part[0].isspace() for part in parts[1:])


def test_close_pairs_match_popcounts():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 200, np.uint64)
    near = np.concatenate([base, base ^ np.uint64(0b1011), base ^ np.uint64(1 << 40)])
    for radius in (0, 1, 2, 3, 5):
        expected = np.bitwise_count(near[:, None] ^ near[None, :]) <= radius
        assert (simhash.close_pairs(near, near, radius) == expected).all()


def test_simhash_groups_match_all_pairs(docs):
    found = simhash.simhash_groups(docs).toPandas().sort_values("id")
    prints, ids = found.print.to_numpy().view(np.uint64), found.id.to_numpy()
    forest = simhash.Forest(len(ids))
    for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)):
        forest.join(int(i), int(j))
    assert len(ids) == docs.count()
    assert [ids[forest.root(i)] for i in range(len(ids))] == found.component.tolist()
    assert simhash.fingerprint("") == 0 and simhash.fingerprint("One two") == simhash.fingerprint(" one\ttwo ")


def test_crowded_bands_are_dealt_into_chunks(spark):
    prints = [(1 << 50) + k for k in range(60)]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.fingerprint_links(frame, 1, rows_per_task=10, rows_per_chunk=7).collect()
    forest, place = simhash.Forest(60), {p: i for i, p in enumerate(prints)}
    for row in links:
        forest.join(place[row.src], place[row.dst])
    assert {forest.root(i) for i in range(60)} == {0}  # counting up flips one bit at a time along some chain


def _brute_force_removal(rows):
    first = {}
    order = lambda i: (i is not None, i or 0)
    for i, text in sorted(rows, key=lambda r: order(r[0])):
        data = (text or "").encode()
        for k in range(len(data) - suffixes.LENGTH + 1):
            first.setdefault(data[k : k + suffixes.LENGTH], i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - suffixes.LENGTH + 1):
            if order(first[data[k : k + suffixes.LENGTH]]) < order(i):
                gone[k : k + suffixes.LENGTH] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 11, 1 << 24])
def test_repeated_passages_match_brute_force(docs, block_bytes):
    found = suffixes.remove_repeats(docs, others=("lang",), block_bytes=block_bytes).collect()
    expected = _brute_force_removal([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(((r.id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found), key=str) == expected
    assert {(r.id, r.lang) for r in found} == {(r.doc_id, r.lang) for r in docs.collect()}


def test_difference_cover_reaches_every_shift():
    cover = suffixes.COVER
    assert {(a - b) % suffixes.PERIOD for a in cover for b in cover} == set(range(suffixes.PERIOD))


def test_benchmark_passages_are_found_and_cut(spark, docs):
    leak = "The quick-brown fox jumps over 12 lazy dogs near Été, twice!"
    items = spark.createDataFrame([(1, leak), (2, "short item"), (3, None), (4, "..."), (5, "never seen words here at all in any of the texts above")], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"Before. {leak.upper().replace('É', 'É')} After"), (2, "A SHORT, item indeed"), (3, "short of an item"), (4, None)], "doc_id long, text string")
    for limit in (1 << 20, 10):  # all items at once, and one after the other
        hits = decontaminate.benchmark_hits(F.col("text"), items, max_broadcast=limit)
        rows = {r.doc_id: r for r in texts.select("doc_id", hits.alias("h")).withColumn("doc_id", F.col("doc_id")).collect()}
        assert rows[2].h["items"] == ["2"] and sorted(rows[2].h["words"]) == [1, 2]
        assert rows[3].h["items"] == [] and rows[4].h["n_words"] == 0
    cut = texts.withColumn("h", decontaminate.benchmark_hits(F.col("text"), items)).withColumn("text", decontaminate.without_spans(F.col("text"), F.col("h")))
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert kept[2] == "A  indeed" and kept[3] == "short of an item" and kept[4] is None


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(2)
    good = [_sentence(rng, 60) + "." for _ in range(60)]
    poor = ["!!! ".join(_sentence(rng, 3).upper() for _ in range(20)) for _ in range(60)]
    rows = [(i, text, int(i < 60)) for i, text in enumerate(good + poor)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(frame, frame.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = frame.withColumn("score", quality.quality_score(F.col("text"), model)).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.95
    edge = spark.createDataFrame([(None,), ("",)], "text string").select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert edge[0].s == edge[1].s and 0 <= edge[0].s <= 1


def test_quality_without_labels_still_scores(spark, docs):
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == docs.count()


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>A &amp; B</h1></header><p>First   <b>bold<br>line</p><p>Second&nbsp;one<script>x("</p>")</script></p>
      <div class="comments"><p>A reader wrote this</p></div><form>Name</form></article><aside>Other news</aside><footer>(c)</footer></body>"""
    bare = "<div class='wrap'><div class='post-12'><p>Only words here, and some more of them.</p></div><div class='sidebar'>Links</div></div>"
    rows = [(1, "http://a.example/1", page), (2, "http://b.example/2", bare), (3, None, None), (4, "x", ""), (5, "http://a.example/5", "no markup at all")]
    found = {r.id: r.text for r in webpages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\n\nFirst bold line\n\nSecond one"
    assert found[2] == "Only words here, and some more of them."
    assert found[3] == found[4] == ""
    assert re.fullmatch("no markup at all|", found[5])


def test_inline_links_do_not_outweigh_plain_paragraphs():
    paragraph = "Plain words of a long article, one after another. " * 6
    article = "".join(f"<p>{paragraph}<a href='/{i}'>a linked term</a> ends it." for i in range(20))
    page = webpages.read_page(f"<body><div class='story'>{article}</div><div class='box'>A short text without links.</div></body>")
    assert webpages.text_at(page, webpages.best_container(page)).count("ends it.") == 20


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'>{}</div>",
    "<form id='all'><div class='top'>Menu</div>{}</form>",
    "<div class='sidebar wide'>{}</div>",
    "<div class='share'><article>{}</article></div><div>" + "Other words of the page. " * 40 + "</div>",
])
def test_loose_marks_do_not_hide_the_main_text(page):
    article = "<div class='post-header'><h1>A heading</h1></div><p>" + "Words of the article. " * 20 + "</p>"
    read = webpages.read_page(f"<body>{page.format(article)}</body>")
    shown = [text for i, text, _ in read.blocks if not read.boxes[i].aside]
    assert "A heading" in shown and any(text.startswith("Words of") for text in shown)


def test_articles_among_comments_stay_aside():
    # The comments are made up for this test.
    comments = "<article><p class='x'>" + "I quite agree with this. " * 40 + "</p></article>"
    assert webpages.text_at(webpages.read_page(f"<body><main><p>The article itself.</p></main><div id='comments'>{comments}</div></body>"), None) == "The article itself."


def test_sections_of_an_article_keep_their_text_whatever_their_names():
    # The page, its comment and its links are made up for this test.
    sections = "".join(f"<section id='{x}'><h2 id='{x}-heading' class='{x}'>About {x}</h2><p class='text'>Words on {x} matter. </p></section>" for x in ("discussion", "related-work", "navigation", "replies", "sponsors"))
    asides = ("<div id='comments'><div class='comment'><p>Nice one.</p></div></div><section class='related'><ul><li><a href='/1'>Another story</a></li></ul></section>"
              "<div class='advert'>Buy this.</div><section id='reply'><form>Write here</form></section>")
    read = webpages.read_page(f"<body><article><h1>Title</h1>{sections}<div class='discussion'>A plain discussion.</div>{asides}</article></body>")
    text = webpages.text_at(read, webpages.best_container(read))
    assert text.count("About ") == text.count("Words on ") == 5 and "A plain discussion." in text
    assert not any(x in text for x in ("Nice one", "Another story", "Buy this", "Write here"))


def test_pages_of_a_host_agree_on_the_container(spark):
    # Made-up hosts: one page has a further box, so all of it looks like its text; the host's other pages outvote it.
    page = lambda words, own: f"<body><div class='story s{words}'><p>{'Text of the story. ' * words}</p></div><div class='extra'><p>{'Own words here. ' * own}</p></div></body>"
    rows = [(i, "https://a.example/x", page(40, 0)) for i in range(4)] + [(9, "http://www.A.example/y", page(20, 60)), (10, "https://b.example/", page(20, 60))]
    found = {r.id: r.text for r in webpages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].startswith("Text of") and "Own" not in found[i] for i in (0, 1, 2, 3, 9))
    assert "Text of" in found[10] and "Own words" in found[10]
