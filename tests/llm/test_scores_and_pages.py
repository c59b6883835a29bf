import random

import numpy as np
import pytest
from corpora import documents, odd_texts, prose
from pyspark.sql import functions as F

from pulsegrid.llm import pages, similar, toxicity, urls

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><a href=x>Home</a></header>
<div id=cookie-notice>We use cookies</div><div class="content"><h1>Title &amp; more</h1><div><p>Long text one is here to
be   read by people.<p>Second, with <a href=y>link</a> text.<br>Same block</div><div><p>Third part, with more words than
you would think.</p></div><div class="comments"><p>I disagree with this comment, which is very long and goes on.</p>
</div></div><aside>Side</aside><form><p>Name</p></form><footer>&copy;</footer>"""


def test_the_article_of_a_page():
    assert pages.main_text(PAGE) == (
        "Title & more\n\nLong text one is here to be read by people.\n\nSecond, with link text. Same block\n\n"
        "Third part, with more words than you would think.")


def test_no_name_hides_an_article():
    text = "Long enough prose about one thing, and more of it. " * 5
    for page in ('<div class="has-sidebar">{}</div>', '<form id="page"><div class="with-nav">{}</div></form>',
                 '<div class="sidebar">{}</div>', "<svg-icon name=a></svg-icon>{}", "<svg/>{}<svg><path/></svg>"):
        assert pages.main_text(page.format(f"<p>{text}</p>")) == text.strip()


def test_parts_beside_an_article_go_however_long_they_are():
    side = "<p>Plain words that do not belong to the story at all, and many of them.</p>" * 9
    for part in ('<div class="cookie-notice">{}</div>', '<ol id=comment-list>{}</ol>', "<aside>{}</aside>"):
        page = f"<div class=page><article><h1>Title</h1><p>A short story.</p>{part.format(side)}</article></div>"
        assert pages.main_text(page) == "Title\n\nA short story."
    for part in ('<div class="main sidebar-left">{}</div>', '<div class="site_footer">{}</div>', "<footer>{}</footer>"):
        page = f"<div class=content><h1>Title</h1><p>A short story.</p></div>{part.format(side)}"
        assert pages.main_text(page) == "Title\n\nA short story."
    page = f'<body class="single comments-open"><div class="page-with-sidebar"><h1>Title</h1>{side}</div>'
    assert pages.main_text(page).startswith("Title\n\nPlain words")


def test_a_story_in_several_articles_stays_whole():
    parts = [f"Part {i} of a long story, told in plain words. " * i for i in (4, 5, 9)]
    page = "<nav><a href=x>Home</a></nav><div>" + "".join(
        f"<article>{f'<p>{p}</p>' * 4}</article>" for p in parts) + "</div><div><a href=y>Next</a></div>"
    assert pages.main_text(page) == "\n\n".join(p.strip() for p in parts for _ in range(4))


def test_broken_pages(spark):
    texts = [None, "", "x", "<p>", "<b>hi", "<!-- x", "<" * 500, "<div>" * 3000 + "deep", "<p>&#x41;&nbsp;b&lt;i&gt;"]
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(rows).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 7, 8)] == ["", "", "x", "", "hi", "", "deep", "A b<i>"]


def test_toxic_words_are_learned_from_document_labels(spark):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + (f" {prose(i, 2)} grumbol {prose(i + 1, 3)} snarfel" if i % 5 == 0 else "") for i in range(400)]
    toxic = np.array([float(i % 5 == 0) for i in range(400)])
    tagger = toxicity.train(texts[:300], toxic[:300])
    rows = toxicity.tag_documents(documents(spark, texts[300:] + odd_texts(), extra=True), tagger).collect()
    for r in rows:
        expected = r["doc_id"] < 100 and toxic[300 + r["doc_id"]] == 1
        assert 0 <= r["score"] <= 1 and (r["score"] >= 0.5) == expected
        if expected:
            assert {texts[300 + r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]} == {"grumbol", "snarfel"}


def test_urls_follow_the_longest_rule_and_others_get_a_verdict(spark):
    addresses = [None, "", "no scheme", "https://A.Example.org/es/x?q=1", "http://example.org", "http://example.org/en/12#a",
                 "ftp://x.com/fr/", "http://com/de/", "http://xcom/de/", "https://a.net/u://b.org/"]
    addresses += [f"http://h{i}.example.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    table = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(table).collect()}
    assert len(got) == len(addresses) and all(r["verdict"] in ("allow", "block") for r in got.values())
    assert [got[i]["rule"] for i in range(10)] == [
        None, None, None, "example.org/es/", None, "example.org/en/1", "com/fr/", "com/de/", None, None]
    assert (got[3]["host"], got[3]["path"], got[3]["verdict"]) == ("a.example.org", "/es/x", "block")
    assert urls.judge_urls(table.limit(0)).count() == 0


def test_every_host_suffix_has_statistics(spark):
    hosts = [f"h.s{i % 1500}" for i in range(3001)] + [""]
    table = spark.createDataFrame([(None, h, "/", "block" if i % 2 else None) for i, h in enumerate(hosts)],
                                  "url string, host string, path string, rule_verdict string")
    got = urls.with_suffix_statistics(urls.lexical_features(table)).collect()
    assert len(got) == len(hosts)
    for r in got:
        same = [i for i, h in enumerate(hosts) if h.removeprefix("h.") == r["suffix"]]
        blocked = sum(i % 2 for i in same)
        assert abs(r["suffix_share"] - len(same) / len(hosts)) < 1e-12
        assert abs(r["suffix_blocked"] - (blocked + 1) / (blocked + 2)) < 1e-12


def test_fingerprints_within_the_radius_share_a_key():
    rng = random.Random(1)
    for rows, tables in ((10, 8), (10**8, 36), (10**12, 120)):
        masks = similar.block_masks(7, rows)
        assert len(masks) == tables
        for _ in range(300):
            apart = sum(1 << bit for bit in rng.sample(range(128), 7))
            assert any(apart & mask == 0 for mask in masks)


@pytest.mark.parametrize("rows", [None, 10**9])
def test_fingerprints_and_search_match_brute_force(spark, monkeypatch, rows):
    if rows:  # keys as long as for so many documents
        masks = similar.block_masks(7, rows)
        monkeypatch.setattr(similar, "block_masks", lambda *_: masks)
    texts = [prose(i % 10, 300) + f" {i % 30}" for i in range(60)] + odd_texts()
    marks = similar.with_fingerprints(documents(spark, texts, extra=True), ["doc_id"]).cache()
    rows = {r["doc_id"]: tuple(r["fingerprint"]) for r in marks.collect()}
    assert len(rows) == len(texts) and rows[0] == rows[30] and rows[61] == rows[62] == (0, 0)
    near = {tuple(r["fingerprint"]): r["n_near"] for r in similar.within_radius(marks.where(F.col("doc_id") < 20), marks).collect()}
    for i in range(20):
        apart = [sum(((a ^ b) % 2**64).bit_count() for a, b in zip(rows[i], other, strict=True)) for other in rows.values()]
        assert near[rows[i]] == sum(d <= 7 for d in apart)
