"""Page text, URL verdicts, languages, near duplicates, vector search and the pipeline."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from lakeloom.llm import html_text, language_id, near_duplicates, url_filter, vector_search

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="ad">Buy this very long and attractive thing today, it is on sale until tomorrow evening.</div>%s
<div id="comments"><p>First comment, which is also rather long and goes on for a while.</p></div><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><h1>A &amp; B</h1><p>Long  first\nparagraph with many words in it, <b>bold<br>too.</p><p>Short.</p></article>",
    "<div class=content><h1>A &amp; B</h1><p>Long  first\nparagraph with many words in it, <b>bold</b><br>too.</p><p>Short.</div>",
])
def test_main_text(body):
    assert html_text.main_text(PAGE % body) == "A & B\nLong first paragraph with many words in it, bold too.\nShort."


LEAD, REST = "The lead has a few words, and then some more. " * 3, "The rest is much longer than what stands above it. " * 9


@pytest.mark.parametrize("body", [
    f"<div id=story><h1>Title</h1><div class=lead>{LEAD}</div><div class=rest>{REST}</div></div>",
    f"<div><h1>Title</h1><p>{LEAD}</p><blockquote>{REST}</blockquote></div>",
    f"<article><h1>Title</h1><p>{LEAD}</article><article><p>{REST}</article>",
])
def test_all_parts_of_an_article_stay(body):
    assert html_text.main_text(PAGE % body).split("\n") == ["Title", LEAD.strip(), REST.strip()]


@pytest.mark.parametrize("body", [
    f"<div class='content has-sidebar'><p>{LEAD}</p><p>{REST}</p></div>",
    f"<form><nav>Home</nav><div><p>{LEAD}</p><p>{REST}</p></div></form>",
    f"<div class=widget><p>{LEAD}</p><p>{REST}</p></div>",
    f"<article><p>{LEAD}</p><aside><article>A card</article><article>Another</article></aside><p>{REST}</p></article>",
    f"<article><p>{LEAD}</p><p>{REST}</p></article><div class=comments><p>{REST * 5}</p></div>",
])
def test_surroundings_are_told_from_the_article(body):
    assert html_text.main_text(PAGE % body).split("\n") == [LEAD.strip(), REST.strip()]


def test_a_long_footer_is_no_article():
    assert html_text.main_text(f"<article><h1>Short</h1><p>Short</article><footer>{REST}</footer>") == "Short\nShort"


@pytest.mark.parametrize("page", [None, "", "<", "<!--", "<script>x", "<nav>a</nav>", "</p></div>"])
def test_pages_without_text(page):
    assert html_text.main_text(page) in ("", "<")


TOPICS = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(8))


@pytest.mark.parametrize("page", [
    f"<body><div><div>{TOPICS}</div><div><div>A title</div><div>{LEAD}</div><div>{REST}</div><div>Short.</div></div><div>{TOPICS}</div></div></body>",
    f"<body><div>{TOPICS}</div><div>A title</div><div>{LEAD}</div><div>{REST}</div><div>Short.</div><div>{TOPICS}</div></body>",
    f"<body><h1>A title</h1><p>{LEAD}</p><ul>{TOPICS}</ul><p>{REST}</p><p>Short.</p></body>",
])
def test_ratios_find_the_article_where_no_tag_or_name_tells(page, monkeypatch):
    article = ["A title", LEAD.strip(), REST.strip(), "Short."]
    assert html_text.main_text(page).split("\n") == article
    monkeypatch.setattr(html_text, "content_lines", lambda lines, tags_of: [True] * len(lines))
    assert html_text.main_text(page).split("\n") != article


@pytest.mark.parametrize("inside, text", [
    ("one <script>1</script> two", "one two"), ("one <svg><text>x</text></svg><button>Buy</button>two", "one two"),
    ("<ruby>k<rt>n</rt></ruby> <acronym>HTML</acronym> <my-word>x</my-word>", "kn HTML x"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", "x=2 holds"), ("one<hr/>two<br/>three", "one\ntwo three"),
])
def test_only_blocks_end_a_line(inside, text):
    assert html_text.main_text(f"<article><p>{inside}</p></article>") == text


def test_pages_of_odd_tables(spark):
    page = PAGE % f"<article><p>{LEAD}</article>"
    rows = spark.createDataFrame([(page, "mine", "x"), (page, "mine", "x"), (None, "mine", "x"), ("", None, None)], "html string, text string, n_chars string")
    text = LEAD.strip()
    assert sorted((r.text, r.n_chars) for r in html_text.extract_text(rows).collect()) == [("", 0), ("", 0), (text, len(text)), (text, len(text))]
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_urls(spark):
    known = {
        "http://A.com/x": ("a.com", "/x", "com/", "allow"),
        "http://www.example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://myexample.com": ("myexample.com", "", None, "allow"),
        "x.net/es/1": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org?b/c": ("a.org", "", None, "allow"),
    }
    rows = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(spark.createDataFrame([(u,) for u in known], "url string")).collect()}
    assert rows == known


def test_templates_learn_from_labels(spark):
    urls = [("h", f"/{part}/{i}", part == "good" if i % 2 else None) for part in ("good", "bad", "new") for i in range(40) if part != "new" or not i % 2]
    rows = url_filter._templates(spark.createDataFrame(urls, "host string, path string, good boolean"))
    purity = {r.template: r.purity for r in url_filter.judge_templates(rows).collect()}
    assert purity["/good/*"] > 0.9 and purity["/bad/*"] < 0.3 and purity["/new/*"] == pytest.approx(url_filter.PRIOR_PURITY)


def test_rules_do_not_decide_for_other_segments_of_small_hosts(spark):
    urls = [f"http://a.net/{part}/{i}" for part, n in (("es", 2), ("fr", 2), ("de", 3), ("en", 2)) for i in range(n)]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {(r.path[1:3], r.verdict) for r in rows} == {("es", "block"), ("fr", "block"), ("de", "allow"), ("en", "allow")}
    deep = (url_filter.Rule("b.org", "/x/old", "block"),)
    urls = [f"http://b.org/x/{part}/{i}" for part in ("old", "older", "new") for i in range(4)]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), deep).collect()
    assert all((r.verdict == "allow") == r.path.startswith("/x/new") for r in rows)


def test_templates_decide_for_urls_without_a_rule(spark):
    """A third of the pages of a shop's calendar are known to be worthless; the rest of it goes with them."""
    urls = [(f"http://shop.org/{part}/{i}", i % 3 != 0, part == "news") for part in ("calendar", "news") for i in range(60)]
    rows = [(url, None if unknown else good, "mine") for url, unknown, good in urls] + [("http://b.org/calendar/1", None, "mine"), (None, None, "mine")]
    known = spark.createDataFrame(rows, "url string, useful boolean, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.filter_urls(known, labels=F.col("useful")).collect()}
    assert got == {url: (None, "allow" if good else "block") for url, _, good in urls} | {"http://b.org/calendar/1": (None, "allow"), None: (None, "allow")}
    assert url_filter.filter_urls(known.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = language_id.identify_documents(docs).where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) > 0.95 * len(judged) and all(0 <= r.score <= 1 for r in judged)
    samples = (("a", "aaab" * 50), ("b", "bbba" * 50))
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("bbb bbb",), ("б" * 9,)], "text string")
    assert [r.lang_pred for r in language_id.identify(odd, samples).collect()] == ["und", "und", "und", "b", "a"]
    assert {r.lang_pred for r in language_id.identify(odd, ()).collect()} == {"und"}


def test_languages_with_thousands_of_letters(spark):
    # Made-up text: each language has 1,000 letters of its own, beyond those of the first.
    letters = {"a": range(0x1200, 0x1240), "b": range(0x4E00, 0x51E8), "c": range(0x6000, 0x63E8), "d": range(0xAC00, 0xAFE8)}
    text = lambda lang, seed: "".join(random.Random(seed).choices([chr(c) for c in letters[lang]], k=4000))
    samples = tuple((lang, text(lang, 1)) for lang in letters)
    found = language_id.classify([text(lang, 2) for lang in letters], samples)
    assert [lang for lang, _ in found] == list(letters) and all(score > 0 for _, score in found)


def test_automaton_counts_longest_phrases():
    text = "abracadabra"
    automaton, narrow = (language_id.SuffixAutomaton([ord(c) - 96 for c in text], width) for width in (27, 3))
    for word in ("abra", "cabra", "dad", "zabz", "racab"):
        phrases, at = 0, 0
        while at < len(word):
            end = at + 1
            while end < len(word) and word[at : end + 1] in text:
                end += 1
            phrases, at = phrases + 1, end
        assert automaton.phrases([np.array([ord(c) - 96]) for c in word])[0] == phrases, word
        assert narrow.phrases([np.array([ord(c) - 96]) for c in word])[0] == phrases, word


def components(texts, size, percent=80):
    """Smallest linked document of each, comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + min(size, len(words))]) for i in range(len(words) - min(size, len(words)) + 1)} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "one two", "x" * 400, "X" * 400]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(12):  # a chain of copies that drift apart
            text = [rng.choice(words) if rng.random() < 0.02 else w for w in text]
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    want = components(texts, size)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert all(got[i].kept == (want[i] == i) for i in got)


def test_thousands_of_documents_share_a_passage(spark):
    """Strangers around a passage stay apart, and the few real copies among them are found."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30_000)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = [[*passage, *(rng.choice(words) for _ in range(14))] for _ in range(3000)]
    for i in range(0, 600, 3):  # every third of the first has a copy with another word at the end
        texts.append([*texts[i][:-1], "new"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == {i: i if i < 3000 else 3 * (i - 3000) for i in range(len(texts))}


def test_similar_sets_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(6)
    frequency = rng.integers(0, 50, 64)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, rng.integers(1, 60), dtype=np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.1], rng.integers(0, 2**63, rng.integers(0, 5), dtype=np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            assert len(np.intersect1d(near_duplicates.rarest(a, frequency, 80), near_duplicates.rarest(b, frequency, 80)))


def test_vector_search_recall_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=24).tolist() for _ in range(1500)]
    vectors[1:40] = [vectors[0]] * 39
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0]]
    rows = list(enumerate(vectors)) + [(5000 + 100 * i, v) for i, v in enumerate(odd)] + [(None, vectors[0])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    x, found = np.array(vectors), 0
    for q in range(0, 1500, 100):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        apart = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(1500), apart)) if i != q][:10]
        found += len(set(true) & {r.vec_id for r in mine})
        assert [r["rank"] for r in mine] == list(range(1, 11)) and [r.score for r in mine] == pytest.approx([apart[r.vec_id] for r in mine])
    assert found >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 1500, 100))
    assert sorted(r.vec_id for r in got if r.query_id == 0) == list(range(1, 11))
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_every_query_finds_enough_rows(spark):
    # Tight clusters, by which the probes are fitted, and a few vectors far from all of them.
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + 0.001 * rng.normal(size=32)).tolist()) for i in range(1000)]
    rows += [(5000 + i, rng.normal(size=32).tolist()) for i in range(5)]
    for table, wanted in ((rows, 10), (rows[-5:], 4)):
        found = vector_search.nearest(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.col("vec_id") >= 5000)
        assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == {5000 + i: wanted for i in range(5)}


def test_pipeline_keeps_unlabelled_documents(spark, data_root):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 %", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, data_root).collect()] == [(1, "some words", None)]


def test_pipeline_keeps_one_of_each_group(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, data_root)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count(), name
        docs = kept
    assert docs.groupBy("doc_id", "text").count().where("count > 1").count() == 0


def test_text_filter_loses_no_wanted_key(spark):
    keys = [(k,) for k in (0, 7, 8, -1, -(2**63), 2**63 - 1, 2**25, 2**25 - 1, 32767, 32768, -32768)]
    docs = spark.createDataFrame(keys + [(k + 1000,) for (k,) in keys[:4]], "text_key long")
    wanted = spark.createDataFrame(keys, "key long")
    assert sorted(r.text_key for r in near_duplicates._may_be_wanted(docs, wanted).collect()) == sorted(k for (k,) in keys)
    assert near_duplicates._may_be_wanted(docs, wanted.limit(0)).count() == 0
