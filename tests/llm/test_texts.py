"""Quality rules, personal data, page texts and the chained stages."""

from __future__ import annotations

import re
import time
import unicodedata
from collections import Counter

import pytest

import corpus_pipeline
from eventlens.llm import main_text, personal_data, quality
from tests.llm.helpers import ODD_TEXTS, corpus, repeated, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def is_good(text: str | None) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, _, failed = figures(text)
    text = text or ""
    words, n_lines = WORD.findall(text), sum(bool(WORD.search(line)) for line in text.split("\n"))
    capitals = sum(unicodedata.category(c) == "Lu" for c in text)
    stutters = sum(a == b for a, b in zip(words, words[1:]))
    symbols, loud = 10 * n_symbols > n_words, 100 * capitals > 60 * word_chars
    return not (failed or symbols or loud or 100 * n_dup_lines > 40 * n_lines or 100 * stutters > 30 * n_words)


def test_quality_figures_and_verdicts(spark):
    good = [sentence(i, 80) for i in range(5)]
    shouting = ["LOUD " + sentence(9, 40).upper(), " ### ".join(good[0].split()), "the the " + " ".join(w + " " + w for w in good[1].split())]
    looping = [good[2] + "\n" + good[2], "\n".join([good[3][:60]] * 3 + [good[3]])]
    texts = [*ODD_TEXTS, *good, *shouting, *looping]
    rows = quality.judge(repeated(corpus(spark, texts))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert tuple(row)[1:7] == figures(texts[row.doc_id])
    kept = {row.doc_id for row in rows if row.kept}
    assert kept == {texts.index(t) for t in good} == {i for i, t in enumerate(texts) if is_good(t)}
    assert {r.doc_id for r in quality.keep_good(corpus(spark, texts)).collect()} == kept


def test_quality_of_a_text_of_40_million_characters(spark):
    long = " ".join("xY" * 2_000_000 + str(i) for i in range(10))
    df = corpus(spark, [long, None])
    assert [r.kept for r in quality.judge(df).orderBy("doc_id").collect()] == [True, False]
    assert [r.doc_id for r in quality.keep_good(df).select("doc_id").collect()] == [0]
    assert quality.judge(df.limit(0)).count() == quality.keep_good(df.limit(0)).count() == 0


def test_rule_order_does_not_change_the_verdict(spark):
    df = corpus(spark, [*ODD_TEXTS, *(sentence(i, 30) for i in range(5)), "A B C " * 9])
    rules = quality.BASE_RULES + quality.STYLE_RULES
    verdicts = [df.select("doc_id", quality.passes(df, r)).orderBy("doc_id").collect() for r in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]


# The addresses and numbers below are made up for these tests.
PRIVATE = [
    ("mail a.b+c@site.example.org now", [("email", 5, 27)]),
    ("a@b a@b.c.d@e.f @x.y", [("email", 4, 11)]),
    ("from 10.0.255.1 and 1.2.3.256 and 1.2.3.4.5", [("ip", 5, 15), ("ip", 34, 41)]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", 5, 24)]),
    ("é +1 (555) 010-9999 or +1 23", [("phone", 2, 19)]),
]


def named(spans) -> list[tuple[str, int, int]]:
    return [(personal_data.KINDS[k], a, b) for k, a, b in spans]


def test_personal_data_by_form(spark):
    texts = [*ODD_TEXTS, *(t for t, _ in PRIVATE), "x@" * 5000 + "1" * 9000]
    expected = [[] for _ in ODD_TEXTS] + [spans for _, spans in PRIVATE] + [[]]
    for row in personal_data.find_personal_data(repeated(corpus(spark, texts))).collect():
        assert named(row.regular) == expected[row.doc_id]
        assert not row.added


def test_context_reveals_what_has_no_regular_form(spark):
    seeds = [f"please call me on +1 (555) 010-{i:04d} today" for i in range(20)]
    loose = ["please call me on 555-010-7777 today", "the part is 555-010-8888 here"]
    mails = [f"write to u{i}@mail.example.org soon" for i in range(20)] + ["write to jane at mail dot example soon"]
    texts = [*seeds, *loose, *mails]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(corpus(spark, texts)).collect()}
    assert named(rows[20].added) == [("phone", 18, 30)]
    assert not rows[21].added
    assert named(rows[len(texts) - 1].added) == [("email", 9, 33)]
    masked = {r.doc_id: r.text for r in personal_data.mask(corpus(spark, [*texts, None])).collect()}
    assert masked[0] == "please call me on <phone> today" and masked[20] == masked[0]
    assert masked[21] == texts[21] and masked[len(texts)] is None


def test_unseen_values_do_not_hide_a_context(spark):
    # All numbers are made up for this test.
    regular = [f"call me on +1 (555) 010-{i:04d}" for i in range(60)]
    local = [f"call me on 555-010-{i:04d}" for i in range(1000, 1040)]
    dates = [f"it was seen on {year}-01-15, on {year} and on {year}-{year + 4}" for year in range(1900, 1990)]
    chain = [f"{'abcdef'[i]}: 555-020-{10 * i + j:04d}" for i in range(6) for j in range(15)]
    seeds = [f"a: +1 (555) 030-{i:04d}" for i in range(5)]
    rows = {r.doc_id: r.added for r in personal_data.find_personal_data(corpus(spark, [*regular, *local, *dates, *chain, *seeds])).collect()}
    expected = [[]] * 60 + [[("phone", 11, 23)]] * 40 + [[]] * 90
    assert [named(rows[i]) for i in range(190)] == expected
    assert all(len(rows[i]) == 1 for i in range(190, 280))


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_page_texts(spark):
    menu = "<div><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></div>"
    pages = [
        ("http://a.example/1", page(f"{menu}<p>First   text &amp; more<br>here<p>Second&nbsp;part"), "First text & more here\nSecond part"),
        ("http://a.example/2", page(f"{menu}<p>Other text"), "Other text"),
        ("http://a.example/3", page(f"{menu}<h1>Third</h1>page"), "Third\npage"),
        ("http://b.example/", page("<nav>N</nav><div class='ad'>Buy</div><article><h1>T<i>i</i>tle</h1><p>Body<form>f</form></article><footer>F"), "Title\nBody"),
        ("http://b.example/c", page("<article><p>Text</p><div id='comments'><p>Me too</p></div></article>"), "Text"),
        (None, None, ""),
        ("x", "", ""),
        ("x", "plain < words", "plain < words"),
    ]
    copies = [("http://c.example/", page("<div><p>Copied page</p></div>"), "Copied page")] * 5
    rows = [(i, url, html, "x") for i, (url, html, _) in enumerate([*pages, *copies])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    for row in main_text.extract_main_text(df).collect():
        assert row.text == [*pages, *copies][row.page_id][2]
        assert row.url == rows[row.page_id][1]
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def page_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    return [r.text for r in main_text.extract_main_text(df).orderBy("page_id").collect()]


def test_template_counts_decide_with_articles_too(spark):
    texts = [" ".join(sentence(i, 30).split()) for i in range(10)]
    teaser = "<article><h2>Read next</h2><p>A teaser</p></article>"
    beside = [("http://a.example/", page(f"<div><p>{t}</p></div>{teaser}")) for t in texts[:4]]
    inside = [("http://b.example/", page(f"<article><p>{t}</p><p>All rights reserved</p></article>")) for t in texts[4:8]]
    near = [("http://c.example/", page(f"<article><p>{texts[8]}</p><p>{texts[9]}</p><p>Copy {i}</p></article>")) for i in range(3)]
    found = page_texts(spark, beside + inside + near)
    assert found == texts[:8] + [f"{texts[8]}\n{texts[9]}\nCopy {i}" for i in range(3)]


def test_what_few_pages_of_a_host_share_is_text(spark):
    texts = [" ".join(sentence(i, 30).split()) for i in range(12)]
    menu = "<div><a href='/'>Home</a></div>"
    pages = [("http://a.example/", page(f"{menu}<h2>Summary</h2><p>{t}</p>" if i < 3 else f"{menu}<p>{t}</p>")) for i, t in enumerate(texts)]
    assert page_texts(spark, pages) == [f"Summary\n{t}" for t in texts[:3]] + texts[3:]


def test_markup_does_not_delete_a_page(spark):
    text, other = (" ".join(sentence(i, 30).split()) for i in (1, 2))
    htmls = [
        f"<html><body class='has-sidebar'><p>{text}</p><div class='sidebar'>Side</div></body></html>",
        f"<body class='sidebar-left'><article><p>{text}</p></article><div id='comments'><article class='comment-body'>{other}</article></div>",
        f"<div>Top</div><div class='content with-sidebar'><p>{text}</p></div>",
        f"<main><h1>Title</h1><div class='widget'><p>{text}</p></div></main>",
        f"<form><p>{text}</p><button>Send</button></form>",
        f"<html><head><title>T</title><body><p>{text}</p></body></html>",
        f"<html><head><title>T</title><noscript><img src='x'></noscript><p>{text}</p></html>",
        f"<head><title>T</title>{text}",
    ]
    before = {2: "Top\n", 3: "Title\n"}
    found = page_texts(spark, [(f"http://{i}.example/", html) for i, html in enumerate(htmls)])
    assert found == [before.get(i, "") + text for i in range(len(htmls))]


def test_stages_take_odd_documents(spark, data_dir):
    good = sentence(1, 120)
    texts = [*ODD_TEXTS, good, good, good + " end", sentence(2, 90) + " me@mail.example.org"]
    docs = corpus(spark, texts).selectExpr("doc_id", "text", "'en' as lang", "id as source", "char_length(text) as n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {10, 13}
    assert left[10] == good and left[13].endswith(" <email>")
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).count() == 2
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), data_dir).count() == 0


@pytest.mark.parametrize("body", ["<div class='ad'>" * 100_000, "<li><ul>" + "<div>" * 50_000 + "<li>x</li></b>" * 50_000, "<article><b>" * 50_000])
def test_deep_pages_take_no_longer_than_flat_ones(body):
    start = time.process_time()
    main_text.Page(body + "text").text(set())
    assert time.process_time() - start < 20
