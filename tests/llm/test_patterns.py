"""Personal data and main text on small examples made up for the tests."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm.main_text import extract, page_texts
from cohortflow.llm.personal_data import find_spans, luhn, mod97, personal_data_report


def found(text):
    return [(s["kind"], text[s["start"]:s["end"]]) for s in find_spans(text)]


def test_plain_forms():
    text = "x a.b@c-d.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 +49 (30) 1234-567 é 4111 1111 1111 1112"
    assert found(text) == [("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                           ("phone", "+49 (30) 1234-567")]


def test_forms_that_need_support():
    assert found("IBAN DE89 3704 0044 0532 0130 00 ok") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("IBAN DE88 3704 0044 0532 0130 00 ok") == []
    assert found("tel. 030 1234567") == [("phone", "030 1234567")] and found("page 030 1234567") == []
    assert found("her SSN is 078-05-1120") == [("ssn", "078-05-1120")] and found("no 078-05-1120") == []
    assert found("visa card 12 4111 1111 1111 1111") == [("card", "4111 1111 1111 1111")]
    assert luhn("79927398713") and not luhn("79927398710") and mod97("GB82WEST12345698765432")


def test_numbers_next_to_other_groups():
    # Card and account numbers are made up for the test or published as examples.
    assert found("x 7536784127813050 4845168114407329 y") == [("card", "7536784127813050"), ("card", "4845168114407329")]
    assert found("no 12 3782 822463 10005 7") == [("card", "3782 822463 10005")]
    assert found("visa 7 41111 11111 111111 9") == [("card", "41111 11111 111111")]
    for iban in ("ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"):
        for after in ("", " BIC", " EUR 50", " BANK GIRO", " 2024"):
            assert found(f"to {iban}{after}") == [("iban", iban)]
    assert found("BE68 5390 0754 7034 DE89 3704 0044 0532 0130 00") == [
        ("iban", "BE68 5390 0754 7034"), ("iban", "DE89 3704 0044 0532 0130 00")]


@settings(max_examples=400, deadline=None)
@given(st.text("a1.@-_é +", max_size=30))
def test_emails_are_the_leftmost_matches(text):
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert [(s["start"], s["end"]) for s in find_spans(text) if s["kind"] == "email"] == [
        m.span() for m in re.finditer(pattern, text)]


def test_long_runs_take_little_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" + "(" * 200_000):
        assert all(s["kind"] == "ip" for s in find_spans(text))


def test_personal_data_report(spark):
    rows = spark.createDataFrame([(1, "a@b.cc 1.2.3.4", "x"), (2, None, "x"), (None, "", None)],
                                 "doc_id bigint, text string, spans string")
    got = {r["doc_id"]: r for r in personal_data_report(rows).collect()}
    assert (got[1]["spans"], got[1]["n_email"], got[1]["n_ip"]) == ("email:0:6,ip:7:14", 1, 1)
    assert got[2]["spans"] == "" and got[None]["n_phone"] == 0


LONG = "This is the story of a town that was in the hills, and of the people who lived there for years."
PAGE = f"""<!doctype html><html><head><title>T</title><script>if (a < b) "</p>";</script></head>
<body class="with-sidebar"><nav><a href="/">Home</a></nav><div class="cookie-notice">{LONG}</div>
<header>Site {LONG}</header><div id="content"><h1>A&nbsp;title</h1><p>{LONG}<br>More &lt;b&gt; &amp; so
 on<p>Short.<ul><li>An <i>it</i>em</ul><p><a href="x">{LONG}</a></p>
<form><label>Mail</label><input name=q></form><section id="comments"><p>{LONG}</p></section></div>
<aside><p>{LONG}</p></aside><footer>&copy; 2024 {LONG}</footer></body></html>"""


def test_main_text_without_its_surroundings():
    assert extract(PAGE).split("\n") == ["A title", f"{LONG} More <b> & so on", "Short.", "An item"]


def test_wrappers_of_the_main_text_are_not_beside_it():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    rest = f'<div id="comments"><p>{LONG}</p></div><aside><p>{LONG}</p></aside><div class="cookie-notice">{LONG}</div>'
    expected = f"Title\n{LONG}\n{LONG}"
    for start, end in (('<div class="content-sidebar-wrap">', "</div>"), ('<div class="layout has-sidebar">', "</div>"),
                       ('<form id="page" method="post">', "</form>")):
        for inner in (text, f"<main>{text}</main>", f"<article>{text}</article>"):
            assert extract(f"<body>{start}{inner}{rest}{end}<footer>{LONG}</footer></body>") == expected
        for outer in ("main", "article"):
            assert extract(f"<body><{outer}>{start}{text}{end}</{outer}>{rest}</body>") == expected
    assert extract(f'<div class="sidebar"><main>{text}</main></div>') == expected
    assert extract(f'<p>Short</p><div class="cookie-notice">{LONG}</div><footer>{LONG}</footer>') == "Short"
    many = f'<section id="comments">{f"<article><p>{LONG}</p></article>" * 9}</section>'
    assert extract(f"<div>{text}</div>{many}") == expected
    assert extract(f'<p>Short</p><div class="has-sidebar" style="display:none"><main>{LONG}</main></div>') == "Short"


def test_odd_pages(spark):
    assert extract(None) == extract("") == extract("<p></p><!-- x") == ""
    assert extract("<article><p>Hi</p></article><footer>no</footer>") == "Hi"
    assert extract("plain & simple < text") == "plain & simple < text"
    assert extract("<article><p>cut <b>off</article") == "cut off"
    assert extract("<p>" * 3000 + "deep" + "<div>" * 3000) == "deep"
    rows = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, None)], "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r for r in page_texts(rows).collect()}
    assert got[1]["n_chars"] == len(extract(PAGE)) and got[2]["text"] == "" and got[2]["n_chars"] == 0


def test_links_and_formulas_of_an_article_stay():
    items = f'<p><a href="/x">{LONG}</a></p><ul><li><a href="/y">An item</a></li></ul><p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>'
    assert extract(f"<nav><a href='/'>Home</a></nav><article><p>{LONG}</p>{items}</article>").split("\n") == \
        [LONG, LONG, "An item", "so x=2"]
    assert extract(f"a < b <p title='>'>{LONG}</p>").split("\n") == ["a < b", LONG]


@pytest.mark.parametrize("run", [
    lambda n: extract('<p title=">" ' * n), lambda n: extract("<div>" * n + "x</section>" * n),
    lambda n: find_spans("call 555-123-4567 or " * n)])
def test_time_grows_with_the_length(run):
    def seconds(n: int) -> float:
        start = time.process_time()
        run(n)
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(2)) < 4 * max(seconds(20_000) for _ in range(2))
