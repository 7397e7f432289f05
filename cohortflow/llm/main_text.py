"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass labels blocks by
length, share of stop words and share of linked text, and by the part of the
page that they stand in; short or unclear blocks stay undecided. The second
pass gives those the label of their nearest decided neighbours, within the same
element if it has any; if the two sides differ, the label of most of the text
there. Neighbours beside the main text do not count, and a block without decided
neighbours is kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LINK_SHARE = 0.3
MIN_LENGTH = 80
MIN_STOP_SHARE = 0.1
# How many times the running text around it a wrapper of the main text holds.
WRAPPED = 4

# Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it its of on or that the this to was were which will with you
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous par pas pour que qui sur un une
als auch auf aus bei das dem den der die ein eine für im ist mit nicht noch sich sie sind und von werden zu
al como con del el era las lo los más no o para pero por se ser si sin sobre su una y
""".split())

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark
q s samp small span strike strong sub sup time tt u var wbr
math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd
mtext mtr munder munderover semantics""".split())
# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript iframe object svg annotation head title textarea select".split())
# Elements that stand beside the main text.
ASIDE = frozenset("nav header footer aside form button dialog menu fieldset".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
cookie cookies copyright disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar
navigation newsletter notice notification pagination popup promo promoted promotion recommended related replies
reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^"'>])*+)>""", re.S)
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)")
# What a tag's end is not looked for in, and where other tags begin.
_QUOTED = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'<])*+(?:<|(\Z|["']))""")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


# How surely an element stands beside the main text: it may be a wrapper of the
# whole page (a form, or a class such as "has-sidebar"), it is named or tagged as
# such a part, or it is not shown at all.
WRAPPER, PART, HIDDEN = 1, 2, 3


def _is_aside(name: str, attributes: str, in_article: bool) -> int:
    """0 for an element of the main text, else how surely it stands beside it."""
    surely = 0
    if name in ASIDE and not (name == "header" and in_article):
        surely = WRAPPER if name in ("form", "fieldset") else PART
    if not attributes or name in ("html", "body", "article", "main"):
        return surely
    if re.search(r"\shidden(?=[\s/]|\Z)", attributes):
        return HIDDEN
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key in ("class", "id"):
            for word in value.split():
                aside = [p.lower() in ASIDE_NAMES for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", word)]
                if any(aside):
                    surely = max(surely, PART if all(aside) else WRAPPER)
        elif key == "role" and value.lower() in ASIDE_ROLES:
            surely = max(surely, WRAPPER if value.lower() == "form" else PART)
        elif key == "aria-hidden" and value.lower() == "true" or key == "style" and _HIDDEN.search(value):
            return HIDDEN
    return surely


def _is_dense(text: str, linked: int) -> bool:
    """Whether a block reads like running text."""
    words = text.lower().split()
    return len(text) >= MIN_LENGTH and linked <= MAX_LINK_SHARE * len(text) \
        and sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)


def _enclosing(blocks: list[tuple], asides: dict[int, tuple[int, int]],
               articles: dict[int, tuple[str, int]]) -> set[int]:
    """Those of ``asides`` (number: how surely, the one around it) that enclose
    the main text, and 0 for the page itself.

    They hold the page's ``main`` element, or an article with more running text
    than stands outside of all asides, or are possible wrappers that hold nearly
    all running text. Outer elements are judged first: within a wrapper, the
    text that it sets free speaks against the comments below it.
    """
    # Running text by innermost aside and by innermost article.
    own, written = Counter(), Counter()
    for text, linked, _, around, article in blocks:
        if _is_dense(text, linked):
            own[around] += len(text)
            written[article] += len(text)
    held, largest, has_main = Counter(own), Counter(), set()
    for article, (name, around) in articles.items():
        largest[around] = max(largest[around], written[article])
        if name == "main":
            has_main.add(around)
    for n in reversed(asides):
        around = asides[n][1]
        held[around] += held[n]
        largest[around] = max(largest[around], largest[n])
        if n in has_main:
            has_main.add(around)
    enclosing, free = {0}, own[0]
    for n, (surely, around) in asides.items():
        if around in enclosing and surely < HIDDEN and (
                n in has_main or largest[n] > free or surely == WRAPPER and held[n] > WRAPPED * free):
            enclosing.add(n)
            free += own[n]
    return enclosing


def split_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, linked characters, enclosing element, beside the main text, in an
    article) of each block."""
    blocks, parts, linked = [], [], 0
    # Open elements that may hold blocks: (name, number, innermost aside, innermost article).
    stack, number, links, position = [("", 0, 0, 0)], 0, 0, 0
    asides: dict[int, tuple[int, int]] = {}
    articles: dict[int, tuple[str, int]] = {}
    # How many elements of each name are open, and tags known to have no end.
    names, unclosed = Counter(), set()

    def close_block():
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((text, linked, *stack[-1][1:]))
        parts, linked = [], 0

    while True:
        opening = html.find("<", position)
        if opening < 0:
            opening = len(html)
        if opening > position:
            parts.append(html[position:opening])
            linked += bool(links) * len(html[position:opening].strip())
        if opening == len(html):
            break
        m = _TAG.match(html, opening) if opening not in unclosed else None
        loose = None if m else _LOOSE_TAG.match(html, opening)
        if loose and opening not in unclosed:
            # No tag that begins outside of quotes from here on ends outside of them.
            at = opening
            while at < len(html) and (quoted := _QUOTED.match(html, at)) and quoted[1] is None:
                unclosed.add(quoted.end() - 1)
                at = quoted.end()
        m = m or loose
        if not m:
            parts.append("<")
            position = opening + 1
            continue
        position = m.end()
        if not m.re.groups or m[2] is None:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if name in SILENT and not closing:
            if not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*+[^>]*+>?", re.I).search(html, position)
                position = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            if name != "span" or closing or not _is_aside(name, m[3], False):
                continue
        close_block()
        links = 0
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "span") and not closing and not _is_aside(name, m[3], False):
            continue
        if closing:
            while names[name]:
                closed = stack.pop()[0]
                names[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID and not re.fullmatch("h[1-6]|[uod]l|table|tbody|blockquote|figure|pre", name):
            number += 1
            around, article = stack[-1][2:]
            if surely := _is_aside(name, m[3], bool(article)):
                asides[number], around = (surely, around), number
            if name in ("article", "main"):
                articles[number], article = (name, around), number
            stack.append((name, number, around, article))
            names[name] += 1
    close_block()
    enclosing = _enclosing(blocks, asides, articles) if asides else {0}
    return [(text, size, element, around not in enclosing, article > 0)
            for text, size, element, around, article in blocks]


def extract(html: str | None) -> str:
    """The main text of a page: its blocks in order, one a line, each with single spaces."""
    blocks = split_blocks(html or "")
    labels: list[bool | None] = []
    for text, linked, _, beside, in_article in blocks:
        # Within an article a link may be all of a paragraph or an item.
        if beside or linked > MAX_LINK_SHARE * len(text) and not in_article:
            labels.append(False)
        elif _is_dense(text, linked):
            labels.append(True)
        else:
            labels.append(None)
    # Characters of decided text per element, and on the whole page (None): main text counts up.
    balance: dict[int | None, int] = {}
    for (text, _, element, beside, _), label in zip(blocks, labels):
        if label is not None and not beside:
            for scope in (element, None):
                balance[scope] = balance.get(scope, 0) + (len(text) if label else -len(text))

    def neighbours(order) -> dict[int, tuple]:
        """The last decided label before each block: (within its element, on the page)."""
        last: dict[int | None, bool] = {}
        found = {}
        for i in order:
            element, beside = blocks[i][2:4]
            found[i] = last.get(element), last.get(None)
            if labels[i] is not None and not beside:
                last[element] = last[None] = labels[i]
        return found

    before, after = neighbours(range(len(blocks))), neighbours(range(len(blocks) - 1, -1, -1))
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            # Undecided blocks of an article never follow text from outside of it.
            for scope, element in enumerate((block[2],) if block[4] else (block[2], None)):
                near = {before[i][scope], after[i][scope]} - {None}
                if near:
                    label = near.pop() if len(near) == 1 else balance[element] >= 0
                    break
            else:
                label = True
        if label:
            kept.append(block[0])
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with their main text in a column ``text`` (replaced if present).

    Needs a column ``html``. A missing or empty page, and one without main text,
    has an empty text.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array([extract(h.as_py()) for h in html], pa.string())

    return pages.withColumn("text", main_text.asNondeterministic()("html"))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars."""
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
