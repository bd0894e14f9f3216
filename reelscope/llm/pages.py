"""Main text of web pages: the difference to the nearest page, guided by their markup.

A page's markup says of most blocks whether they are the article or something around it: menus,
headers, footers, side bars, notices, adverts, controls and comments are left out, but not an article
inside a block that would be left out by its name: sites name the layout around an article after the
side bar or menu beside it. Every page is then compared with the nearest page of the same host, by URL,
that is another page and no copy of this one: both lists of lines are aligned by their longest common
subsequence, and the lines that both share are the site's template. Where a page marks no article,
these lines go. Where it marks articles, those without a line of their own go, such as a teaser on
every page; the others stay whole, since pages also quote each other, and all around them goes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.ordering import with_neighbours

# Elements that never hold article text.
AROUND = {"nav", "footer", "aside", "script", "style", "head", "template", "noscript", "iframe",
          "button", "select", "textarea", "svg", "object", "dialog", "menu"}
ARTICLE = {"article", "main"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run inside a line of text; all others start a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Words in an element's class, id or role that mark it as no part of the article.
OUTSIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu",
                 "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
                 "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
# Words of these that, anywhere in a name, mark a block whose own articles are comments or teasers.
ASIDE_WORDS = {"comment", "comments", "complementary", "promo", "related", "sponsored"}
# Names that do so only as a whole: "has-sidebar" is a layout, "sidebar" is the side bar.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "sidebar", "widget"}
# A page that keeps less than this share of its characters beside another one is taken for its copy.
LEAST_LEFT = 0.2
_WORDS = re.compile(r"[a-z]+")
# How firmly a block is left out: an article in it is kept, only the page's <main> is, or nothing is.
_KEPT, _AROUND, _ASIDE, _NEVER = range(4)


class _Blocks(HTMLParser):
    """Collects ``(text, article)`` for every block of text that may be content.

    Articles are numbered from 1 in page order, the innermost counts, and 0 is outside of any.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[str, int]] = []
        self.articles = 0

    def state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (_KEPT, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.state()[1]))

    def handle_starttag(self, tag, attrs):
        # In a form, a label belongs to a control.
        control = tag == "label" and any(name == "form" for name, _, _ in self.open)
        if tag in INLINE and not control and not any(name in ("class", "id", "role") for name, _ in attrs):
            if tag == "br":
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
        if tag in VOID:
            return
        outside, article = self.state()
        names = {n for name, value in attrs if name in ("class", "id", "role") and value
                 for n in value.lower().split()}
        words = {w for n in names for w in _WORDS.findall(n)}
        if tag in AROUND or control:
            outside = _NEVER
        elif tag in ARTICLE:
            if outside <= (_ASIDE if tag == "main" else _AROUND):
                outside = _KEPT
        elif tag not in ("html", "body") and words & OUTSIDE_WORDS:
            outside = max(outside, _ASIDE if words & ASIDE_WORDS or names & ASIDE_NAMES else _AROUND)
        # A header inside the article holds its headline; any other is the site's.
        elif tag == "header" and not article:
            outside = max(outside, _AROUND)
        if tag in ARTICLE:
            self.articles += 1
            article = self.articles
        self.open.append((tag, outside, article))

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in INLINE:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        if not self.state()[0]:
            self.parts.append(data)


def marked_blocks(html: str) -> list[tuple[str, int]]:
    """The blocks that markup doesn't leave out, each with the number of its article, or 0."""
    reader = _Blocks()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def blocks(html: str) -> tuple[list[str], bool]:
    """The blocks that markup leaves in, and whether the page marks them as its article."""
    found = marked_blocks(html)
    inside = [text for text, article in found if article]
    return (inside, True) if inside else ([text for text, _ in found], False)


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of its longest common subsequence with ``other``.

    Bit j of a step is 0 where line j of ``other`` makes the subsequence longer, so that one step
    handles a line of ``one`` against all of ``other``, however often lines repeat.
    """
    known, here = set(other), set(one)
    places, lines = [i for i, line in enumerate(one) if line in known], [line for line in other if line in here]
    bits: dict[str, int] = defaultdict(int)
    for j, line in enumerate(lines):
        bits[line] |= 1 << j
    every = step = (1 << len(lines)) - 1
    steps = []
    for i in places:
        same = step & bits[one[i]]
        step = (step + same | step - same) & every
        steps.append(step)
    found, i, j = set(), len(places), len(lines)
    while i and j:
        if steps[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or steps[i - 1] >> (j - 1) & 1:
            found.add(places[i])
            j -= 1
    return found


def own_lines(lines: list[str], other: list[str] | None, articles: list[int] | None = None) -> list[str] | None:
    """The lines that ``other`` doesn't share; None if there is no other page, or it is a copy.

    With the number of each line's ``articles``, all lines of those that have such a line.
    """
    if other is None or lines == other:
        return None
    shared = shared_lines(lines, other)
    own = [i for i in range(len(lines)) if i not in shared]
    whole = lines
    if articles and any(articles):
        whole = marked_lines(lines, articles)
        own = [i for i in own if articles[i]]
    if sum(len(lines[i]) for i in own) < LEAST_LEFT * sum(map(len, whole)):
        return None
    if whole is not lines:
        kept = {articles[i] for i in own}
        return [line for line, article in zip(lines, articles) if article in kept]
    return [lines[i] for i in own]


def marked_lines(lines: list[str], articles: list[int] | None) -> list[str]:
    """The lines in an article, or all if the page marks none."""
    return [line for line, article in zip(lines, articles) if article] if articles and any(articles) else lines


class _Template:
    """Takes the template out of pages that come in the order of their URLs.

    Where both neighbours are copies, the page last compared with stands in for them. Pages that
    come before any such page of their host wait for one.
    """

    def __init__(self):
        self.host, self.other, self.waiting = None, None, []

    def add(self, row: tuple, host: str, lines: list[str], near: list, articles: list[int] | None = None) -> Iterator[tuple]:
        """Rows that are done, each with its text."""
        if host != self.host:
            yield from self.finish()
            self.host = host
        for other in (*near, self.other):
            own = own_lines(lines, other, articles)
            if own is not None:
                self.other = other
                yield from self.finish(other)
                yield *row, "\n".join(own)
                return
        if len(set(articles or ()) - {0}) == 1:
            # An only article stays, whatever page it is compared with.
            yield *row, "\n".join(marked_lines(lines, articles))
            return
        if self.waiting and self.waiting[-1][1] == lines:
            lines = self.waiting[-1][1]
        self.waiting.append((row, lines, articles))

    def finish(self, other: list[str] | None = None) -> Iterator[tuple]:
        """The waiting rows, compared with ``other``; without another page, all that their markup leaves in stays."""
        waiting, self.waiting = self.waiting, []
        if other is None:
            self.other = None
        for row, lines, articles in waiting:
            own = own_lines(lines, other, articles)
            yield *row, "\n".join(marked_lines(lines, articles) if own is None else own)


def _split(lines: str) -> list[str]:
    return lines.split("\n") if lines else []


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text``: the blocks of the main text, one a line.

    White space in a block becomes one space. A page whose html is NULL, empty or without main text
    gives an empty text; a page without a URL, or with no other page on its host but copies, keeps
    all that its markup leaves in. So do copies that fill a whole range of the URLs' order.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [marked_blocks(page or "") for page in batch["_html"]]
            yield batch.drop(columns="_html").assign(
                _lines=["\n".join(text for text, _ in page) for page in found],
                _articles=[" ".join(str(article) for _, article in page) for page in found])

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, template = ["_id", "_url", "text"], _Template()
        for batch in batches:
            done = []
            for id_, url_, host_, lines, articles, *near in batch.itertuples(index=False, name=None):
                lines, articles = _split(lines), [int(number) for number in articles.split()]
                if not host_:
                    done.append((id_, url_, "\n".join(marked_lines(lines, articles))))
                else:
                    near = [None if other is None else _split(other) for other in near]
                    done.extend(template.add((id_, url_), host_, lines, near, articles))
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame(list(template.finish()), columns=columns)

    kind = pages.schema[key].dataType.simpleString()
    place = F.regexp_extract(F.coalesce("_url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^?#]*)", 1)
    given = pages.select(F.col(key).alias("_id"), F.col(url).alias("_url"), F.col(html).alias("_html"))
    ordered = with_neighbours(
        given, F.concat_ws("\0", place, F.coalesce(F.col("_id").cast("string"), F.lit(""))), ["_url", "_lines"],
        prepare=lambda rows: rows.mapInPandas(
            read, f"_id {kind}, _url string, _key string, _bucket int, _side int, _lines string, _articles string"),
        preceding=True)

    def host(column: str):
        return F.lower(F.regexp_extract(column, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))

    def near(side: str):
        return F.when(host(f"{side}._url") == host("_url"), F.col(f"{side}._lines")).alias(f"_{side}")

    # Each range comes sorted, so pages arrive in the order of their URLs.
    return (ordered.select("_id", "_url", host("_url").alias("_host"), "_lines", "_articles", near("following"), near("preceding"))
            .mapInPandas(differ, f"_id {kind}, _url string, text string")
            .select(F.col("_id").alias(key), F.col("_url").alias(url), "text"))
