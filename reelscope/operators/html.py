"""Reading archived web pages: grid links and title-page fields.

Spark's XPath functions need well-formed XML, which crawled HTML is not, so the
pages are parsed on the executors with the standard library's ``html.parser``
inside Arrow-batched pandas functions. ``parse`` builds a small element tree
that handles what crawled pages contain: void elements, unclosed ``p`` (ended by
the next ``p`` or the parent's end tag), stray end tags, entities, and scripts
whose text is never markup. Every text node gets its document position, so
"first / last text node of any matching element" is a min / max.

Only the selector forms the catalog pages need are supported: tag with class
token, id, exact class attribute, descendant and ancestor steps.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list = []

    def has_class(self, token: str) -> bool:
        return token in (self.attrs.get("class") or "").split()

    def texts(self) -> list[tuple[int, str]]:
        """Direct text-node children as (document position, text)."""
        return [c for c in self.children if isinstance(c, tuple)]

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


def _first_values(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    """Attribute values by name; of a repeated attribute, the first counts."""
    return {name: value or "" for name, value in reversed(attrs)}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.position = 0
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag == "p":
            self._close("p", stop_at_scope=True)
        node = Node(tag, _first_values(attrs), self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, _first_values(attrs), self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        self._close(tag)

    def handle_data(self, data):
        # The parser hands over one text node in pieces where it holds a bare "<".
        if self.in_text:
            place, text = self.stack[-1].children.pop()
            self.stack[-1].children.append((place, text + data))
            return
        self.stack[-1].children.append((self.position, data))
        self.position += 1
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    def _close(self, tag, stop_at_scope=False):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if stop_at_scope and self.stack[i].tag in ("div", "td", "th", "li", "body", "html"):
                return


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _first_text(nodes) -> str | None:
    texts = [t for n in nodes for t in n.texts()]
    return min(texts)[1] if texts else None


def _last_text(nodes) -> str | None:
    texts = [t for n in nodes for t in n.texts()]
    return max(texts)[1] if texts else None


# Selectors of the title page fields.
TITLE_CLASS = ("h1", "title-detail-hero__details__title")
YEAR_CLASS = ("span", "release-year")
SCORE_CLASS = ("span", "imdb-score")
DETAIL_ITEM_CLASS = ("div", "title-detail-hero-details__item")
AGE_POPOVER_ID = "age-rating-popover"
SYNOPSIS_ID = ("div", "synopsis")
GRID_ITEM_CLASS = ("div", "title-list-grid__item")

FIELD_NAMES = ["title", "year_text", "runtime_text", "rating_text", "age_rating", "synopsis"]


def page_fields(html: str | None) -> dict:
    """The six text fields of a title page; NULL (None) for a missing part."""
    root = parse(html)
    elements = list(root.iter())

    def by_class(tag, token):
        return [e for e in elements if e.tag == tag and e.has_class(token)]

    popovers = [e for e in elements if e.attrs.get("id") == AGE_POPOVER_ID]
    age_divs = {id(a): a for p in popovers for a in p.ancestors()
                if a.tag == DETAIL_ITEM_CLASS[0] and a.attrs.get("class") == DETAIL_ITEM_CLASS[1]}
    synopsis = [p for d in elements if d.tag == SYNOPSIS_ID[0] and d.attrs.get("id") == SYNOPSIS_ID[1]
                for p in d.iter() if p is not d and p.tag == "p"]
    return {
        "title": _first_text(by_class(*TITLE_CLASS)),
        "year_text": _first_text(by_class(*YEAR_CLASS)),
        "runtime_text": _last_text(by_class(*DETAIL_ITEM_CLASS)),
        "rating_text": _first_text(by_class(*SCORE_CLASS)),
        "age_rating": _first_text(age_divs.values()),
        "synopsis": _first_text(synopsis),
    }


def grid_links(html: str | None, page_url: str) -> list[tuple[int, str]]:
    """(item_index, absolute link) for each grid item holding an anchor with an href.

    An item whose first href is no URL at all, such as ``http://[bad``, has no link.
    """
    out = []
    items = [e for e in parse(html).iter() if e.tag == GRID_ITEM_CLASS[0] and e.has_class(GRID_ITEM_CLASS[1])]
    for index, item in enumerate(items):
        href = next((a.attrs["href"] for a in item.iter() if a.tag == "a" and "href" in a.attrs), None)
        if href is None:
            continue
        try:
            out.append((index, urljoin(page_url, href)))
        except ValueError:
            continue
    return out


# ---- Arrow-batched functions run by Spark on the executors.

def fields_frame(html: pd.Series) -> pd.DataFrame:
    """Batch form of ``page_fields`` for a struct-returning pandas UDF."""
    rows = [page_fields(h) for h in html]
    return pd.DataFrame(rows, columns=FIELD_NAMES)


def links_batches(batches, keys: list[str]):
    """``mapInPandas`` body: one output row per grid link of each input page."""
    for pdf in batches:
        out = {k: [] for k in keys}
        out["item_index"], out["link"] = [], []
        for row in pdf.itertuples(index=False):
            rec = row._asdict()
            for index, link in grid_links(rec["html"], rec["url"]):
                for k in keys:
                    out[k].append(rec[k])
                out["item_index"].append(index)
                out["link"].append(link)
        yield pd.DataFrame(out)
