import datetime
import json

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from reelscope import schemas
from reelscope.operators import extract as X
from reelscope.operators import html as H
from reelscope.operators import web as W
from reelscope.plans import extract as P

T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)


def _page(crawl, pid, cat, offset, body, minutes=0):
    return (crawl, pid, cat, offset, T0 + datetime.timedelta(minutes=minutes), body)


def _edges(*paths):
    return json.dumps({"data": {"popularTitles": {"edges": [
        {"node": {"id": f"n{i}", "content": {"title": f"T {p}", "fullPath": p}}} for i, p in enumerate(paths)]}}})


EMPTY = json.dumps({"data": {"popularTitles": {"edges": []}}})


def test_explode_listings_skips_bad_edges_only(spark):
    odd_page = json.dumps({"data": {"popularTitles": {"edges": [
        {"node": {"id": "a", "content": {"title": "A", "fullPath": "/br/filme/a"}}},
        {"node": None},
        {"node": {"id": "c", "content": None}},
        {"node": {"id": "d", "content": {"title": "D", "fullPath": ""}}},
        {"node": {"id": "e", "content": {"title": "E"}}},
        {"node": {"content": {"fullPath": "/br/filme/f"}}},
    ]}}})
    pages = spark.createDataFrame([
        _page(1, "p", "filmes", 0, odd_page),
        _page(1, "p", "filmes", 40, '{"data": {"popularTitles": {"edges": [{"node"'),
        _page(1, "p", "filmes", 80, _edges("/old"), minutes=1),
        _page(1, "p", "filmes", 80, _edges("/new"), minutes=2),
        _page(1, "p", "series", 0, '{"data": {"popularTitles": {"edges": null}}}'),
        _page(1, "p", "series", 40, '{"data": {}}'),
    ], schemas.LISTING_PAGES)
    got = [(r["page_offset"], r["edge_index"], r["node_id"], r["title"], r["path"])
           for r in X.explode_listings(pages).orderBy("page_offset", "edge_index").collect()]
    assert got == [(0, 0, "a", "A", "/br/filme/a"), (0, 5, None, None, "/br/filme/f"), (80, 0, "n0", "T /new", "/new")]


def test_listing_frontier_cases(spark):
    pages = spark.createDataFrame([
        # ended after two pages (a short page does not end a listing)
        _page(7, "aaa", "filmes", 0, _edges(*[f"/a{i}" for i in range(40)])),
        _page(7, "aaa", "filmes", 40, _edges("/b")),
        _page(7, "aaa", "filmes", 80, EMPTY),
        _page(7, "aaa", "filmes", 200, _edges("/ignored")),
        # a gap at 40: open there, later pages ignored
        _page(7, "aaa", "series", 0, _edges("/c")),
        _page(7, "aaa", "series", 80, EMPTY),
        # an invalid body stops the walk as failed
        _page(7, "bbb", "filmes", 0, _edges("/d")),
        _page(7, "bbb", "filmes", 40, "<html>error</html>"),
        # retried page: the later fetch counts
        _page(7, "bbb", "series", 0, _edges("/e"), minutes=1),
        _page(7, "bbb", "series", 0, EMPTY, minutes=5),
        # a pair outside the seeds is ignored
        _page(7, "zzz", "filmes", 0, EMPTY),
    ], schemas.LISTING_PAGES)
    seeds = spark.createDataFrame([("aaa", "filmes"), ("aaa", "series"), ("bbb", "filmes"), ("bbb", "series"),
                                   ("ccc", "filmes")], "provider_id string, category string")
    got = {(r["provider_id"], r["category"]): (r["status"], r["next_offset"], r["pages_read"])
           for r in X.listing_frontier(pages, seeds).collect()}
    assert got == {
        ("aaa", "filmes"): ("ended", None, 2),
        ("aaa", "series"): ("open", 40, 1),
        ("bbb", "filmes"): ("failed", 40, 1),
        ("bbb", "series"): ("ended", None, 0),
        ("ccc", "filmes"): ("open", 0, 0),
    }


def _detail(body, path="/p", crawl=1, minutes=0):
    return (crawl, path, T0 + datetime.timedelta(minutes=minutes), body)


def test_flatten_and_reject_details(spark):
    good = {"data": {"urlV2": {"heading1": " Padded ", "node": {"content": {
        "originalReleaseYear": 2019, "runtime": "95", "shortDescription": "S", "ageCertification": 14,
        "scoring": {"imdbScore": 7, "imdbVotes": 1234.0}}}}}}
    bodies = {
        "/good": json.dumps(good),
        "/empty": "{}",
        "/list": "[1, 2]",
        "/html": "<html>502</html>",
        "/null-data": '{"data": null}',
        "/null-urlv2": '{"data": {"urlV2": null}}',
        "/null-node": '{"data": {"urlV2": {"heading1": "x", "node": null}}}',
        "/null-content": '{"data": {"urlV2": {"node": {"content": null}}}}',
        "/null-scoring": '{"data": {"urlV2": {"node": {"content": {"scoring": null}}}}}',
        "/errors": '{"errors": [{"message": "x"}], "data": {"urlV2": {"heading1": "Ok"}}}',
        "/json-null": "null",
    }
    details = spark.createDataFrame([_detail(b, p) for p, b in bodies.items()], schemas.TITLE_DETAILS)
    reasons = {r["path"]: r["reason"] for r in X.rejected_details(details).collect()}
    assert reasons == {"/list": "invalid_json", "/html": "invalid_json", "/json-null": "invalid_json",
                       "/null-data": "null_data", "/null-urlv2": "null_urlV2", "/null-node": "null_node",
                       "/null-content": "null_content", "/null-scoring": "null_scoring"}
    paired = details.select(F.lit(1).cast("long").alias("crawl_id"), F.lit("p").alias("provider_id"),
                            F.lit("filmes").alias("category"), F.lit(0).alias("page_offset"),
                            F.lit(0).alias("edge_index"), "path", "body")
    items = {r["url"]: r for r in X.flatten_details(paired, base_url="https://site").collect()}
    assert set(items) == {"https://site" + p for p in ("/good", "/empty", "/errors")}
    g = items["https://site/good"]
    assert (g["title"], g["release_year"], g["runtime_min"], g["imdb_score"], g["imdb_votes"], g["age_rating"],
            g["synopsis"]) == (" Padded ", 2019, None, 7.0, 1234, None, "S")
    assert items["https://site/errors"]["title"] == "Ok"
    assert items["https://site/empty"]["title"] is None


def test_rejection_law_on_tables(spark, sf001):
    """A response is rejected exactly when flattening drops it."""
    details = spark.read.schema(schemas.TITLE_DETAILS).parquet(f"{sf001}/title_details.parquet")
    paired = details.select("crawl_id", F.lit("p").alias("provider_id"), F.lit("c").alias("category"),
                            F.lit(0).alias("page_offset"), F.monotonically_increasing_id().alias("edge_index"),
                            "path", "body")
    kept = X.flatten_details(paired).count()
    assert kept + X.rejected_details(details).count() == details.count()


def test_attach_details_latest_and_repeats(spark):
    listed = spark.createDataFrame([(1, "p", "filmes", 0, 0, "/a"), (1, "q", "filmes", 0, 3, "/a"),
                                    (1, "p", "filmes", 0, 1, "/missing"), (2, "p", "filmes", 0, 0, "/a")],
                                   "crawl_id long, provider_id string, category string, page_offset int, "
                                   "edge_index int, path string")
    details = spark.createDataFrame([_detail("old", "/a", 1, 0), _detail("new", "/a", 1, 9),
                                     _detail("other-crawl", "/a", 3, 0), _detail("x", "/unlisted", 1)],
                                    schemas.TITLE_DETAILS)
    got = sorted((r["provider_id"], r["edge_index"], r["body"]) for r in X.attach_details(listed, details).collect())
    assert got == [("p", 0, "new"), ("q", 3, "new")]


def test_listing_seeds(spark, sf001):
    seeds = P.listing_seeds(spark, sf001).collect()
    providers = spark.read.parquet(f"{sf001}/providers.parquet").count()
    assert len(seeds) == 2 * providers
    nvs = [r for r in seeds if r["provider"] == "novavista" and r["category"] == "filmes"][0]
    assert nvs["url"] == "https://www.vitrine.example/br/provedor/novavista/filmes"
    assert {r["object_type"] for r in seeds if r["category"] == "series"} == {"SHOW"}
    assert {r["page_offset"] for r in seeds} == {0}


# ---- Web pages (made-up markup for the tests).

GRID = """<html><head><script>var s = '<div class="title-list-grid__item"><a href="/fake">x</a></div>';</script>
</head><body><div class="title-list-grid">
<div class="title-list-grid__item"><a href="/br/filme/um">1</a></div>
<div class="title-list-grid__item promo"><a class="title-list-grid__item--link" href="filme/dois?x=1&amp;y=2">2</a>
<a href="/second">ignored</a></div>
<div class="title-list-grid__item"><span>no anchor</span></div>
<div class="title-list-grid__item"><a name="nohref">n</a><a href="https://other.example/tres">3</a></div>
<div class="title-list-grid__footer"><a href="?page=2">mais</a></div>
<div class="title-list-grid__item"><div><a href="../quatro">4</a></div>
</div></body></html>"""


def test_grid_links():
    got = H.grid_links(GRID, "https://site.example/br/provedor/x/filmes")
    assert got == [(0, "https://site.example/br/filme/um"),
                   (1, "https://site.example/br/provedor/x/filme/dois?x=1&y=2"),
                   (3, "https://other.example/tres"),
                   (4, "https://site.example/br/provedor/quatro")]
    assert H.grid_links("<div class='title-list-grid__item'><a href='/cut", "https://s/") == []


TITLE_PAGE = """<html><head><script>var t = "<p>loading</p>"; if (a < b) {}</script></head><body>
<h1 class="title-detail-hero__details__title">
   Sombra &amp; Luz <span class="release-year">(2024)</span>
</h1>
<div class="title-detail-hero-details__item"><span class="imdb-score">8.4 (1.9m)</span></div>
<div class="title-detail-hero-details__item">14<span id="age-rating-popover"><i>Idade</i></span></div>
<div class="title-detail-hero-details__item">  1h 58min  </div>
<div id="synopsis"><h2>Sinopse</h2><p>
Primeira linha<br>segunda
<p>Fim</div>
</body></html>"""


def test_page_fields():
    f = H.page_fields(TITLE_PAGE)
    assert f == {"title": "\n   Sombra & Luz ", "year_text": "(2024)", "runtime_text": "  1h 58min  ",
                 "rating_text": "8.4 (1.9m)", "age_rating": "14", "synopsis": "\nPrimeira linha"}
    assert H.page_fields("<html><body>Access denied</body></html>") == {n: None for n in H.FIELD_NAMES}
    assert H.page_fields(None)["title"] is None


def test_age_rating_needs_exact_class():
    page = ('<div class="title-detail-hero-details__item extra">12<span id="age-rating-popover"></span></div>'
            '<div class="title-detail-hero-details__item">  <b>x</b>L<span id="age-rating-popover"></span></div>')
    assert H.page_fields(page)["age_rating"] == "  "


def test_web_jobs_on_tables(spark, sf001):
    grid = spark.read.schema(schemas.GRID_PAGES).parquet(f"{sf001}/grid_pages.parquet")
    links = W.extract_links(grid)
    latest = W.latest_pages(grid, W.GRID_KEYS, ["html", "url"]).collect()
    brute = [(r["crawl_id"], r["provider"], r["category"], r["page_no"], i, link)
             for r in latest for i, link in H.grid_links(r["html"], r["url"])]
    assert normalize(links.collect()) == normalize(brute)
    fields = P.extract_fields(spark, sf001)
    assert fields.columns == ["crawl_id", "provider", "category", "page_no", "item_index", "title", "year_text",
                              "runtime_text", "rating_text", "age_rating", "synopsis", "url"]
    paired = P.attach_title_pages(spark, sf001).collect()
    brute_fields = [(r["crawl_id"], r["provider"], r["category"], r["page_no"], r["item_index"],
                     *H.page_fields(r["html"]).values(), r["url"]) for r in paired]
    assert normalize(fields.collect()) == normalize(brute_fields)


def _walk(pages_by_offset, page_size=40):
    """Plain-Python frontier walk over one listing's pages {offset: body}."""
    read = 0
    while True:
        body = pages_by_offset.get(read * page_size)
        if body is None:
            return "open", read * page_size, read
        try:
            doc = json.loads(body)
        except ValueError:
            return "failed", read * page_size, read
        edges = (((doc or {}).get("data") or {}).get("popularTitles") or {}).get("edges") \
            if isinstance(doc, dict) and isinstance(doc.get("data"), dict) \
            and isinstance(doc["data"].get("popularTitles"), dict) else None
        if not isinstance(edges, list) or not edges:
            return "ended", None, read
        read += 1


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_listing_frontier_matches_brute_force(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = spark.read.schema(schemas.LISTING_PAGES).parquet(f"{tables}/listing_pages.parquet").collect()
    latest = {}
    for r in rows:
        key = (r["crawl_id"], r["provider_id"], r["category"], r["page_offset"])
        if key not in latest or (r["fetched_at"], r["body"]) > latest[key]:
            latest[key] = (r["fetched_at"], r["body"])
    providers = spark.read.parquet(f"{tables}/providers.parquet").collect()
    crawls = {r["crawl_id"] for r in rows}
    expected = set()
    for crawl in crawls:
        for p in providers:
            for cat in ("filmes", "series"):
                pages = {k[3]: v[1] for k, v in latest.items() if k[:3] == (crawl, p["provider_id"], cat)}
                expected.add((crawl, p["provider_id"], cat, *_walk(pages)))
    got = {tuple(r) for r in P.listing_frontier(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_crawl_changes_matches_set_logic(spark, request, where):
    tables = request.getfixturevalue(where)
    frontier = P.listing_frontier(spark, tables).collect()
    complete = {}
    for r in frontier:
        if r["status"] == "ended":
            complete.setdefault((r["provider_id"], r["category"]), []).append(r["crawl_id"])
    paths = {}
    for r in P.explode_listings(spark, tables).collect():
        paths.setdefault((r["crawl_id"], r["provider_id"], r["category"]), set()).add(r["path"])
    expected = set()
    for (pid, cat), crawls in complete.items():
        crawls.sort()
        for a, b in zip(crawls, crawls[1:]):
            before, after = paths.get((a, pid, cat), set()), paths.get((b, pid, cat), set())
            expected.add((pid, cat, a, b, len(after - before), len(before - after), len(before & after)))
    got = {tuple(r) for r in P.crawl_changes(spark, tables).collect()}
    assert got == expected


def test_crawl_changes_skips_incomplete_crawls(spark):
    pages = spark.createDataFrame([
        _page(1, "p", "filmes", 0, _edges("/a", "/b")), _page(1, "p", "filmes", 40, EMPTY),
        _page(2, "p", "filmes", 0, _edges("/a")),  # stopped early: no end page
        _page(3, "p", "filmes", 0, _edges("/b", "/c")), _page(3, "p", "filmes", 40, EMPTY),
    ], schemas.LISTING_PAGES)
    seeds = spark.createDataFrame([("p", "filmes")], "provider_id string, category string")
    got = [tuple(r) for r in X.crawl_changes(pages, seeds).collect()]
    assert got == [("p", "filmes", 1, 3, 1, 1, 1)]


def _regex_fields(page):
    """A second, regex-based reading of a title page, written from the field rules alone."""
    import html as htmlmod
    import re

    s = re.sub(r"<script\b.*?</script>", "", page or "", flags=re.S | re.I)

    def first(pattern, text):
        m = re.search(pattern, text, flags=re.S)
        return htmlmod.unescape(m.group(1)) if m else None

    direct = []
    for body in re.findall(r'<div class="title-detail-hero-details__item">(.*?)</div>', s, flags=re.S):
        depth = 0
        for tok in re.findall(r"<[^>]+>|[^<]+", body):
            if tok.startswith("</"):
                depth -= 1
            elif tok.startswith("<"):
                depth += 0 if tok.endswith("/>") or re.match(r"<(br|img)\b", tok) else 1
            elif depth == 0:
                direct.append(htmlmod.unescape(tok))
    synopsis = re.search(r'<div id="synopsis">(.*?)</div>', s, flags=re.S)
    return {
        "title": first(r'<h1 class="title-detail-hero__details__title">([^<]+)', s),
        "year_text": first(r'<span class="release-year">([^<]+)', s),
        "runtime_text": direct[-1] if direct else None,
        "rating_text": first(r'<span class="imdb-score">([^<]+)', s),
        "age_rating": first(r'<div class="title-detail-hero-details__item">([^<]+)<span id="age-rating-popover"', s),
        "synopsis": first(r"<p>([^<]+)", synopsis.group(1)) if synopsis else None,
    }


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_page_fields_agree_with_a_second_reading(spark, request, where):
    tables = request.getfixturevalue(where)
    pages = spark.read.schema(schemas.TITLE_PAGES).parquet(f"{tables}/title_pages.parquet").collect()
    assert pages
    for r in pages:
        assert H.page_fields(r["html"]) == _regex_fields(r["html"]), r["url"]


def _regex_links(page, url):
    """A second, token-based reading of a grid page, written from the link rules alone."""
    import html as htmlmod
    import re
    from urllib.parse import urljoin

    s = re.sub(r"<script\b.*?</script>", "", page or "", flags=re.S | re.I)
    stack, items, index = [], {}, -1
    for tok in re.findall(r"<[^>]+>|[^<]+", s):
        if tok.startswith("</"):
            if tok[2:-1].strip().lower() == "div" and stack:
                stack.pop()
            continue
        if not tok.startswith("<") or tok.startswith("<!"):
            continue
        m = re.match(r"<\s*([a-zA-Z0-9]+)", tok)
        name = m.group(1).lower() if m else ""
        if name == "div":
            cls = re.search(r'class\s*=\s*"([^"]*)"', tok)
            if cls and "title-list-grid__item" in htmlmod.unescape(cls.group(1)).split():
                index += 1
                items[index] = None
                stack.append(index)
            else:
                stack.append(None)
        elif name == "a":
            href = re.search(r'href\s*=\s*"([^"]*)"', tok)
            if href is not None:
                for owner in stack:
                    if owner is not None and items[owner] is None:
                        items[owner] = urljoin(url, htmlmod.unescape(href.group(1)))
    return [(i, link) for i, link in sorted(items.items()) if link is not None]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_grid_links_agree_with_a_second_reading(spark, request, where):
    tables = request.getfixturevalue(where)
    pages = spark.read.schema(schemas.GRID_PAGES).parquet(f"{tables}/grid_pages.parquet").collect()
    assert pages
    for r in pages:
        assert H.grid_links(r["html"], r["url"]) == _regex_links(r["html"], r["url"]), r["url"]


def test_fields_for_links_equals_parsing_the_pairs(spark, sf001):
    t_grid = spark.read.schema(schemas.GRID_PAGES).parquet(f"{sf001}/grid_pages.parquet")
    t_pages = spark.read.schema(schemas.TITLE_PAGES).parquet(f"{sf001}/title_pages.parquet")
    links = W.extract_links(t_grid)
    direct = W.extract_fields(W.attach_title_pages(links, t_pages))
    reordered = W.fields_for_links(links, t_pages)
    assert reordered.columns == direct.columns
    assert normalize(reordered.collect()) == normalize(direct.collect())


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_details_for_listings_equals_flattening_the_pairs(spark, request, where):
    tables = request.getfixturevalue(where)
    listed = X.explode_listings(spark.read.schema(schemas.LISTING_PAGES).parquet(f"{tables}/listing_pages.parquet"))
    details = spark.read.schema(schemas.TITLE_DETAILS).parquet(f"{tables}/title_details.parquet")
    direct = X.flatten_details(X.attach_details(listed, details), base_url="https://s")
    reordered = X.details_for_listings(listed, details, base_url="https://s")
    assert reordered.columns == direct.columns
    assert normalize(reordered.collect()) == normalize(direct.collect())


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_refetch_title_pages_matches_brute_force(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = spark.read.schema(schemas.TITLE_PAGES).parquet(f"{tables}/title_pages.parquet").collect()
    latest = {}
    for r in rows:
        key = (r["crawl_id"], r["url"])
        if key not in latest or (r["fetched_at"], r["html"]) > latest[key]:
            latest[key] = (r["fetched_at"], r["html"])
    expected = {(k[0], k[1], v[0], "no_fields") for k, v in latest.items()
                if all(x is None for x in H.page_fields(v[1]).values())}
    got = {tuple(r) for r in P.refetch_title_pages(spark, tables).collect()}
    assert got == expected and expected
