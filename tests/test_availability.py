"""Titles followed through crawls, matched titles and bundles of services, on rows made up for the tests."""

import datetime
import json
import random
import re
from decimal import Decimal
from itertools import combinations

from reelscope import schemas
from reelscope.operators import availability as A
from reelscope.operators import matches as M
from reelscope.operators import reports as R
from reelscope.operators.extract import listing_seeds

DAY = datetime.datetime(2025, 1, 1)
PROVIDERS = [("aaa", "alfa", Decimal("10.00"), "Alfa"), ("bbb", "beta", Decimal("5.00"), None), ("ccc", "gama", None, "Gama"),
             ("ddd", "delta", Decimal("15.00"), "Delta")]


def _pages(crawl, provider, paths, ended=True):
    edges = [{"node": {"content": {"title": path.upper(), "fullPath": path}}} for path in paths]
    bodies = [(0, edges)] + ([(40, [])] if ended else [])
    return [(crawl, provider, "filmes", at, DAY, json.dumps({"data": {"popularTitles": {"edges": e}}})) for at, e in bodies]


def _availability(spark):
    rows = [page for crawl, paths, ended in (
        (1, "ab", True), (2, "abc", True), (3, "c", False), (4, "bc", True), (5, "abd", True)) for page in _pages(crawl, "aaa", paths, ended)]
    listings = spark.createDataFrame(rows + _pages(2, "bbb", "a") + rows[:1], schemas.LISTING_PAGES)
    return A.title_availability(listings, listing_seeds(spark.createDataFrame(PROVIDERS, schemas.PROVIDERS)))


def test_a_title_that_returns_has_two_spans(spark):
    got = sorted((r["provider_id"], r["path"], r["first_crawl_id"], r["last_crawl_id"], r["n_crawls"], r["is_first"], r["is_current"], r["title"])
                 for r in _availability(spark).collect())
    # Crawl 3 broke off: it ends no span, and lengthens none.
    assert got == [("aaa", "a", 1, 2, 2, True, False, "A"), ("aaa", "a", 5, 5, 1, False, True, "A"),
                   ("aaa", "b", 1, 5, 4, True, True, "B"), ("aaa", "c", 2, 4, 2, False, False, "C"),
                   ("aaa", "d", 5, 5, 1, False, True, "D"), ("bbb", "a", 2, 2, 1, True, True, "A")]


def test_stay_allows_for_titles_still_there(spark):
    spans = [(1, True), (1, False), (2, False), (2, False), (3, True), (4, False)]
    rows = [("p", "filmes", n, False, current) for n, current in spans] + [("p", "filmes", 9, True, False)]
    got = A.title_stay(spark.createDataFrame(rows, "provider_id string, category string, n_crawls long, is_first boolean, is_current boolean"))
    # 5/6 stay longer than one crawl, half of those longer than two; the last leaves after four.
    assert [(r["n_crawls"], r["n_reached"], r["n_left"], round(r["pct_staying"], 6)) for r in got.orderBy("n_crawls").collect()] == [
        (1, 6, 1, 83.333333), (2, 4, 2, 41.666667), (3, 2, 0, 41.666667), (4, 1, 1, 0)]


def test_a_crawl_cut_short_is_flagged(spark):
    sizes = {1: 10, 2: 11, 3: 12, 5: 5, 6: 8}
    rows = [page for crawl, n in sizes.items() for page in _pages(crawl, "aaa", [f"t{i}" for i in range(n)])] + _pages(4, "bbb", "a")
    loads = spark.createDataFrame([(1, 1, DAY, DAY, None, None), (2, 5, DAY, None, None, None)], schemas.CRAWL_LOADS)
    got = A.crawl_anomalies(spark.createDataFrame(rows, schemas.LISTING_PAGES), loads).where("provider_id = 'aaa'").orderBy("crawl_id").collect()
    assert [(r["crawl_id"], r["n_listed"], r["usual"], r["is_small"], r["is_loaded"]) for r in got] == [
        (1, 10, None, False, True), (2, 11, 10, False, False), (3, 12, 10.5, False, False), (4, 0, 11, True, False),
        (5, 5, 10.5, True, False), (6, 8, 10, False, False)]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edited(pick, text, edits):
    for _ in range(edits):
        at = pick.randrange(len(text))
        text = pick.choice([text[:at] + text[at + 1:], text[:at] + pick.choice("abz") + text[at:], text[:at] + pick.choice("abz") + text[at + 1:]])
    return text


def test_keys_that_match_share_a_segment():
    pick = random.Random(1)
    for _ in range(3000):
        key = "".join(pick.choice("abcd ") for _ in range(pick.randrange(9, 90)))
        other = _edited(pick, key, pick.randrange(1, 10))
        short, long = sorted((key, other), key=len)
        if 0 < _distance(short, long) <= len(long) // 10:
            assert set(M.held_segments(short)) & set(M.sought_segments(long))


def test_long_titles_look_for_few_segments():
    pick = random.Random(3)
    key = "".join(pick.choice("abcdefgh ") for _ in range(280))
    assert len(M.held_segments(key)) < 300 and len(M.sought_segments(key)) < 4 * len(key)


def test_title_matches_by_comparing_every_pair(spark):
    pick, rows = random.Random(2), []
    for i in range(60):
        name = " ".join(pick.choice(["sombra", "farol", "céu", "janela", "estrada", "noite"]) for _ in range(pick.randrange(1, 6)))
        for _ in range(3):
            rows.append((pick.choice(["aaa", "beta", "zzz"]), pick.choice(["filmes", "series"]), pick.choice([2001, None]),
                         _edited(pick, name, pick.randrange(2)) + pick.choice(["", " 2", " 3"])))
    rows += [("aaa", "filmes", 1999, "  ÉTOILE du Nord!"), ("bbb", "filmes", 1999, "Etoile du nord"), ("bbb", "filmes", 2020, "Etoile du nord"),
             ("aaa", "filmes", 1999, None), ("aaa", "filmes", 1999, " !? "), ("bbb", "filmes", 1999, "Etoile du nord")]
    titles = sorted({r[1:] for r in rows if M.match_key(r[3] or "")}, key=repr)
    groups = {t: {t} for t in titles}
    for a, b in combinations(titles, 2):
        one, two = M.match_key(a[2]), M.match_key(b[2])
        if a[:2] == b[:2] and re.findall(r"\d+", one) == re.findall(r"\d+", two) and _distance(one, two) <= max(len(one), len(two)) // 10:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    known = {"aaa": "aaa", "bbb": "bbb", "beta": "bbb"}
    want = {t: (min((o[2] for o in g), key=str.encode), len(g), len({known[r[0]] for r in rows if r[1:] in g and r[0] in known}))
            for t, g in groups.items()}
    table = spark.createDataFrame([(i, *r[:2], r[3], r[2], *[None] * 8) for i, r in enumerate(rows)], schemas.CATALOG)
    providers = spark.createDataFrame(PROVIDERS, schemas.PROVIDERS)
    got = {(r["category"], r["release_year"], r["title"]): tuple(r)[3:] for r in M.title_matches(table, providers).collect()}
    assert got == want and want["filmes", 1999, "Etoile du nord"] == ("  ÉTOILE du Nord!", 2, 2)
    assert want["filmes", 2020, "Etoile du nord"][1] == 1
    assert M.title_matches(table.limit(0), providers).count() == 0


def test_bundles_that_nothing_beats(spark):
    offers = {"aaa": "abcd", "bbb": "ab", "ccc": "xyz", "ddd": "cde", "beta": "q"}
    rows = [(i, p, "filmes", t, *[None] * 9) for i, (p, t) in enumerate([(p, t) for p, ts in offers.items() for t in ts + ts])]
    catalog, providers = spark.createDataFrame(rows, schemas.CATALOG), spark.createDataFrame(PROVIDERS, schemas.PROVIDERS)
    got = sorted((r["monthly_fee"], r["n_titles"], r["providers"], r["n_providers"]) for r in R.service_bundles(catalog, providers).collect())
    # Gama has no fee. Alfa with Beta costs more than Alfa and offers no more; Beta with Delta costs less than Alfa with Delta.
    assert got == [(5, 2, "beta", 1), (10, 4, "alfa", 1), (20, 5, "beta,delta", 2)]
    assert R.service_bundles(catalog.limit(0), providers).collect() == []
