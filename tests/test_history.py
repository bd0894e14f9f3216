"""Loads, crawls and stored titles worked out by hand. All rows are made up for the tests."""

import datetime
import json
import random
from decimal import Decimal

import pytest

from reelscope import schemas
from reelscope.operators import history as H
from reelscope.operators import reports as R
from reelscope.plans import history, loads, reports

DAY, LATER = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 2)
SITE = "https://www.vitrine.example"
PROVIDERS = [("aaa", "alfa", Decimal("10.00"), "Alfa"), ("bbb", "beta", Decimal("5.00"), None)]
# Crawl 1 was loaded twice; its second load came after that of crawl 2, and one more broke off.
LOADS = [(1, 1, DAY, DAY, 11, 20), (2, 2, DAY, DAY, 21, 30), (3, 1, DAY, DAY, 31, 40), (4, 3, DAY, None, None, None), (5, 2, DAY, DAY, None, None)]


def _row(i, provider, title, category="filmes", year=2001, score=None, votes=None, url=None, rating=None, minutes=None):
    return (i, provider, category, title, year, None, minutes, score, votes, rating, None, url, DAY)


CATALOG = [_row(5, "aaa", "Luz", rating="14"), _row(11, "aaa", "Luz", url=f"{SITE}/luz"), _row(12, "beta", " LUZ ", votes=2000, score=7.0),
           _row(21, "aaa", "Mar", "series", votes=2000, score=8.0, rating="14"), _row(22, "bbb", "Luz", votes=5000, score=6.5),
           _row(23, "aaa", "Rio", votes=1500, score=7.5), _row(31, "aaa", "luz", url=f"{SITE}/luz", rating="L"), _row(32, "zzz", "Luz")]


def _listing(edges):
    return json.dumps({"data": {"popularTitles": {"edges": [{"node": {"content": {"title": p, "fullPath": p}}} for p in edges]}}})


def _detail(**content):
    return json.dumps({"data": {"urlV2": {"heading1": content.pop("title", "T"), "node": {"content": content}}}})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "catalog": CATALOG, "providers": PROVIDERS, "crawl_loads": LOADS,
        "listing_pages": [(1, "aaa", "filmes", 0, DAY, _listing(["/luz", "/mar", "/rio", "/luz", "/nix"])), (3, "aaa", "filmes", 0, LATER, "{")],
        "title_details": [(1, "/luz", DAY, _detail()), (1, "/luz", LATER, _detail()), (1, "/mar", DAY, "not json"), (1, "/rio", DAY, _detail(title="x" * 201))],
        "grid_pages": [], "title_pages": [(4, f"{SITE}/luz", DAY, "<p>x</p>")]}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_rows_are_traced_to_their_latest_load(spark, tables):
    got = _rows(history.trace_catalog_rows(spark, tables), "id", "load_id", "crawl_id", "detail_fetched_at")
    assert got == sorted([(5, None, None, None), (11, 1, 1, LATER), (12, 1, 1, None), (21, 2, 2, None), (22, 2, 2, None), (23, 2, 2, None),
                          (31, 3, 1, LATER), (32, 3, 1, None)], key=repr)


def test_load_history_compares_with_the_load_before(spark, tables):
    got = _rows(history.load_history(spark, tables), "load_id", "provider", "n_titles", "n_films", "n_series", "avg_score", "titles_change")
    assert got == sorted([(1, "alfa", 1, 1, 0, None, None), (2, "alfa", 2, 1, 1, 7.75, 1), (2, "beta", 1, 1, 0, 6.5, None),
                          (3, "alfa", 1, 1, 0, None, -1)], key=repr)


def test_crawl_losses(spark, tables):
    got = _rows(history.crawl_losses(spark, tables), "crawl_id", "n_listed", "n_answered", "n_usable", "n_valid", "pct_valid")
    assert got == [(1, 5, 4, 3, 2, 40.0), (3, 0, 0, 0, 0, None)]


def test_pending_crawls(spark, tables):
    got = _rows(loads.pending_crawls(spark, tables), "crawl_id", "n_listing_pages", "n_title_details", "n_title_pages", "first_fetched_at")
    assert got == [(3, 1, 0, 0, LATER), (4, 0, 0, 1, DAY)]


def test_titles_count_once_with_their_latest_values(spark, tables):
    got = _rows(loads.title_dedup_view(spark, tables), "provider_id", "category", "title_key", "id", "title")
    assert got == [("aaa", "filmes", "luz", 31, "luz"), ("aaa", "filmes", "rio", 23, "Rio"), ("aaa", "series", "mar", 21, "Mar"),
                   ("bbb", "filmes", "luz", 22, "Luz"), ("zzz", "filmes", "luz", 32, "Luz")]


def test_pairs_and_age_ratings(spark, tables):
    pairs = _rows(reports.subscription_pairs(spark, tables), "provider_a", "provider_b", "n_titles_a", "n_titles_b", "n_shared", "n_titles",
                  "pct_shared", "monthly_fee", "cost_per_title")
    assert pairs == [("alfa", "beta", 4, 1, 1, 4, 25.0, Decimal("15.00"), 3.75)]
    assert _rows(reports.age_rating_profile(spark, tables), "provider", "age_rating", "n_titles", "pct_titles") == [
        ("alfa", "14", 2, 40.0), ("alfa", "L", 1, 20.0), ("alfa", None, 2, 40.0), ("beta", None, 1, 100.0)]


def test_only_the_latest_load_of_a_crawl_stays(spark):
    rows, recorded = spark.createDataFrame(CATALOG, schemas.CATALOG), spark.createDataFrame(LOADS, schemas.CRAWL_LOADS)
    kept = H.latest_loads(rows, recorded)
    # Load 5 repeats crawl 2 without any row, so load 2 stays.
    assert [r["id"] for r in kept.orderBy("id").collect()] == [5, 21, 22, 23, 31, 32]
    assert H.latest_loads(kept, recorded).count() == 6


def test_few_votes_pull_a_score_to_the_mean(spark, tables):
    got = loads.top_titles(spark, tables).orderBy("provider", "rank").collect()
    mean = (8.0 + 7.5 + 6.5) / 3
    want = [("alfa", 1, "mar", (2000 * 8.0 + 1000 * mean) / 3000), ("alfa", 2, "rio", (1500 * 7.5 + 1000 * mean) / 2500),
            ("beta", 1, "luz", (5000 * 6.5 + 1000 * mean) / 6000)]
    assert [(r["provider"], r["rank"], r["title_key"], round(r["weighted_score"], 9)) for r in got] == [(*w[:3], round(w[3], 9)) for w in want]
    assert {r["decade"] for r in got} == {"y2000s"}
    one = R.top_titles(loads.title_dedup_view(spark, tables), spark.createDataFrame(PROVIDERS, schemas.PROVIDERS), n=1)
    assert one.count() == 2


def test_quartiles_from_summaries_of_loads(spark):
    pick = random.Random(4)
    values = {i: round(min(10.0, abs(pick.gauss(6, 2))), 1) for i in range(11, 15011)}
    rows = spark.createDataFrame([_row(i, "aaa", "t", score=v, minutes=i % 90) for i, v in values.items()], schemas.CATALOG)
    recorded = spark.createDataFrame([(n, n, DAY, DAY, 11 + 5000 * n, 5010 + 5000 * n) for n in range(3)], schemas.CRAWL_LOADS)
    summaries, providers = H.score_summaries(rows, recorded), spark.createDataFrame(PROVIDERS, schemas.PROVIDERS)

    def check(found, ids):
        held = sorted(values[i] for i in ids)
        assert found["n_values"] == len(held)
        for name, p in H.QUANTILES:
            assert found[name] in held and sum(v < found[name] for v in held) <= (p + 0.01) * len(held)
            assert sum(v <= found[name] for v in held) >= (p - 0.01) * len(held)

    for r in H.score_quantiles(summaries, providers).where("measure = 'imdb_score'").collect():
        check(r, [i for i in values if r["load_id"] is None or (i - 11) // 5000 == r["load_id"]])
    two = H.score_quantiles(summaries.where("load_id > 0"), providers).where("measure = 'imdb_score' and load_id is null")
    check(two.first(), [i for i in values if i >= 5011])


def test_sources_are_compared_field_by_field(spark):
    api = spark.createDataFrame([(1, "aaa", "filmes", "Luz", 2001, 90, 7.5, 1200, "", None, "u1")] * 2 + [
        (1, "aaa", "filmes", "Mar", None, 60, None, None, "14", "s", "u2"), (2, "aaa", "filmes", "Rio", 1999, 60, None, None, "14", "s", "u1")],
        "crawl_id long, provider_id string, category string, title string, release_year int, runtime_min int, imdb_score double, "
        "imdb_votes int, age_rating string, synopsis string, url string")
    web = spark.createDataFrame([(1, "alfa", "filmes", " Luz ", "(2002)", "1h 30min", "7.5 (1.2k)", "14", "None", "u1"),
                                 (1, "alfa", "filmes", None, None, None, None, None, None, "u2"), (2, "alfa", "filmes", *[None] * 6, "u3")],
                                "crawl_id long, provider string, category string, title string, year_text string, runtime_text string, "
                                "rating_text string, age_rating string, synopsis string, url string")
    got = {r["field"]: tuple(r)[2:] for r in H.source_agreement(api, web, spark.createDataFrame(PROVIDERS, schemas.PROVIDERS)).collect()}
    # Titles, then equal, different, only in the API, only on the page, in neither.
    assert got == {"title": (2, 1, 0, 1, 0, 0), "release_year": (2, 0, 1, 0, 0, 1), "runtime_text": (2, 1, 0, 1, 0, 0),
                   "runtime_min": (2, 1, 0, 1, 0, 0), "imdb_score": (2, 1, 0, 0, 0, 1), "imdb_votes": (2, 1, 0, 0, 0, 1),
                   "age_rating": (2, 0, 0, 1, 1, 0), "synopsis": (2, 0, 0, 1, 0, 1)}
