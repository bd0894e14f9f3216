"""Loads, ids and parsers on unusual input. All rows here are made up for the tests."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.operators import cleanse as C
from reelscope.operators import extract as X
from reelscope.operators import html as H
from reelscope.operators import validate as V
from reelscope.plans import ingest as I
from reelscope.sources.store import CatalogStore
from reelscope.sources.tables import Tables
from reelscope.streaming import ingest as S


def test_ids_do_not_depend_on_how_files_are_split(spark):
    conf, names = spark.conf, ("spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes")
    before = [conf.get(n, None) for n in names]
    try:
        conf.set(names[1], "1")
        conf.set(names[0], "2")
        numbered = V.assign_ids(spark.range(40000).select(F.col("id").alias("x")).repartition(13), 7)
        conf.set(names[0], "12")
        got = numbered.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("x"), F.min("id"), F.max("id")).first()
    finally:
        for name, value in zip(names, before):
            conf.unset(name) if value is None else conf.set(name, value)
    assert tuple(got) == (40000, 40000, 40000, 8, 40007)


def _items(spark, sf):
    return Tables(spark, sf).api_items().limit(50)


def test_equal_items_append_twice_and_a_retry_once(spark, sf0001):
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    items = _items(spark, sf0001)
    once = I.append_items(spark, items, store).count()
    assert I.append_items(spark, items, store).count() == 2 * once
    I.append_items(spark, items, store, batch_id="retried")
    assert I.append_items(spark, items, store, batch_id="retried").count() == 3 * once
    ids = store.read_catalog().agg(F.count("*"), F.countDistinct("id")).first()
    assert ids[0] == ids[1]


def test_a_load_that_stops_before_its_mark_repeats_no_id(spark, sf0001):
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    I.append_items(spark, _items(spark, sf0001).limit(3), store, batch_id="a")
    mark = store.write_load
    rows = V.validate_rows(C.clean_api_items(_items(spark, sf0001)))

    def stops(numbered, batch_id):
        numbered.select(*schemas.CATALOG_COLUMNS).write.mode("overwrite").parquet(store.load_path(batch_id))
        raise InterruptedError

    store.write_load = stops
    with pytest.raises(InterruptedError):
        I.store_load(spark, I.LoadRows(rows), store, "a")
    store.write_load = mark
    I.append_items(spark, _items(spark, sf0001), store, batch_id="b")
    ids = store.read_catalog().agg(F.count("*"), F.countDistinct("id")).first()
    assert ids[0] == ids[1] > 50


def test_two_streams_on_one_store(spark, sf0001):
    tables, store = Tables(spark, sf0001), CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    landings = {}
    for name, items in (("api", tables.api_items()), ("web", tables.html_items())):
        landings[name] = tempfile.mkdtemp(prefix=f"{name}-")
        items.repartition(2).write.mode("overwrite").parquet(landings[name])
    checkpoints = {name: tempfile.mkdtemp(prefix="ckpt-") for name in landings}
    for _ in range(2):
        running = [S.api_item_stream(spark, landings["api"], store, checkpoints["api"]),
                   S.html_item_stream(spark, landings["web"], tables.providers(), store, checkpoints["web"])]
        for query in running:
            query.awaitTermination()
        for name, items in (("api", tables.api_items()), ("web", tables.html_items())):
            items.limit(20).write.mode("append").parquet(landings[name])
    ids = store.read_catalog().agg(F.count("*"), F.countDistinct("id")).first()
    assert ids[0] == ids[1]
    expected = V.split_valid(V.validate_rows(C.clean_html_items(tables.html_items(), tables.providers())))[0]
    assert S.read_stream_loads(store, "html_items").count() >= expected.count()


def _page(edges):
    return json.dumps({"data": {"popularTitles": {"edges": edges}}})


def test_listing_pages_are_read_strictly_edge_by_edge(spark):
    good = {"node": {"id": "n", "content": {"title": "Luz", "fullPath": "/br/filme/luz"}}}
    bodies = {
        0: _page(["text", good, {"node": {"content": {"fullPath": 123}}}, {"node": {"content": {"fullPath": {}}}},
                  {"node": None}, None]),
        40: _page([good]) + " trailing text",
        80: _page([good]).replace('"', "'"),
        120: _page([good])[:-1] + ', "data": ' + json.dumps(json.loads(_page([good, good]))["data"]) + "}",
    }
    pages = spark.createDataFrame([(1, "p", "filmes", at, body) for at, body in bodies.items()],
                                  "crawl_id long, provider_id string, category string, page_offset int, body string"
                                  ).withColumn("fetched_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    got = sorted((r["page_offset"], r["edge_index"], r["path"], r["node_id"], r["title"])
                 for r in X.explode_listings(pages).collect())
    assert got == [(0, 1, "/br/filme/luz", "n", "Luz"), (120, 0, "/br/filme/luz", "n", "Luz"),
                   (120, 1, "/br/filme/luz", "n", "Luz")]


def test_rejected_details_know_invalid_json(spark):
    fine = '{"data": {"urlV2": {"heading1": "a"}}}'
    rows = [(1, "/fine", fine), (1, "/after", fine + "}"), (1, "/two", fine + "," + fine),
            (1, "/twice", '{"data": {}, "data": {}}'), (1, "/empty", ""), (1, "/bracket", fine + "] x"),
            (1, "/closed", fine + "]"), (1, "/list", fine + ",1]")]
    details = (spark.createDataFrame(rows, "crawl_id long, path string, body string")
               .withColumn("fetched_at", F.lit("2025-01-01").cast("timestamp_ntz")))
    got = {r["path"]: r["reason"] for r in X.rejected_details(details).collect()}
    assert got == {"/after": "invalid_json", "/two": "invalid_json", "/empty": "invalid_json", "/bracket": "invalid_json", "/closed": "invalid_json", "/list": "invalid_json"}


def test_bad_web_text_gives_null(spark):
    rows = [("999999999999999999h 5min", "(2019\n)", "7.5\n (1k)"), ("2h 999999999999999999999min", "(20 19)", "7 (1\nk)"),
            ("2h 30min", "(2019)", "7.5 (1k)")]
    df = spark.createDataFrame(rows, "runtime_text string, year_text string, rating_text string")
    out = C.expand_votes(C.split_ratings(C.parse_years(C.parse_runtimes(df, bare_hours=True))))
    got = {r["runtime_text"]: (r["runtime_min"], r["release_year"], r["imdb_score"], r["imdb_votes"]) for r in out.collect()}
    assert got == {rows[0][0]: (None, None, None, 1000), rows[1][0]: (None, None, 7.0, None), rows[2][0]: (150, 2019, 7.5, 1000)}


def test_html_text_nodes_attributes_and_links():
    page = '<h1 class="title-detail-hero__details__title">Love < 3 days</h1>'
    assert H.page_fields(page)["title"] == "Love < 3 days"
    grid = "".join(f'<div class="title-list-grid__item">{a}</div>' for a in (
        '<a href="/first" href="/second">a</a>', '<a href="http://[bad">b</a>', '<a href="/c">c</a>'))
    assert H.grid_links(grid, "https://x.example/list") == [(0, "https://x.example/first"), (2, "https://x.example/c")]
