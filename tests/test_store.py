import datetime
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalize
from reelscope import schemas
from reelscope.operators import cleanse as C
from reelscope.operators import validate as V
from reelscope.operators.repair import stated_minutes
from reelscope.plans import ingest as I
from reelscope.plans.loads import ARCHIVES
from reelscope.sources.store import ID_RANGE, CatalogStore, append_catalog, init_tables
from reelscope.sources.tables import Tables
from reelscope.streaming import ingest as S
from test_extract import GRID, TITLE_PAGE


def _store(spark, tables):
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write_load(Tables(spark, tables).catalog(), "base")
    return store


def test_init_tables_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="ns-")
    ns = "ns_" + uuid.uuid4().hex[:8]
    providers = Tables(spark, sf001).providers()
    init_tables(spark, root, providers, ns)
    back = init_tables(spark, root, providers, ns)
    assert normalize(back.collect()) == normalize(providers.collect())
    assert spark.table(f"{ns}.catalog").count() == 0
    assert spark.table(f"{ns}.catalog").schema == schemas.CATALOG


def test_append_catalog_and_rerun(spark, sf001):
    t = Tables(spark, sf001)
    store = _store(spark, sf001)
    old = t.catalog().count()
    first = I.append_items(spark, t.api_items(), store, batch_id="b1")
    valid = V.split_valid(V.validate_rows(C.clean_api_items(t.api_items())))[0].count()
    assert first.count() == old + valid
    again = I.append_items(spark, t.api_items(), store, batch_id="b1")
    assert again.count() == old + valid
    ids = again.agg(F.countDistinct("id"), F.count("*")).first()
    assert ids[0] == ids[1]
    appended = store.read_load("b1")
    assert appended.agg(F.min("id")).first()[0] > t.catalog().agg(F.max("id")).first()[0]
    empty = append_catalog(appended.limit(0), store, "empty")
    assert empty.count() == old + valid


def test_api_catalog_ingest_quarantines_and_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    store = _store(spark, sf001)
    rows = I.api_catalog_ingest(spark, t.listing_pages(), t.title_details(), store)
    n = rows.count()
    expected = I.api_rows(t.listing_pages(), t.title_details()).valid
    cols = schemas.CATALOG_ROW_COLUMNS[:-1]
    assert normalize(rows.select(*cols).collect()) == normalize(expected.select(*cols).collect())
    assert store.read_quarantine("rejected_responses").count() == I.X.rejected_details(t.title_details()).count()
    I.api_catalog_ingest(spark, t.listing_pages(), t.title_details(), store)
    assert store.read_catalog().count() == t.catalog().count() + n


def test_stream_restart_no_loss_no_duplicates(spark, sf001):
    items = Tables(spark, sf001).api_items()
    staged = tempfile.mkdtemp(prefix="parts-")
    items.repartitionByRange(6, "emitted_at").write.mode("overwrite").parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    store = _store(spark, sf001)
    for p in parts[:3]:
        shutil.copy(os.path.join(staged, p), landing)
    S.api_item_stream(spark, landing, store, checkpoint, 1).awaitTermination()
    for p in parts[3:]:
        shutil.copy(os.path.join(staged, p), landing)
    S.api_item_stream(spark, landing, store, checkpoint, 2).awaitTermination()
    S.api_item_stream(spark, landing, store, checkpoint, 2).awaitTermination()
    got = S.read_stream_loads(store, "api_items")
    expected = V.split_valid(V.validate_rows(C.clean_api_items(items)))[0]
    cols = schemas.CATALOG_ROW_COLUMNS[:-1]
    assert normalize(got.select(*cols).collect()) == normalize(expected.select(*cols).collect())
    ids = got.agg(F.countDistinct("id"), F.count("*"), F.min("id")).first()
    assert ids[0] == ids[1] and ids[2] > Tables(spark, sf001).catalog().agg(F.max("id")).first()[0]


def test_stream_replayed_batch_replaces_itself(spark, sf001):
    """Running a micro-batch's body twice for the same batch id leaves one copy."""
    items = Tables(spark, sf001).html_items()
    store = _store(spark, sf001)
    providers = Tables(spark, sf001).providers()
    rows = V.split_valid(V.validate_rows(C.clean_html_items(items, providers)))[0]
    for _ in range(2):
        store.write_load(V.assign_ids(rows.select(*schemas.CATALOG_ROW_COLUMNS), 10 ** 9), "html_items-0000000000")
    assert S.read_stream_loads(store, "html_items").count() == rows.count()


def test_loads_are_numbered_above_rows_copied_in(spark):
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.max_id() == 0

    def rows(*ids):
        return spark.createDataFrame([(i, "p", "filmes") + (None,) * 10 for i in ids], schemas.CATALOG)

    rows(5, 7 * ID_RANGE + 50).write.parquet(f"{store.catalog_path}/copied-in")
    first = store.reserve_ids("a")
    assert first == 8 * ID_RANGE == store.reserve_ids("a")
    store.write_load(rows(first + 1), "a")
    store.write_load(rows(20 * ID_RANGE + 3), "numbered-elsewhere")
    assert store.reserve_ids("b") == 21 * ID_RANGE
    assert store.max_id() == 20 * ID_RANGE + 3 and store.read_catalog().count() == 4


def _rows(df):
    return sorted((tuple(r) for r in df.select(*schemas.CATALOG_ROW_COLUMNS[:-1]).collect()), key=lambda r: r[-1])


def test_html_catalog_ingest_rows(spark):
    """Rows worked out by hand from made-up pages; the second link leads to an error page."""
    day, site = datetime.datetime(2025, 1, 1), "https://site.example/br"
    later = day + datetime.timedelta(days=1)
    grid = spark.createDataFrame([(1, "novavista", "filmes", f"{site}/provedor/x/filmes", 1, day, GRID)], schemas.GRID_PAGES)
    titles = spark.createDataFrame([(1, f"{site}/filme/um", day, "<p>Access denied</p>"), (1, f"{site}/filme/um", later, TITLE_PAGE),
                                    (1, f"{site}/provedor/x/filme/dois?x=1&y=2", day, "<p>Access denied</p>"),
                                    (2, f"{site}/provedor/quatro", day, TITLE_PAGE)], schemas.TITLE_PAGES)
    providers = spark.createDataFrame([("nvs", "novavista", None, "NovaVista")], schemas.PROVIDERS)
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    expected = [("nvs", "filmes", "Sombra & Luz", 2024, "1h 58min", 118, 8.4, 1_900_000, "14", "Primeira linha", f"{site}/filme/um"),
                ("nvs", "filmes", *[None] * 8, f"{site}/provedor/x/filme/dois?x=1&y=2")]
    for _ in range(2):
        assert _rows(I.html_catalog_ingest(spark, grid, titles, providers, store)) == expected
    assert store.read_catalog().count() == 2


def test_html_item_stream_rows_over_a_restart(spark):
    """Made-up items; the second arrives after the stream has stopped."""
    day = datetime.datetime(2025, 1, 1)
    items = [("novavista", "filmes", " Alfa\n", "(2019)", "1h 5min", "7.5 (1.2k)", " 14 ", "None", "u1", day),
             ("unknown-slug", "series", "None", "()", "1h", "6,4 (2 mil)", "", "\tsyn ", "u2", day)]
    providers = spark.createDataFrame([("nvs", "novavista", None, "NovaVista")], schemas.PROVIDERS)
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="store-"))
    landing, checkpoint = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ckpt-")
    for item in [[items[0]], [items[1]], []]:
        if item:
            spark.createDataFrame(item, schemas.HTML_ITEMS).coalesce(1).write.mode("append").parquet(landing)
        S.html_item_stream(spark, landing, providers, store, checkpoint).awaitTermination()
    assert _rows(S.read_stream_loads(store, "html_items")) == [
        ("nvs", "filmes", "Alfa", 2019, "1h 5min", 65, 7.5, 1200, "14", None, "u1"),
        ("unknown-slug", "series", None, None, "1h", None, None, None, "", "syn", "u2")]


def test_new_crawls_are_loaded_once(spark, sf001):
    """A second run appends nothing; a crawl that is new in the archive is then loaded alone."""
    t, store = Tables(spark, sf001), _store(spark, sf001)
    archives = {name: t.read(name) for name in ARCHIVES}
    crawls = sorted(r[0] for r in archives["listing_pages"].select("crawl_id").distinct().collect())
    before = store.max_id()

    def load(*known):
        held = {name: df.where(F.col("crawl_id").isin(*known)) for name, df in archives.items()}
        return I.new_crawl_ingest(spark, held, t.providers(), store)

    first = load(crawls[0])
    api = I.api_rows(archives["listing_pages"], archives["title_details"]).valid
    web = I.html_rows(archives["grid_pages"], archives["title_pages"], t.providers()).valid
    assert load(crawls[0]).count() == 0
    second = load(*crawls)
    assert {r[0] for r in first.select("crawl_id").distinct().collect()} == {crawls[0]}
    assert crawls[0] not in {r[0] for r in second.select("crawl_id").distinct().collect()}
    both = first.unionByName(second)
    assert both.count() == api.count() + web.count() == both.select("id").distinct().count()
    assert both.agg(F.min("id")).first()[0] > before
    loads = store.read_crawl_loads()
    inside = both.alias("r").join(loads.alias("l"), F.expr("r.id between l.first_id and l.last_id"))
    assert inside.where("r.crawl_id = l.crawl_id").count() == inside.count() == both.count()


def test_repair_replaces_the_catalog_and_keeps_its_loads(spark, sf001):
    store, providers = _store(spark, sf001), Tables(spark, sf001).providers()
    store.write_load(Tables(spark, sf001).catalog().limit(0), "empty")
    want = duck(sf001).execute(I.REPAIR_CATALOG_SQL).fetchall()
    old = store.catalog_path
    assert normalize(I.repair_catalog(store, providers).collect()) == normalize(want)
    assert store.catalog_path != old and store.read_load("base").count() == len(want)
    assert store.read_load("empty").count() == 0 and spark.read.parquet(f"{old}/batch-base").count() == len(want)
    assert normalize(I.repair_catalog(store, providers).collect()) == normalize(want)

    def disturbed(rows):
        store.write_load(Tables(spark, sf001).catalog().limit(1), "meanwhile")
        return rows

    with pytest.raises(RuntimeError):
        store.replace_catalog(disturbed)
    assert store.read_catalog().count() == len(want) + 1


def test_stated_minutes(spark):
    texts = {"2h 30min": 150, "2h": 120, "0min": 0, "45min": 45, "2h  30min": None, "2H": None, " 2h": None, "2h\n": None,
             "": None, None: None, "99999999999999999999h": None, "35791395h": None, "2h30min": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", stated_minutes(F.col("t")).alias("m")).collect()
    assert {r["t"]: r["m"] for r in rows} == texts


def test_a_registered_table_follows_the_repaired_catalog(spark, sf0001):
    root, ns = tempfile.mkdtemp(prefix="ns-"), "ns_" + uuid.uuid4().hex[:8]
    t = Tables(spark, sf0001)
    init_tables(spark, root, t.providers(), ns)
    store = CatalogStore(spark, root, ns)
    store.write_load(t.catalog(), "base")
    repaired = I.repair_catalog(store, t.providers())
    assert normalize(spark.table(f"{ns}.catalog").collect()) == normalize(repaired.collect())
