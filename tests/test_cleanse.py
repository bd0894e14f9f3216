import datetime

from pyspark.sql import types as T

from reelscope import schemas
from reelscope.operators import cleanse as C
from reelscope.operators import validate as V


def _one_col(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_format_runtimes(spark):
    mins = [150, 120, 45, 0, -5, 1440, None, 61, -60]
    out = C.format_runtimes(_one_col(spark, mins, "runtime_min", "int")).collect()
    assert [r["runtime_text"] for r in out] == ["2h 30min", "2h", "45min", "0min", "55min", "24h", None,
                                                "1h 1min", "0min"]


def test_parse_runtimes_rules(spark):
    cases = {"2h 30min": 150, "45min": 45, "1hmin": 60, "1 h 5min": 5, "1h": None, "1h 5 min": None,
             "90 minutos": None, "1h30": None, " \t2h 8min\n": 128, "None": None, "": None, "2H 5MIN": None,
             "x 3h  7min y": 187}
    out = C.parse_runtimes(_one_col(spark, list(cases), "runtime_text")).collect()
    got = {r["runtime_text"]: r["runtime_min"] for r in out}
    assert got == cases


def test_parse_runtimes_bare_hours_inverts_format(spark):
    mins = list(range(0, 400, 7)) + [60, 120, 1440]
    df = C.format_runtimes(_one_col(spark, mins, "runtime_min", "int"))
    back = C.parse_runtimes(df.drop("runtime_min"), bare_hours=True).collect()
    assert [r["runtime_min"] for r in back] == mins


def test_parse_years(spark):
    cases = {"(2019)": 2019, "2019": 2019, " (2015)\n": 2015, "()": None, "(n/a)": None, "(2O19)": None,
             None: None, "(20 19)": None, "( 2019)": None, "-5": -5, "(99999999999)": None, " None ": None}
    out = C.parse_years(_one_col(spark, list(cases), "year_text")).collect()
    assert {r["year_text"]: r["release_year"] for r in out} == cases


def test_split_ratings(spark):
    cases = {"7.5 (120k)": (7.5, "120k"), "7.5": (7.5, None), "7,5 (1k)": (None, "1k"), "(12k)": (None, "12k"),
             "": (None, None), None: (None, None), " None ": (None, None), "8 ( )": (8.0, None),
             "6.4 (2 mil)": (6.4, "2 mil"), "1.5d (3)": (None, "3"), "a (b (c) d)": (None, "b (c"),
             "\t9.1 (42)\n": (9.1, "42")}
    out = C.split_ratings(_one_col(spark, list(cases), "rating_text")).collect()
    assert {r["rating_text"]: (r["imdb_score"], r["votes_text"]) for r in out} == cases


def test_expand_votes(spark):
    cases = {"(10k)": 10000, "(2K)": 2000, "(1.5m)": 1500000, "(32.3k)": 32299, "(123)": 123, "(1,5k)": None,
             "(2 mil)": None, "7.0": None, "( 4.1m )": 4099999, "(5000000k)": None, "(12.7)": 12, "(-3k)": -3000}
    out = C.expand_votes(_one_col(spark, [f"7.0 {k}" if k.startswith("(") else k for k in cases],
                                  "rating_text")).collect()
    got = {r["rating_text"].removeprefix("7.0 "): r["imdb_votes"] for r in out}
    assert got == cases


def test_expand_votes_exact(spark):
    out = C.expand_votes(_one_col(spark, ["1 (32.3k)", "1 (4.1m)"], "rating_text"), exact=True).collect()
    assert [r["imdb_votes"] for r in out] == [32300, 4100000]


def test_strip_text_and_idempotence(spark):
    values = [" None ", "\n Alfa ", "", "   ", None, "a  b", " x ", "None", "\x1cy\x1f"]
    df = spark.createDataFrame([(v, v) for v in values], "title string, url string")
    once = C.strip_text(df)
    got = [(r["title"], r["url"]) for r in once.collect()]
    assert [g[0] for g in got] == [None, "Alfa", "", "", None, "a  b", "x", None, "y"]
    assert [g[1] for g in got] == values
    assert once.collect() == C.strip_text(once).collect()


def test_blank_to_null(spark, sf001):
    items = spark.read.schema(schemas.API_ITEMS).parquet(f"{sf001}/api_items.parquet")
    once = C.blank_to_null(items)
    assert once.schema == items.schema
    assert once.collect() == C.blank_to_null(once).collect()
    df = spark.createDataFrame([("", " ", "None", 1)], "a string, b string, c string, n int")
    assert tuple(C.blank_to_null(df).first()) == (None, " ", "None", 1)


def test_clean_api_items(spark):
    at = datetime.datetime(2025, 3, 1, 10, 20, 30, 999)
    items = spark.createDataFrame(
        [("nvs", "filmes", "", 2020, 95, 7.1, 100, "", "s", "u", datetime.datetime(2025, 1, 1))],
        schemas.API_ITEMS)
    row = C.clean_api_items(items, at).first()
    assert row["runtime_text"] == "1h 35min" and row["title"] is None and row["age_rating"] is None
    assert row["extracted_at"] == datetime.datetime(2025, 3, 1, 10, 20, 30)
    assert C.clean_api_items(items, at).columns == schemas.CATALOG_ROW_COLUMNS


def test_batch_stamp_is_shared_and_whole_seconds(spark, sf001):
    items = spark.read.schema(schemas.API_ITEMS).parquet(f"{sf001}/api_items.parquet").repartition(5)
    stamps = C.stamp_batch(items).select("extracted_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0].microsecond == 0


def test_clean_html_items(spark):
    # Made-up web items covering slug mapping, an unknown slug and dirty text.
    items = spark.createDataFrame(
        [("novavista", "filmes", " Alfa\n", "(2019)", "1h 5min", "7.5 (1.2k)", " 14 ", "None", "u1",
          datetime.datetime(2025, 1, 1)),
         ("unknown-slug", "series", "None", "()", "1h", "6,4 (2 mil)", "", "\tsyn ", "u2",
          datetime.datetime(2025, 1, 2))], schemas.HTML_ITEMS)
    providers = spark.createDataFrame([("nvs", "novavista", None, "NovaVista")], schemas.PROVIDERS)
    rows = C.clean_html_items(items, providers).orderBy("url").collect()
    a, b = rows
    assert (a["provider_id"], a["title"], a["release_year"], a["runtime_min"], a["imdb_score"],
            a["imdb_votes"], a["age_rating"], a["synopsis"]) == ("nvs", "Alfa", 2019, 65, 7.5, 1200, "14", None)
    assert (b["provider_id"], b["title"], b["release_year"], b["runtime_text"], b["runtime_min"],
            b["imdb_score"], b["imdb_votes"], b["age_rating"], b["synopsis"]) == \
        ("unknown-slug", None, None, "1h", None, None, None, "", "syn")


def test_web_parsing_has_no_python(spark, sf001):
    from reelscope.plans import items
    plan = items.clean_html_items(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_validate_rows(spark):
    long = "x" * 201
    rows = [(None, None, "t", None, "r" * 51, None, None, None, "a" * 21, None, "u" * 501, None),
            ("p", "filmes", long, None, None, None, None, None, None, None, None, None),
            ("p" * 50, "c" * 20, "é" * 200, None, None, None, None, None, None, None, "u", None)]
    df = spark.createDataFrame(rows, schemas.CATALOG_ROW)
    got = [r["violations"] for r in V.validate_rows(df).collect()]
    assert got == [["provider_id_null", "category_null", "runtime_text_length", "age_rating_length",
                    "url_length"], ["title_length"], []]


def test_assign_ids_dense_unique_above(spark, sf001):
    items = spark.read.schema(schemas.API_ITEMS).parquet(f"{sf001}/api_items.parquet").repartition(7)
    staged = C.clean_api_items(items)
    out = V.assign_ids(staged, 1000)
    ids = [r["id"] for r in out.select("id").collect()]
    assert sorted(ids) == list(range(1001, 1001 + items.count()))
    empty = V.assign_ids(staged.limit(0), 5)
    assert empty.count() == 0


def test_union_item_sources_is_a_bag(spark):
    a = spark.createDataFrame([("p", "filmes")] * 2, "provider_id string, category string")
    b = spark.createDataFrame([("p", "filmes")], "category string, provider_id string")
    assert C.union_item_sources(a, b).count() == 3
    assert isinstance(C.union_item_sources(a, b).schema["category"].dataType, T.StringType)
