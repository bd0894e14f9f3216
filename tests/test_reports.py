import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalize
from reelscope import schemas
from reelscope.operators import reports as R
from reelscope.plans import reports as P

REPORTS = ["catalog_size", "catalog_quality", "catalog_recency", "decade_histogram", "cost_benefit",
           "runtime_profile", "title_reach", "with_title_reach", "exclusivity", "with_provider",
           "with_display_names", "read_catalog"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    got = getattr(P, name)(spark, tables).collect()
    want = duck(tables).execute(getattr(P, name.upper() + "_SQL")).fetchall()
    assert normalize(got) == normalize(want)


def test_report_columns(spark, sf001):
    rs = P.ReportSet.from_tables(spark, sf001)
    assert rs.size().columns == ["provider", "monthly_fee", "n_titles", "n_films", "n_series",
                                 "pct_films", "pct_series"]
    assert rs.quality().columns == ["provider", "avg_score", "n_7plus", "n_8plus", "pct_7plus", "pct_8plus"]
    assert rs.recency().columns == ["provider", "avg_year", "n_last5", "n_last2", "pct_last5", "pct_last2"]
    assert rs.cost().columns == ["provider", "monthly_fee", "n_titles", "cost_per_title", "n_7plus",
                                 "cost_per_7plus", "cost_per_film", "cost_per_series"]
    assert rs.runtime().columns == ["provider", "avg_film_min", "avg_episode_min", "n_short", "n_medium",
                                    "n_long"]
    assert rs.exclusivity().columns == ["provider", "n_exclusive", "n_titles", "pct_exclusive"]


def _row(i, pid, cat, title, year, runtime, score, votes):
    return (i, pid, cat, title, year, None, runtime, score, votes, None, None, None,
            datetime.datetime(2025, 5, 1, 12, 0, 0))


@pytest.fixture(scope="module")
def boundary(spark):
    """Ten rows built to sit on every threshold of the reports (made up for the test)."""
    rows = [
        _row(1, "aaa", "filmes", "Alfa", 2020, 90, 7.0, 1001),
        _row(2, "aaa", "filmes", "Alfa", 2019, 120, 8.0, 1000),
        _row(3, "aaa", "series", "Beta", 2023, 45, None, 5000),
        _row(4, "aaa", "outro", None, None, None, 6.5, None),
        _row(5, "bbb", "filmes", "Alfa", 1979, 121, 9.9, 2000),
        _row(6, "bbb", "filmes", "alfa", 1980, 89, 7.95, 3000),
        _row(7, "bbb", "series", "Gama", 2027, 30, 6.0, 1500),
        _row(8, "zzz", "filmes", "Gama", 2000, 100, 5.0, 9999),
        _row(9, "bbb-slug", "filmes", "Delta", 2010, 95, 7.0, 2000),
        _row(10, "ccc", "series", "Eps", 2005, 50, 8.1, 1200),
    ]
    catalog = spark.createDataFrame(rows, schemas.CATALOG)
    providers = spark.createDataFrame(
        [("aaa", "alfa-tv", Decimal("20.90"), "Alfa TV"),
         ("bbb", "bbb-slug", Decimal("0.00"), None),
         ("ccc", "cee", None, "Cee"),
         ("ddd", "no-rows", Decimal("9.99"), "None Here")], schemas.PROVIDERS)
    return P.ReportSet(catalog, providers, as_of_year=2025)


def _by_provider(df):
    return {r["provider"]: r.asDict() for r in df.collect()}


def test_boundary_size(boundary):
    size = _by_provider(boundary.size())
    assert set(size) == {"alfa-tv", "bbb-slug", "cee"}
    assert size["alfa-tv"]["n_titles"] == 4
    assert (size["alfa-tv"]["n_films"], size["alfa-tv"]["n_series"]) == (2, 1)
    assert (size["alfa-tv"]["pct_films"], size["alfa-tv"]["pct_series"]) == (50.0, 25.0)
    assert size["cee"]["monthly_fee"] is None


def test_boundary_quality(boundary):
    q = _by_provider(boundary.quality())
    # aaa voted rows: 1 (7.0), 3 (NULL score); row 2 has exactly 1000 votes and is not voted.
    assert q["alfa-tv"]["avg_score"] == 7.0
    assert (q["alfa-tv"]["n_7plus"], q["alfa-tv"]["n_8plus"]) == (1, 0)
    assert q["alfa-tv"]["pct_7plus"] == 50.0
    # bbb voted: 9.9, 7.95, 6.0 -> mean 7.95 exactly, kept at two places
    assert q["bbb-slug"]["avg_score"] == 7.95
    assert q["bbb-slug"]["n_8plus"] == 1


def test_boundary_recency_and_decades(boundary):
    r = _by_provider(boundary.recency())
    assert r["alfa-tv"]["n_last5"] == 2 and r["alfa-tv"]["n_last2"] == 1
    assert r["alfa-tv"]["pct_last5"] == pytest.approx(66.7)
    assert r["bbb-slug"]["n_last2"] == 1  # a future year counts as recent
    d = _by_provider(boundary.decades())
    assert d["bbb-slug"]["pre_1980"] == 1 and d["bbb-slug"]["y1980s"] == 1 and d["bbb-slug"]["y2020s"] == 1
    assert sum(d["alfa-tv"][c] for c, _, _ in R.DECADES) == 3


def test_boundary_cost_and_runtime(boundary):
    c = _by_provider(boundary.cost())
    assert c["alfa-tv"]["cost_per_title"] == 5.23  # 20.90 / 4 = 5.225 rounds half up
    assert c["bbb-slug"]["cost_per_title"] == 0.0
    assert c["cee"]["cost_per_title"] is None
    assert c["alfa-tv"]["cost_per_series"] == 20.9
    assert c["cee"]["cost_per_film"] is None
    rt = _by_provider(boundary.runtime())
    assert (rt["alfa-tv"]["n_short"], rt["alfa-tv"]["n_medium"], rt["alfa-tv"]["n_long"]) == (0, 2, 0)
    assert (rt["bbb-slug"]["n_short"], rt["bbb-slug"]["n_long"]) == (1, 1)
    assert rt["alfa-tv"]["avg_film_min"] == 105.0


def test_boundary_exclusivity(boundary):
    e = _by_provider(boundary.exclusivity())
    # Alfa is carried by aaa and bbb; Beta only by aaa; Gama by bbb and the unknown zzz.
    assert (e["alfa-tv"]["n_exclusive"], e["alfa-tv"]["n_titles"]) == (1, 3)
    # bbb: Alfa (shared), alfa (exclusive: case matters), Gama (shared with zzz).
    assert (e["bbb-slug"]["n_exclusive"], e["bbb-slug"]["n_titles"]) == (1, 3)
    assert e["cee"]["pct_exclusive"] == 100.0


def test_rounding_is_exact_half_up(spark):
    from reelscope.functions.numeric import exact_ratio, pct
    df = spark.createDataFrame([(1005, 1000), (1, 8), (2, 3), (0, 0), (5, 2), (-5, 2)], "n long, d long")
    out = df.select(exact_ratio(F.col("n"), F.col("d"), 2).alias("r"), pct(F.col("n"), F.col("d")).alias("p"),
                    exact_ratio(F.col("n"), F.col("d"), 0).alias("z")).collect()
    assert [r["r"] for r in out] == [1.01, 0.13, 0.67, None, 2.5, -2.5]
    assert [r["p"] for r in out] == [100.5, 12.5, 66.7, None, 250.0, -250.0]
    assert [r["z"] for r in out] == [1.0, 0.0, 1.0, None, 3.0, -3.0]


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    base = P.ReportSet.from_tables(spark, sf001).size().collect()
    catalog = spark.read.parquet(f"{sf001}/catalog.parquet").repartition(13).orderBy(F.rand(7))
    shuffled = P.ReportSet(catalog, spark.read.parquet(f"{sf001}/providers.parquet")).size().collect()
    assert normalize(base) == normalize(shuffled)


def test_laws(spark, odd):
    rs = P.ReportSet.from_tables(spark, odd)
    for r in rs.quality().collect():
        assert r["n_8plus"] <= r["n_7plus"]
    for r in rs.recency().collect():
        assert r["n_last2"] <= r["n_last5"]
    years = {r["provider"]: r for r in rs.measures.join(rs.providers, "provider_id").collect()}
    for r in rs.decades().collect():
        assert sum(r[c] for c, _, _ in R.DECADES) == years[r["provider"]]["n_year"]


def test_dimension_join_is_broadcast(spark, sf001):
    plan = P.with_provider(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = P.catalog_size(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_with_title_reach_splits_hot_titles(spark):
    rows = [_row(i, f"p{i % 3}", "filmes", "Hot" if i % 3 else f"T{i}", 2000, 90, 7.0, 2000)
            for i in range(3000)]
    catalog = spark.createDataFrame(rows, schemas.CATALOG)
    got = {r["id"]: r["n_providers"] for r in R.with_title_reach(catalog).collect()}
    assert len(got) == 3000
    assert all(got[i] == (2 if i % 3 else 1) for i in range(3000))


def test_cost_scale_keeps_small_costs(spark, sf001):
    """At two places a big catalog costs 0.00 per title; more places keep the value."""
    two = {r["provider"]: r["cost_per_title"] for r in P.ReportSet.from_tables(spark, sf001).cost().collect()}
    six = {r["provider"]: r["cost_per_title"]
           for r in P.ReportSet.from_tables(spark, sf001, cost_scale=6).cost().collect()}
    sizes = {r["provider"]: (r["monthly_fee"], r["n_titles"])
             for r in P.ReportSet.from_tables(spark, sf001).size().collect()}
    for p, (fee, n) in sizes.items():
        if fee is None:
            assert six[p] is None
            continue
        exact = float(fee) / n
        assert six[p] == pytest.approx(round(exact, 6), abs=1e-6)
        assert two[p] == pytest.approx(round(exact + 1e-12, 2), abs=1e-9)
    scores = P.ReportSet.from_tables(spark, sf001, cost_scale=6)
    from reelscope.operators import scores as SC
    costs = [r["cost"] for r in SC.overview_scores(SC.score_inputs(scores.size(), scores.quality(), scores.cost(),
                                                                   scores.recency(), scores.exclusivity())).collect()]
    assert any(c is not None and 0 < c < 10 for c in costs)


def test_order_report_null_placement(spark):
    from reelscope.operators import scores as SC
    df = spark.createDataFrame([("b", None), ("a", 1.0), ("c", None), ("d", 2.0)], "provider string, avg_score double")
    assert [r["provider"] for r in SC.order_report(df, "catalog_quality").collect()] == ["b", "c", "d", "a"]
    cost = spark.createDataFrame([("b", None), ("a", 1.0), ("c", 1.0)], "provider string, cost_per_title double")
    assert [r["provider"] for r in SC.order_report(cost, "cost_benefit").collect()] == ["a", "c", "b"]
