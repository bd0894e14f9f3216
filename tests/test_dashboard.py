from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from reelscope.operators import reshape as RS
from reelscope.operators import scores as SC
from reelscope.plans import dashboard as D
from reelscope.plans.reports import ReportSet

SELECTED = ["novavista", "pororoca-tv", "cocoa-kids", "arpoador-plus"]


@pytest.fixture(scope="module")
def rs(spark, sf001):
    return ReportSet.from_tables(spark, sf001)


def _rows(df, key="provider"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_long_forms_keep_every_provider_and_label(rs):
    size = _rows(rs.size())
    long = RS.category_counts_long(rs.size()).collect()
    assert len(long) == 2 * len(size)
    for r in long:
        col = {"Filmes": "n_films", "Séries": "n_series"}[r["metric"]]
        assert r["value"] == size[r["provider"]][col]
    labels = {r["metric"] for r in RS.decades_long(rs.decades()).collect()}
    assert labels == {"Pré-1980", "Anos 1980", "Anos 1990", "Anos 2000", "Anos 2010", "Anos 2020"}


def test_to_long_keeps_nulls(spark):
    df = spark.createDataFrame([("p", None, 2)], "provider string, a long, b long")
    got = RS.to_long(df, {"a": "A", "b": "B"}).collect()
    assert [tuple(r) for r in got] == [("p", "A", None), ("p", "B", 2)]


def test_share_within_provider(spark):
    df = spark.createDataFrame([("p", "x", 1), ("p", "y", 3), ("p", "z", None), ("q", "x", 0), ("q", "y", 0)],
                               "provider string, metric string, value long")
    got = {(r["provider"], r["metric"]): r["share"] for r in RS.share_within_provider(df, "s").collect()}
    assert got == {("p", "x"): 25.0, ("p", "y"): 75.0, ("p", "z"): None, ("q", "x"): None, ("q", "y"): None}


def test_scores_match_their_formulas(rs):
    inputs = _rows(SC.score_inputs(rs.size(), rs.quality(), rs.cost(), rs.recency(), rs.exclusivity()))
    scores = _rows(SC.overview_scores(SC.score_inputs(rs.size(), rs.quality(), rs.cost(), rs.recency(),
                                                      rs.exclusivity())))
    max_titles = max(r["n_titles"] for r in inputs.values())
    max_cost = max(r["cost_per_title"] for r in inputs.values() if r["cost_per_title"] is not None)
    for p, r in inputs.items():
        s = scores[p]
        assert s["quantity"] == pytest.approx(r["n_titles"] / max_titles * 10)
        assert s["quality"] == pytest.approx((r["avg_score"] - 6) / 2 * 10)
        assert s["cost"] == (None if max_cost == 0 else pytest.approx(10 - r["cost_per_title"] / max_cost * 10))
        assert s["recency"] == pytest.approx(r["pct_last5"] / 10)
        assert s["exclusivity"] == pytest.approx(r["pct_exclusive"] / 10)


def test_scores_do_not_depend_on_report_row_order(rs):
    a = SC.overview_scores(SC.score_inputs(rs.size(), rs.quality(), rs.cost(), rs.recency(), rs.exclusivity()))
    b = SC.overview_scores(SC.score_inputs(rs.size().orderBy("n_titles"), rs.quality().orderBy(F.desc("provider")),
                                           rs.cost().orderBy("cost_per_title"), rs.recency().repartition(3),
                                           rs.exclusivity().orderBy(F.rand(3))))
    assert normalize(a.collect()) == normalize(b.collect())


def test_selection_keeps_global_maxima(spark, sf001, rs):
    every = _rows(D.comparison_scores(spark, sf001))
    chosen = _rows(D.comparison_scores(spark, sf001, SELECTED))
    assert set(chosen) == {"novavista", "pororoca-tv", "cocoa-kids"}
    for p, r in chosen.items():
        assert r == every[p]
    assert D.comparison_scores(spark, sf001, []).count() == 0
    vi = _rows(D.value_index(spark, sf001, SELECTED))
    assert vi["pororoca-tv"]["value_per_fee"] is None  # fee 0.00


def test_best_in_column_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", Decimal("10.00"), 5, None, 1.0, 2.0, 3.0, 0.5), ("b", Decimal("10.00"), 5, None, 2.0, 2.0, None, 0.4),
         ("c", Decimal("12.00"), 1, None, 0.0, 1.0, 1.0, None)],
        "provider string, monthly_fee decimal(10,2), n_titles long, avg_score double, pct_7plus double, "
        "pct_last5 double, pct_exclusive double, cost_per_title double")
    got = _rows(SC.best_in_column(df))
    assert got["a"]["best_n_titles"] and got["b"]["best_n_titles"] and not got["c"]["best_n_titles"]
    assert not any(r["best_avg_score"] for r in got.values())
    assert got["a"]["best_monthly_fee"] and got["b"]["best_monthly_fee"]
    assert got["b"]["best_cost_per_title"] and not got["c"]["best_cost_per_title"]
    assert got["a"]["best_pct_exclusive"] and not got["b"]["best_pct_exclusive"]


def test_min_max_scale_constant_column(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 3, 5)], "provider string, x long, y long")
    got = _rows(SC.min_max_scale(df, ["x", "y"]))
    assert (got["a"]["scaled_x"], got["b"]["scaled_x"]) == (0.0, 10.0)
    assert got["a"]["scaled_y"] is None


def test_rankings_and_leaders(spark):
    size = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", None)], "provider string, n_titles long")
    got = [(r["provider"], r["position"]) for r in SC.size_ranking(size).orderBy("position").collect()]
    assert got == [("d", 1), ("c", 2), ("a", 3), ("b", 4)]
    reports = {
        "catalog_size": size,
        "cost_benefit": spark.createDataFrame([("a", None), ("b", 0.5), ("c", 0.5)], "provider string, cost_per_title double"),
        "catalog_quality": spark.createDataFrame([("a", None), ("b", 7.0)], "provider string, avg_score double"),
        "catalog_recency": spark.createDataFrame([("z", 10.0), ("y", 10.0)], "provider string, pct_last5 double"),
    }
    leaders = {r["metric"]: (r["leader"], r["value"]) for r in SC.headline_leaders(reports).collect()}
    assert leaders == {"n_titles": ("c", 9.0), "cost_per_title": ("b", 0.5), "avg_score": ("b", 7.0),
                       "pct_last5": ("y", 10.0)}


def test_ordered_reports_positions(spark, sf001):
    rows = D.ordered_reports(spark, sf001).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r["report"], []).append(r["position"])
    assert set(by_report) == {"catalog_size", "catalog_quality", "catalog_recency", "cost_benefit",
                              "runtime_profile", "exclusivity"}
    for positions in by_report.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_report_set_round_trips(spark, sf001, rs):
    long = D.dashboard_report_set(spark, sf001).collect()
    for name, report in rs.all().items():
        for r in report.collect():
            for col in report.columns[1:]:
                vals = [x["value"] for x in long if x["report"] == name and x["provider"] == r["provider"]
                        and x["metric"] == col]
                assert vals == [None if r[col] is None else float(r[col])]


def test_pages_agree_with_reports(spark, sf001, rs):
    size = _rows(rs.size())
    overview = _rows(D.overview_page(spark, sf001))
    assert set(overview) == set(size)
    assert sum(len(r["leads"]) for r in overview.values()) == 4
    page = D.comparison_page(spark, sf001, SELECTED)
    assert page.count() == 3 and len(page.columns) == 27
    tech = D.technical_page(spark, sf001).collect()
    assert len(tech) == 3 * rs.runtime().count()
    cost = D.cost_page(spark, sf001).collect()
    assert len(cost) == 4 * rs.cost().count()
    names = {r["provider"]: r["display_name"] for r in D.size_diversity_page(spark, sf001).collect()}
    assert names["cocoa-kids"] == "cocoa-kids"
