"""Reports as of each load equal the full reports over the catalog up to that load."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalize
from reelscope import schemas
from reelscope.plans.dashboard import DASHBOARD_REPORT_SET_SQL
from reelscope.plans.incremental import ReportHistory
from reelscope.sources.tables import Tables


def _full(tables_dir):
    """The statement of all reports, run for each load over the catalog up to its last id."""
    con, rows = duck(tables_dir), []
    for load, crawl, last in con.execute("SELECT load_id, crawl_id, last_id FROM crawl_loads WHERE finished_at IS NOT NULL "
                                         "AND last_id IS NOT NULL").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW catalog AS SELECT * FROM read_parquet('{tables_dir}/catalog.parquet') WHERE id <= {last}")
        rows += [(load, crawl, *r) for r in con.execute(DASHBOARD_REPORT_SET_SQL).fetchall()]
    return normalize(rows)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_each_load_has_its_full_reports(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    t, history = Tables(spark, tables_dir), ReportHistory(spark, tempfile.mkdtemp(prefix="reports-"))
    ends = sorted({r["last_id"] for r in t.crawl_loads().where("finished_at is not null and last_id is not null").collect()})
    assert history.reports(t.crawl_loads(), t.providers()).count() == 0
    above = 0
    for end in (ends[0], ends[-1]):
        # Rows of loads already known are left out: they must not be needed again.
        history.update(t.catalog().where(F.col("id") > above), t.crawl_loads().where(F.col("last_id") <= end))
        above = end
    want = _full(tables_dir)
    assert normalize(history.reports(t.crawl_loads(), t.providers()).collect()) == want
    history.update(t.catalog().limit(0), t.crawl_loads())
    assert normalize(history.reports(t.crawl_loads(), t.providers()).collect()) == want


def test_a_load_recorded_late_corrects_later_ones(spark, sf001):
    t, history = Tables(spark, sf001), ReportHistory(spark, tempfile.mkdtemp(prefix="reports-"))
    last = t.crawl_loads().where("finished_at is not null").agg(F.max("last_id")).first()[0]
    history.update(t.catalog().where(F.col("id") > last // 2), t.crawl_loads().where(F.col("last_id") == last))
    history.update(t.catalog(), t.crawl_loads())
    assert normalize(history.reports(t.crawl_loads(), t.providers()).collect()) == _full(sf001)


def test_exclusive_titles_over_three_loads(spark):
    """Made-up rows: a title is Alfa's alone until the second load brings it under Beta."""
    rows = [(1, "aaa", "x"), (2, "aaa", "x"), (3, "aaa", "y"), (4, "bbb", "x"), (5, "aaa", "x"), (6, "bbb", "z"), (7, "aaa", "y")]
    catalog = spark.createDataFrame([(i, p, "filmes", t, *[None] * 9) for i, p, t in rows], schemas.CATALOG)
    providers = spark.createDataFrame([("aaa", "alfa", None, None), ("bbb", "beta", None, None)], schemas.PROVIDERS)
    loads = spark.range(1, 4).selectExpr("id as load_id", "id as crawl_id", "timestamp_ntz'2025-01-01' as finished_at", "element_at(array(3L, 4L, 7L), int(id)) as last_id")
    history = ReportHistory(spark, tempfile.mkdtemp(prefix="reports-"))
    for n in (1, 2, 3):
        history.update(catalog, loads.where(f"load_id <= {n}"))
    got = history.reports(loads, providers).where("metric = 'n_exclusive'").orderBy("load_id", "provider").collect()
    assert [(r["load_id"], r["provider"], r["value"]) for r in got] == [
        (1, "alfa", 3), (2, "alfa", 1), (2, "beta", 0), (3, "alfa", 2), (3, "beta", 1)]
