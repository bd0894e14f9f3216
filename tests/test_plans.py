"""Physical-plan properties the jobs rely on for large inputs."""

from pyspark.sql import functions as F

from reelscope.operators.joins import splittable_join
from reelscope.plans import dashboard as D
from reelscope.plans import extract as X
from reelscope.plans import items as I
from reelscope.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().simpleString()


def test_size_report_reads_two_columns_and_aggregates_before_the_join(spark, sf001):
    df = R.catalog_size(spark, sf001)
    text = _formatted(df)
    assert "struct<provider_id:string,category:string>" in text
    plan = _plan(df)
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")  # join sits above the aggregate
    assert "partial_count" in plan


def test_reports_run_without_python(spark, sf001):
    for df in (R.exclusivity(spark, sf001), D.overview_scores(spark, sf001), I.clean_api_items(spark, sf001),
               X.flatten_details(spark, sf001), X.listing_frontier(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_pages_read_the_catalog_only_through_stored_aggregates(spark, sf001):
    for df in (D.comparison_page(spark, sf001, ["novavista", "cocoa-kids"]), D.overview_page(spark, sf001),
               D.dashboard_report_set(spark, sf001)):
        assert "catalog.parquet" not in _plan(df)


def test_detail_bodies_are_parsed_once(spark, sf001):
    plan = _plan(X.flatten_details(spark, sf001))
    # Once for the listing bodies and once for the detail bodies.
    assert plan.count("parseJson") == 2
    plan = _plan(I.clean_html_items(spark, sf001))
    assert plan.count("regexp_extract") <= 4


def test_a_hot_key_is_split_though_the_other_side_was_aggregated(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in conf}
    listed = spark.range(60000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), F.col("id").alias("row"))
    pages = spark.range(60000).groupBy(F.col("id").alias("key")).agg(F.max("id").alias("page"))
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        joined = splittable_join(listed, pages, ["key"])
        assert joined.columns == ["key", "row", "page"] and len(joined.collect()) == 60000
        assert "skew=true" in _plan(joined)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_crawl_changes_reads_stored_paths(spark, sf001):
    plan = _plan(X.crawl_changes(spark, sf001))
    assert "parseJson" not in plan and "listing_pages.parquet" not in plan
