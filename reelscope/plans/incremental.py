"""The dashboard's reports as of every load, kept up to date without reading the catalog again.

Every figure of the reports follows from counts and sums per provider, which add up from load to load,
and from the rows of titles that a single provider carries. For the latter, a table keeps up to two
providers of every title, and the rows of those that have only one. A new load's catalog rows are all
that has to be read to carry both on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators import reports as R
from reelscope.plans.dashboard import report_rows
from reelscope.plans.reports import AS_OF_YEAR, ReportSet
from reelscope.session import create_file, list_children, stored

STEP = "last_id"


class ReportHistory:
    """The reports' aggregates as of each load, in the folder ``root``.

    A load stands for all catalog rows up to its last id. Each update writes a new version beside the
    old one and names it only when it is complete, so an update that failed counts nothing twice;
    older versions are kept. A folder holds the reports of one catalog and one ``as_of_year``.
    """

    def __init__(self, spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR):
        self.spark, self.root, self.as_of_year = spark, root.rstrip("/"), as_of_year

    def _read(self, table: str) -> DataFrame | None:
        """A table of the latest complete version."""
        names = [name.partition("=") for name, _ in list_children(self.spark, f"{self.root}/versions")]
        return self.spark.read.parquet(f"{self.root}/{max(names, key=lambda n: int(n[0]))[2]}/{table}") if names else None

    def update(self, catalog: DataFrame, loads: DataFrame) -> None:
        """Add the finished loads that are not known yet; reads only catalog rows above those known.

        If a load has been recorded whose last id lies below known ones, what followed it is no longer
        right, and all loads are read again.
        """
        ends = [r[0] for r in loads.where("finished_at is not null and last_id is not null").select(STEP).distinct().orderBy(STEP).collect()]
        steps = self._read("steps")
        known = sorted(r[0] for r in steps.collect()) if steps is not None else []
        if known != ends[:len(known)]:
            known = []
        new = ends[len(known):]
        if not new:
            return
        step = F.get(F.filter(F.array(*[F.lit(e) for e in new]), lambda end: end >= F.col("id")), F.lit(0))
        rows = catalog.where(F.col("id") <= new[-1])
        if known:
            rows = rows.where(F.col("id") > known[-1])
        rows = rows.withColumn(STEP, step)

        counted = R.provider_measures(rows.withColumn("provider_id", F.struct(STEP, "provider_id")), self.as_of_year)
        measures = [c for c in counted.columns if c != "provider_id"]
        added = counted.select("provider_id.*", *measures)
        pairs = rows.where("title is not null").groupBy("title", "provider_id", STEP).agg(F.count("*").alias("rows"))
        before = self._read("measures") if known else None
        if known:
            added = added.unionByName(before.where(F.col(STEP) == known[-1]).select(added.columns))
            pairs = pairs.unionByName(self._read("titles").withColumn(STEP, F.lit(known[-1])))
        pairs = stored(pairs, "title-providers")

        now = _running(added.unionByName(_exclusive_changes(pairs), allowMissingColumns=True), known[-1:] + new)
        now = now.where(F.col(STEP).isin(new)).select(STEP, "provider_id", *[
            F.col(c).cast(counted.schema[c].dataType if c in measures else "long").alias(c) for c in [*measures, "n_exclusive"]])
        version = f"reports-{uuid.uuid4().hex}"
        (now if before is None else now.unionByName(before)).coalesce(1).write.parquet(f"{self.root}/{version}/measures")
        _two_providers(pairs).write.parquet(f"{self.root}/{version}/titles")
        self.spark.createDataFrame([(e,) for e in ends], f"{STEP} long").coalesce(1).write.parquet(f"{self.root}/{version}/steps")
        create_file(self.spark, f"{self.root}/versions/{len(list_children(self.spark, f'{self.root}/versions')) + 1}={version}")

    def reports(self, loads: DataFrame, providers: DataFrame) -> DataFrame:
        """All seven reports as of each known load, with the providers as they are now."""
        measures = self._read("measures")
        form = "load_id long, crawl_id long, report string, provider string, display_name string, metric string, value double"
        if measures is None:
            return self.spark.createDataFrame([], form)
        finished = loads.where("finished_at is not null").select("load_id", "crawl_id", STEP)
        named = R.with_provider(measures.join(F.broadcast(finished), STEP), providers)
        # Reports keep one row for each provider; here, that is a provider as of one load.
        each = named.withColumn("provider", F.struct("load_id", "crawl_id", "provider"))
        rows = report_rows(ReportSet.from_measures(each, providers)).select("provider.*", "report", "metric", "value")
        return R.with_display_names(rows, providers).select("load_id", "crawl_id", "report", "provider", "display_name", "metric", "value")


def _exclusive_changes(pairs: DataFrame) -> DataFrame:
    """By how much each step changes the rows of titles that only one provider carries.

    They grow with that provider's rows until the step that brings the title under another one.
    """
    title = Window.partitionBy("title")
    first = pairs.withColumn("first", F.min(STEP).over(Window.partitionBy("title", "provider_id")))
    alone = first.withColumn("owner", F.min(F.struct("first", "provider_id")).over(title)["provider_id"])
    other = F.min(F.when(F.col("provider_id") != F.col("owner"), F.col("first"))).over(title)
    own = alone.withColumn("until", other).where((F.col("provider_id") == F.col("owner")) & (F.col("until").isNull() | (F.col(STEP) < F.col("until"))))
    gains = own.groupBy("provider_id", STEP).agg(F.sum("rows").alias("n_exclusive"))
    losses = own.where("until is not null").groupBy("provider_id", F.col("until").alias(STEP)).agg((-F.sum("rows")).alias("n_exclusive"))
    return gains.unionByName(losses)


def _running(changes: DataFrame, steps: list[int]) -> DataFrame:
    """The sums of all changes up to each step, for every provider that has rows by then."""
    columns = [c for c in changes.columns if c not in (STEP, "provider_id")]
    summed = changes.groupBy("provider_id", STEP).agg(*[F.sum(c).alias(c) for c in columns])
    every = changes.select("provider_id").distinct().withColumn(STEP, F.explode(F.array(*[F.lit(s) for s in steps])))
    before = Window.partitionBy("provider_id").orderBy(STEP)
    return (every.join(summed, ["provider_id", STEP], "left")
            .select("provider_id", STEP, *[F.sum(c).over(before).alias(c) for c in columns]).where("n_rows > 0"))


def _two_providers(pairs: DataFrame) -> DataFrame:
    """Each title with its rows if one provider carries it, or with two of its providers."""
    ends = pairs.groupBy("title").agg(F.min("provider_id").alias("one"), F.max("provider_id").alias("other"), F.sum("rows").alias("rows"))
    both = F.array_distinct(F.array("one", "other"))
    return ends.select("title", F.explode(both).alias("provider_id"), "rows")
