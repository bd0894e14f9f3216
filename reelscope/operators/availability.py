"""What was on offer when: titles followed through the complete crawls of each listing.

A listing is a provider and category. Only crawls that read it to its end count, so a crawl that broke
off removes no title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators import extract as X
from reelscope.operators.joins import dimension
from reelscope.session import stored

LISTING = ["provider_id", "category"]
# A crawl that brings less than this share of the usual number of titles is suspiciously small.
MIN_SHARE = 0.7


def offers(listing_pages: DataFrame, seeds: DataFrame, page_size: int = X.PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """The titles that complete crawls offer, and every listed (crawl_id, path) of any crawl.

    A title's row has its ``crawl_id`` and that crawl's ``step`` among the listing's complete ones,
    from 1 to ``last_step``. Bodies are parsed once, and only paths and titles are stored.
    """
    edges = F.transform("_edges", lambda edge: F.struct(
        X.edge_path(edge).alias("path"), F.try_variant_get(edge, "$.node.content.title", "string").alias("title")))
    pages = stored(X.listed_pages(listing_pages).select(
        *X.LISTING_KEYS, "kind", F.filter(edges, lambda edge: edge["path"] != "").alias("edges")), "listed-titles")
    in_order, all_of = Window.partitionBy(*LISTING).orderBy("crawl_id"), Window.partitionBy(*LISTING)
    complete = (X.frontier(pages, pages.select("crawl_id"), seeds, page_size).where("status = 'ended'")
                .select(*X.PAIR_KEYS, F.row_number().over(in_order).alias("step"), F.count("*").over(all_of).alias("last_step")))
    listed = pages.select(*X.PAIR_KEYS, F.explode("edges").alias("edge")).select(*X.PAIR_KEYS, "edge.*")
    titles = listed.groupBy(*X.PAIR_KEYS, "path").agg(F.max("title").alias("title")).join(dimension(complete), X.PAIR_KEYS)
    return titles, listed.select("crawl_id", "path").distinct()


def title_availability(listing_pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row for each run of a listing's consecutive complete crawls that all offer a title.

    ``is_first`` marks runs that begin with the first crawl, so that their true start is unknown, and
    ``is_current`` those that reach the latest. ``title`` is the greatest text listed in the last crawl.
    """
    titles, _ = offers(listing_pages, seeds)
    # In a run, steps and row numbers rise together, so their difference tells runs apart.
    run = F.col("step") - F.row_number().over(Window.partitionBy(*LISTING, "path").orderBy("step"))
    return titles.withColumn("run", run).groupBy(*LISTING, "path", "run").agg(
        F.min("crawl_id").alias("first_crawl_id"), F.max("crawl_id").alias("last_crawl_id"), F.count("*").alias("n_crawls"),
        (F.min("step") == 1).alias("is_first"), (F.max("step") == F.max("last_step")).alias("is_current"),
        F.max_by("title", "step").alias("title")).drop("run")


def title_stay(availability: DataFrame) -> DataFrame:
    """Per listing, the estimated share of titles still offered after so many complete crawls.

    The Kaplan-Meier estimate over `title_availability`: spans that are current have not ended, and
    those whose start is unknown are left out. A listing has as many rows as its spans have lengths.
    """
    counted = availability.where("not is_first").groupBy(*LISTING, "n_crawls").agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_current")).alias("n_left"))
    longer = Window.partitionBy(*LISTING).orderBy(F.desc("n_crawls"))
    shorter = Window.partitionBy(*LISTING).orderBy("n_crawls")
    staying = counted.withColumn("n_reached", F.sum("n").over(longer)).withColumn(
        "kept", F.collect_list(1 - F.col("n_left") / F.col("n_reached")).over(shorter))
    return staying.select(*LISTING, "n_crawls", "n_reached", "n_left", F.aggregate(
        "kept", F.lit(100.0), lambda share, kept: share * kept).alias("pct_staying"))


def crawl_anomalies(listing_pages: DataFrame, loads: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Per crawl and listing, the distinct titles found, the median of earlier crawls, and whether
    they are fewer than ``min_share`` of it.

    Every listing has a row for each crawl since its first one, also where that crawl has no page of it.
    """
    first = listing_pages.groupBy(*LISTING).agg(F.min("crawl_id").alias("first_crawl"))
    crawls = dimension(listing_pages.select("crawl_id").distinct())
    found = X.explode_listings(listing_pages).select(*X.PAIR_KEYS, "path").distinct().groupBy(*X.PAIR_KEYS).agg(
        F.count("*").alias("n_listed"))
    earlier = Window.partitionBy(*LISTING).orderBy("crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = (first.join(crawls, F.col("crawl_id") >= F.col("first_crawl")).join(found, X.PAIR_KEYS, "left")
            .select(*X.PAIR_KEYS, F.coalesce("n_listed", F.lit(0)).cast("long").alias("n_listed"))
            .withColumn("usual", F.percentile("n_listed", F.lit(0.5)).over(earlier)))
    small = F.col("n_listed") < F.lit(str(min_share)).cast("decimal(18,9)") * F.col("usual").cast("decimal(18,1)")
    loaded = dimension(loads.where("finished_at is not null").select("crawl_id", F.lit(True).alias("_loaded")).distinct())
    return rows.join(loaded, "crawl_id", "left").select(
        *X.PAIR_KEYS, "n_listed", "usual", F.coalesce(small, F.lit(False)).alias("is_small"),
        F.coalesce("_loaded", F.lit(False)).alias("is_loaded"))


def where_to_watch(listing_pages: DataFrame, title_details: DataFrame, providers: DataFrame) -> DataFrame:
    """Every title on offer now, with the services that have it, the cheapest of them, and its rating.

    A listing offers what its latest complete crawl found. The details are those of the latest crawl
    that listed the title and got a usable response.
    """
    titles, listed = offers(listing_pages, X.listing_seeds(providers))
    services = dimension(providers.select("provider_id", "provider", "monthly_fee"))
    cheapest = F.min(F.when(F.col("monthly_fee").isNotNull(), F.struct("monthly_fee", "provider")))
    offered = titles.where("step = last_step").join(services, "provider_id").groupBy("category", "path").agg(
        F.sort_array(F.collect_set("provider")).alias("providers"), cheapest.alias("cheapest"))
    keys, fields = ["crawl_id", "path"], ["title", "release_year", "imdb_score", "imdb_votes"]
    details = (X.flatten_details(X.latest_per_key(title_details, keys, "body"), keys=keys).select(*keys, *fields)
               .join(listed, keys).groupBy("path").agg(F.max_by(F.struct(*fields), "crawl_id").alias("details")))
    return offered.join(details, "path", "left").select(
        "category", "path", *[f"details.{f}" for f in fields], F.size("providers").cast("long").alias("n_providers"), "providers",
        F.col("cheapest.provider").alias("cheapest_provider"), F.col("cheapest.monthly_fee").alias("lowest_fee"))
