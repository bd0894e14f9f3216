"""Follow catalog rows back to their loads and crawls, and crawled titles on to catalog rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numeric import as_exact, exact_mean, pct
from reelscope.operators import cleanse as C
from reelscope.operators import extract as X
from reelscope.operators import validate as V
from reelscope.operators.joins import dimension, splittable_join
from reelscope.operators.reports import FILMS, SERIES

# The span of all recorded ids is cut into this many bins, to find a row's load by an equi-join.
ID_BINS = 10_000


def with_loads(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``load_id`` and ``crawl_id``: the finished load whose id range holds the row.

    Of several such loads the greatest ``load_id`` counts; rows in no range get NULL. A load
    without a first or last id holds no rows.
    """
    ranges = loads.where("finished_at is not null and first_id <= last_id")
    first, last = ranges.agg(F.min("first_id"), F.max("last_id")).first()
    first = first or 0
    width = ((last or 0) - first) // ID_BINS + 1

    def bin_of(value: str) -> Column:
        return F.expr(f"({value} - {first}) div {width}")

    bins = (ranges.select(F.struct("load_id", "crawl_id", "first_id", "last_id").alias("load"),
                          F.explode(F.sequence(bin_of("first_id"), bin_of("last_id"))).alias("_bin"))
            .groupBy("_bin").agg(F.sort_array(F.collect_list("load"), asc=False).alias("_loads")))
    held = F.filter("_loads", lambda load: F.col("id").between(load["first_id"], load["last_id"]))
    return (catalog.withColumn("_bin", bin_of("id")).join(dimension(bins), "_bin", "left")
            .withColumn("_load", F.get(held, F.lit(0)))
            .select(*catalog.columns, "_load.load_id", "_load.crawl_id"))


def trace_catalog_rows(catalog: DataFrame, loads: DataFrame, title_details: DataFrame, title_pages: DataFrame,
                       base_url: str = "") -> DataFrame:
    """Each catalog row's load and crawl, and when that crawl last fetched its title's responses.

    Responses are reduced to one row for each crawl and URL first, so repeats never repeat a row.
    """
    never = F.lit(None).cast("timestamp_ntz")
    details = title_details.select("crawl_id", F.concat(F.lit(base_url), F.col("path")).alias("url"),
                                   F.col("fetched_at").alias("detail"), never.alias("page"))
    pages = title_pages.select("crawl_id", "url", never.alias("detail"), F.col("fetched_at").alias("page"))
    fetched = details.unionByName(pages).groupBy("crawl_id", "url").agg(
        F.max("detail").alias("detail_fetched_at"), F.max("page").alias("page_fetched_at"))
    rows = with_loads(catalog.select("id", "url"), loads)
    return splittable_join(rows, fetched, ["crawl_id", "url"], "left").select(
        "id", "load_id", "crawl_id", "url", "detail_fetched_at", "page_fetched_at")


def load_history(catalog: DataFrame, loads: DataFrame, providers: DataFrame, min_votes: int = 1000) -> DataFrame:
    """Per load and provider: its rows, films, series and mean score, and the change in rows.

    The change is that from the provider's previous load with any rows; NULL for its first. Rows
    without a load, or whose provider is no known id, are left out.
    """
    voted = F.col("imdb_votes") > min_votes
    rows = catalog.select("id", "provider_id", "category", "imdb_score", "imdb_votes")
    counts = with_loads(rows, loads).where("load_id is not null").groupBy("load_id", "provider_id", "crawl_id").agg(
        F.count("*").alias("n_titles"), F.count_if(F.col("category") == FILMS).alias("n_films"),
        F.count_if(F.col("category") == SERIES).alias("n_series"),
        F.sum(F.when(voted, as_exact(F.col("imdb_score")))).alias("_score"),
        F.count(F.when(voted, F.col("imdb_score"))).alias("_scored"))
    before = F.lag("n_titles").over(Window.partitionBy("provider_id").orderBy("load_id"))
    return (counts.withColumn("titles_change", F.col("n_titles") - before)
            .join(providers.select("provider_id", "provider"), "provider_id")
            .select("load_id", "provider_id", "crawl_id", "provider", "n_titles", "n_films", "n_series",
                    exact_mean(F.col("_score"), F.col("_scored"), 2).alias("avg_score"), "titles_change"))


def crawl_losses(listing_pages: DataFrame, title_details: DataFrame, base_url: str = "") -> DataFrame:
    """Per crawl, provider and category: listed titles, and how many were answered, usable and valid.

    Every listing that was archived has a row, also without a readable page. Listed titles are
    counted per path before they meet the responses, each of which is parsed once.
    """
    keys = ["crawl_id", "path"]
    listed = X.explode_listings(listing_pages).groupBy(*X.PAIR_KEYS, "path").agg(F.count("*").alias("n"))
    usable = X.flatten_details(X.latest_per_key(title_details, keys, "body"), base_url, keys).withColumn("usable", F.lit(True))
    answers = title_details.select(*keys).distinct().withColumn("answered", F.lit(True)).join(usable, keys, "left")
    # The listing's own names stay in a struct, out of reach of the cleansing steps.
    rows = splittable_join(listed, answers, keys, "left").withColumn("listing", F.struct(*X.PAIR_KEYS))
    checked = V.validate_rows(C.blank_to_null(C.format_runtimes(rows)))
    valid = F.col("usable") & (F.size("violations") == 0)
    counted = checked.groupBy("listing").agg(
        F.sum("n").alias("n_listed"), F.sum(F.when(F.col("answered"), F.col("n"))).alias("n_answered"),
        F.sum(F.when(F.col("usable"), F.col("n"))).alias("n_usable"), F.sum(F.when(valid, F.col("n"))).alias("n_valid"))
    counts = ["n_listed", "n_answered", "n_usable", "n_valid"]
    return (listing_pages.select(*X.PAIR_KEYS).distinct()
            .join(counted.select("listing.*", *counts), X.PAIR_KEYS, "left").fillna(0, counts)
            .withColumn("pct_valid", pct(F.col("n_valid"), F.col("n_listed"))))


def latest_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The catalog rows without those of loads that a later load of the same crawl repeats.

    A load without rows repeats nothing, and rows without a load stay. There is a row for each crawl
    to compare with, however many rows it has.
    """
    traced = with_loads(rows, loads)
    latest = dimension(traced.where("load_id is not null").groupBy(F.col("crawl_id").alias("_crawl"))
                       .agg(F.max("load_id").alias("_latest")))
    return (traced.join(latest, F.col("crawl_id") == F.col("_crawl"), "left")
            .where("load_id is null or load_id = _latest").select(rows.columns))


COMPARED = ("title", "release_year", "runtime_text", "runtime_min", "imdb_score", "imdb_votes", "age_rating", "synopsis")


def source_agreement(api_items: DataFrame, web_items: DataFrame, providers: DataFrame) -> DataFrame:
    """Per crawl and catalog field, how often the API and the web page of a title give the same value.

    Items carry their ``crawl_id``; a title is a crawl and URL that both have, and counts once however
    often it is listed. Both sides are cleaned as they are for a load.
    """
    def one_each(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("crawl_id", F.col("_url").alias("url")).agg(F.min(F.struct(*COMPARED)).alias(side))

    keys = ["crawl_id", "_url"]
    api = C.clean_api_items(api_items.withColumn("_url", F.col("url")), carry=keys)
    web = C.clean_html_items(web_items.withColumn("_url", F.col("url")), providers, carry=keys)
    both = one_each(api, "api").join(one_each(web, "web"), ["crawl_id", "url"])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("api")[c].isNotNull().alias("api"), F.col("web")[c].isNotNull().alias("web"),
                                F.coalesce(F.col("api")[c] == F.col("web")[c], F.lit(False)).alias("equal")) for c in COMPARED])
    return both.select("crawl_id", F.inline(fields)).groupBy("crawl_id", "field").agg(
        F.count("*").alias("n_titles"), F.count_if("equal").alias("n_equal"), F.count_if(F.expr("api and web and not equal")).alias("n_different"),
        F.count_if(F.expr("api and not web")).alias("n_api_only"), F.count_if(F.expr("web and not api")).alias("n_web_only"),
        F.count_if(F.expr("not api and not web")).alias("n_neither"))


# Values that a sketch keeps at each level: quantiles are then off by well under a hundredth of all values.
SKETCH_SIZE = 1024
QUANTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))


def score_summaries(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load, provider id and measure, the number of values and a sketch of how they are spread.

    The measures are IMDb scores, and the minutes of films and of episodes. Sketches have a bounded
    size and can be merged, so they can be stored for each load and combined as needed.
    """
    measures = F.array(
        F.struct(F.lit("imdb_score").alias("measure"), F.col("imdb_score").alias("value")),
        *[F.struct(F.lit(name).alias("measure"), F.when(F.col("category") == category, F.col("runtime_min").cast("double")).alias("value"))
          for name, category in (("film_min", FILMS), ("episode_min", SERIES))])
    rows = with_loads(catalog.select("id", "provider_id", "category", "imdb_score", "runtime_min"), loads).where("load_id is not null")
    return (rows.select("load_id", "provider_id", F.inline(measures)).where("value is not null").groupBy("load_id", "provider_id", "measure")
            .agg(F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def score_quantiles(summaries: DataFrame, providers: DataFrame) -> DataFrame:
    """Quartiles of each measure per provider: for each load, and with a NULL load for all together.

    Only `score_summaries` are read; filter them by load for any other choice of loads.
    """
    together = summaries.groupBy(F.lit(None).cast("long").alias("load_id"), "provider_id", "measure").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return summaries.unionByName(together).join(providers.select("provider_id", "provider"), "provider_id").select(
        "load_id", "provider", "measure", "n_values",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in QUANTILES])
