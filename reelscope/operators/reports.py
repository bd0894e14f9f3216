"""Per-provider catalog reports: size, quality, recency, decades, cost, runtime, exclusivity.

All six row-level reports come from one aggregate, ``provider_measures``: a single
scan of the catalog grouped by ``provider_id`` that computes every count and
exact sum the reports need. Spark aggregates partially on each map task, so the
shuffle carries one row per provider per task, however many rows a provider has.
The provider dimension joins the aggregate, never the fact rows, which is safe
because provider ids and slugs are unique.

Exclusivity needs each title's provider count. It is computed from the distinct
(title, provider_id) pairs, then per title, then summed per provider: three small
aggregates and no join on title, so a title carried by a third of all rows is a
single row after the first partial aggregate.

Definitions: a row is *voted* when ``imdb_votes > min_votes``; ``pct(a, b)`` is
``100 * a / b`` rounded half away from zero to one place, NULL when ``b = 0``;
means skip NULLs and are NULL when nothing is left; counts are 0 when nothing
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numeric import as_exact, exact_mean, exact_ratio, pct
from reelscope.operators.joins import skew_split_join
from reelscope.session import stored

FILMS, SERIES = "filmes", "series"

# Release-decade buckets: (column, lower bound inclusive, upper bound exclusive).
DECADES = [
    ("pre_1980", None, 1980),
    ("y1980s", 1980, 1990),
    ("y1990s", 1990, 2000),
    ("y2000s", 2000, 2010),
    ("y2010s", 2010, 2020),
    ("y2020s", 2020, None),
]

# Film runtime bands in minutes: short below 90, medium 90 to 120 inclusive, long above 120.
SHORT_BELOW, LONG_ABOVE = 90, 120

# Services whose sets can all be compared.
MAX_SERVICES = 20


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def provider_measures(catalog: DataFrame, as_of_year: int | Column, min_votes: int = 1000) -> DataFrame:
    """Every count and exact sum the per-provider reports use, in one aggregate.

    ``as_of_year`` is a year or a column holding one (such as a scalar subquery).
    """
    as_of = F.lit(as_of_year) if isinstance(as_of_year, int) else as_of_year
    year, score = F.col("release_year"), F.col("imdb_score")
    runtime, category = F.col("runtime_min"), F.col("category")
    voted = F.col("imdb_votes") > F.lit(min_votes)
    film, series = category == F.lit(FILMS), category == F.lit(SERIES)
    decades = []
    for name, lo, hi in DECADES:
        cond = year.isNotNull()
        if lo is not None:
            cond = cond & (year >= lo)
        if hi is not None:
            cond = cond & (year < hi)
        decades.append(_count_if(cond).alias(name))
    flagged = catalog.select("*", (year >= as_of - 5).alias("_last5"), (year >= as_of - 2).alias("_last2"))
    return (flagged.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(film).alias("n_films"),
        _count_if(series).alias("n_series"),
        _count_if(voted).alias("n_voted"),
        F.sum(F.when(voted, as_exact(score))).alias("sum_score_voted"),
        F.count(F.when(voted, score)).alias("n_score_voted"),
        _count_if(voted & (score >= 7)).alias("n_7plus"),
        _count_if(voted & (score >= 8)).alias("n_8plus"),
        F.count(year).alias("n_year"),
        F.sum(year.cast("long")).alias("sum_year"),
        _count_if(F.col("_last5")).alias("n_last5"),
        _count_if(F.col("_last2")).alias("n_last2"),
        *decades,
        F.sum(F.when(film, runtime.cast("long"))).alias("sum_film_min"),
        F.count(F.when(film, runtime)).alias("n_film_min"),
        F.sum(F.when(series, runtime.cast("long"))).alias("sum_episode_min"),
        F.count(F.when(series, runtime)).alias("n_episode_min"),
        _count_if(film & (runtime < SHORT_BELOW)).alias("n_short"),
        _count_if(film & runtime.between(SHORT_BELOW, LONG_ABOVE)).alias("n_medium"),
        _count_if(film & (runtime > LONG_ABOVE)).alias("n_long"),
        F.count(F.col("title")).alias("n_titled"),
    ))


def with_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner equi-join on ``provider_id``, adding slug, fee and display name.

    Rows whose provider_id is a slug, an unknown id or NULL drop; providers with
    no rows add nothing. Pass ``providers`` through ``joins.dimension`` to
    broadcast it after a size check.
    """
    dim = providers.select("provider_id", "provider", "monthly_fee", "display_name")
    joined = df.join(dim, "provider_id", "inner")
    return joined.select(*df.columns, "provider", "monthly_fee", "display_name")


def _joined(measures: DataFrame, providers: DataFrame | None) -> DataFrame:
    """The measures with provider columns; ``providers=None`` means they are already joined."""
    return measures if providers is None else with_provider(measures, providers)


def catalog_size(measures: DataFrame, providers: DataFrame) -> DataFrame:
    """Title count with film and series counts and shares, and the monthly fee."""
    m = _joined(measures, providers)
    return m.select(
        "provider", "monthly_fee",
        F.col("n_rows").alias("n_titles"), "n_films", "n_series",
        pct(F.col("n_films"), F.col("n_rows")).alias("pct_films"),
        pct(F.col("n_series"), F.col("n_rows")).alias("pct_series"),
    )


def catalog_quality(measures: DataFrame, providers: DataFrame) -> DataFrame:
    """Mean score and 7+ / 8+ counts and shares among voted rows.

    The share denominator counts voted rows with a NULL score too.
    """
    m = _joined(measures, providers)
    return m.select(
        "provider",
        exact_mean(F.col("sum_score_voted"), F.col("n_score_voted"), 2).alias("avg_score"),
        "n_7plus", "n_8plus",
        pct(F.col("n_7plus"), F.col("n_voted")).alias("pct_7plus"),
        pct(F.col("n_8plus"), F.col("n_voted")).alias("pct_8plus"),
    )


def catalog_recency(measures: DataFrame, providers: DataFrame) -> DataFrame:
    """Mean release year and counts and shares of the last five and two years.

    "Last five years" is ``release_year >= as_of_year - 5`` (future years
    included), as fixed when the measures were computed.
    """
    m = _joined(measures, providers)
    return m.select(
        "provider",
        exact_mean(F.col("sum_year"), F.col("n_year"), 1).alias("avg_year"),
        "n_last5", "n_last2",
        pct(F.col("n_last5"), F.col("n_year")).alias("pct_last5"),
        pct(F.col("n_last2"), F.col("n_year")).alias("pct_last2"),
    )


def decade_histogram(measures: DataFrame, providers: DataFrame) -> DataFrame:
    """Six release-decade counts in wide form; a NULL year is in no bucket."""
    m = _joined(measures, providers)
    return m.select("provider", *[name for name, _, _ in DECADES])


def cost_benefit(measures: DataFrame, providers: DataFrame, cost_scale: int = 2) -> DataFrame:
    """Monthly fee per title, per 7+ title, per film and per series.

    Each cost is the exact quotient rounded half away from zero to
    ``cost_scale`` places; a zero count or NULL fee gives NULL.
    """
    m = _joined(measures, providers)
    fee = F.col("monthly_fee")
    return m.select(
        "provider", "monthly_fee",
        F.col("n_rows").alias("n_titles"),
        exact_ratio(fee, F.col("n_rows"), cost_scale).alias("cost_per_title"),
        "n_7plus",
        exact_ratio(fee, F.col("n_7plus"), cost_scale).alias("cost_per_7plus"),
        exact_ratio(fee, F.col("n_films"), cost_scale).alias("cost_per_film"),
        exact_ratio(fee, F.col("n_series"), cost_scale).alias("cost_per_series"),
    )


def runtime_profile(measures: DataFrame, providers: DataFrame) -> DataFrame:
    """Mean film and episode runtime; short, medium and long film counts."""
    m = _joined(measures, providers)
    return m.select(
        "provider",
        exact_mean(F.col("sum_film_min"), F.col("n_film_min"), 0).alias("avg_film_min"),
        exact_mean(F.col("sum_episode_min"), F.col("n_episode_min"), 0).alias("avg_episode_min"),
        "n_short", "n_medium", "n_long",
    )


def title_provider_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (title, provider_id) pairs with their row counts; NULL titles drop."""
    return (catalog.where(F.col("title").isNotNull())
            .groupBy("title", "provider_id").agg(F.count(F.lit(1)).alias("rows")))


def title_reach(catalog: DataFrame) -> DataFrame:
    """For each distinct non-NULL title text, its number of distinct provider_id values.

    Titles compare as exact text; a slug and an id of one provider count twice.
    """
    return _title_stats(title_provider_pairs(catalog)).select("title", "n_providers")


def _title_stats(pairs: DataFrame) -> DataFrame:
    pid = F.col("provider_id")
    return pairs.groupBy("title").agg(
        F.count(pid).alias("n_providers"),
        F.min(pid).alias("only_provider"),
        F.sum(F.when(pid.isNotNull(), F.col("rows"))).alias("provider_rows"),
        F.sum("rows").alias("rows"),
    )


def exclusivity(catalog: DataFrame, measures: DataFrame, providers: DataFrame | None) -> DataFrame:
    """Count and share of each provider's titled rows whose title no other provider_id carries.

    A title's reach counts every provider_id value over all rows, before the
    provider join. A provider with no titled rows is absent.
    """
    stats = _title_stats(title_provider_pairs(catalog))
    exclusive = (stats.where(F.col("n_providers") == 1)
                 .groupBy(F.col("only_provider").alias("provider_id"))
                 .agg(F.sum("provider_rows").alias("n_exclusive")))
    keep = ["provider_id", "n_titled"] + (["provider"] if providers is None else [])
    titled = measures.where(F.col("n_titled") > 0).select(*keep)
    m = _joined(titled.join(exclusive, "provider_id", "left"), providers)
    return exclusive_share(m)


def exclusive_share(measures: DataFrame) -> DataFrame:
    """The exclusivity report of providers whose exclusive and titled rows are counted."""
    n_exclusive = F.coalesce(F.col("n_exclusive"), F.lit(0)).cast("long")
    return measures.where("n_titled > 0").select(
        "provider",
        n_exclusive.alias("n_exclusive"),
        F.col("n_titled").alias("n_titles"),
        pct(n_exclusive, F.col("n_titled")).alias("pct_exclusive"),
    )


def with_title_reach(catalog: DataFrame) -> DataFrame:
    """Every titled row with the number of distinct provider_ids carrying its exact title.

    Joins the rows back to the per-title counts on title. The counts are written
    once as a table in the shared work folder, since both the hot-title check and
    the join read them. Titles that hold more than a thousandth of the rows are
    split over several tasks (see ``joins.skew_split_join``), so one very common
    title does not land in one task.
    """
    rows = catalog.where(F.col("title").isNotNull()).select("id", "provider_id", "category", "title")
    stats = stored(_title_stats(title_provider_pairs(catalog)).select("title", "n_providers", "rows"), "title-stats")
    reach = stats.select("title", "n_providers")
    key_rows = stats.select("title", "rows")
    joined = skew_split_join(rows, reach, "title", key_rows, salt_of=F.xxhash64("id"))
    return joined.select("id", "provider_id", "category", "title", "n_providers")


def with_display_names(report: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``display_name`` by slug, keeping the slug where none is known."""
    names = providers.select(F.col("provider").alias("_slug"), F.col("display_name").alias("_dn"))
    out = report.join(names, report["provider"] == names["_slug"], "left")
    return out.withColumn("display_name", F.coalesce(F.col("_dn"), F.col("provider"))).drop("_slug", "_dn")


def age_rating_profile(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """Rows per provider and age rating, with their share of the provider's rows.

    A NULL rating is its own group. Aggregated by (provider_id, age_rating)
    before the dimension join; the per-provider total is a window over the
    aggregate, partitioned by provider.
    """
    counts = catalog.groupBy("provider_id", "age_rating").agg(F.count(F.lit(1)).alias("n_titles"))
    total = F.sum("n_titles").over(Window.partitionBy("provider_id"))
    shared = counts.withColumn("_total", total)
    joined = with_provider(shared, providers)
    return joined.select("provider", "age_rating", "n_titles",
                         pct(F.col("n_titles"), F.col("_total")).alias("pct_titles"))


def subscription_pairs(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """For every two providers with titles: how many they offer and share, and what both cost.

    Titles are distinct texts. Those that the same set of providers carries are counted together
    first, so pairs are formed from a few sets, not from titles. ``providers`` is a small dimension,
    and the result has a row for each pair of it.
    """
    known = providers.select("provider_id", "provider", "monthly_fee")
    carried = title_provider_pairs(catalog).join(known.select("provider_id"), "provider_id")
    sets = (carried.groupBy("title").agg(F.sort_array(F.collect_set("provider_id")).alias("ids"))
            .groupBy("ids").agg(F.count("*").alias("n")))
    sets = stored(sets, "provider-sets")
    each = (sets.select(F.explode("ids").alias("provider_id"), "n").groupBy("provider_id").agg(F.sum("n").alias("n_titles"))
            .join(known, "provider_id"))
    one, two = (each.select(*[F.col(c).alias(f"{c}_{side}") for c in each.columns]) for side in "ab")
    shared = (sets.select("ids", "n", F.explode("ids").alias("provider_id_a"))
              .select("provider_id_a", "n", F.explode("ids").alias("provider_id_b")).where("provider_id_a < provider_id_b")
              .groupBy("provider_id_a", "provider_id_b").agg(F.sum("n").alias("n_shared")))
    pairs = (one.join(two, F.col("provider_id_a") < F.col("provider_id_b"))
             .join(shared, ["provider_id_a", "provider_id_b"], "left").fillna(0, ["n_shared"])
             .withColumn("n_titles", F.col("n_titles_a") + F.col("n_titles_b") - F.col("n_shared"))
             .withColumn("monthly_fee", F.col("monthly_fee_a") + F.col("monthly_fee_b")))
    return pairs.select("provider_id_a", "provider_id_b", "provider_a", "provider_b", "n_titles_a", "n_titles_b",
                        "n_shared", "n_titles", pct(F.col("n_shared"), F.col("n_titles")).alias("pct_shared"),
                        "monthly_fee", exact_ratio(F.col("monthly_fee"), F.col("n_titles"), 2).alias("cost_per_title"))


def service_bundles(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """The sets of services that no other set beats on both monthly fee and number of titles.

    A set offers every distinct title text that one of its services carries. Each title becomes a bit
    mask of the services that carry it, titles with equal masks are counted together, and every set
    sums the masks that it meets. Services without a fee or without titles take no part. All sets are
    looked at, so there may be `MAX_SERVICES` services at most; more are a ValueError.
    """
    known = providers.where("monthly_fee is not null").select("provider_id", "provider", "monthly_fee")
    carried = title_provider_pairs(catalog).join(known.select("provider_id"), "provider_id")
    sets = stored(carried.groupBy("title").agg(F.sort_array(F.collect_set("provider_id")).alias("ids"))
                  .groupBy("ids").agg(F.count("*").alias("n")), "provider-sets")
    services = (sets.select(F.explode("ids").alias("provider_id")).distinct().join(known, "provider_id")
                .orderBy("provider").limit(MAX_SERVICES + 1).collect())
    if len(services) > MAX_SERVICES:
        raise ValueError(f"the sets of more than {MAX_SERVICES} services are too many to compare")
    if not services:
        return known.limit(0).select(F.col("provider").alias("providers"), F.lit(0).cast("long").alias("n_providers"),
                                     F.col("monthly_fee").cast("decimal(12,2)"), F.lit(0).cast("long").alias("n_titles"))

    def in_set(of: str, values: list) -> list[Column]:
        return [F.when(F.col(of).bitwiseAND(F.lit(1 << i)) != 0, F.lit(v)) for i, v in enumerate(values)]

    bits = [F.when(F.array_contains("ids", s["provider_id"]), 1 << i).otherwise(0) for i, s in enumerate(services)]
    masks = sets.select(sum(bits, F.lit(0)).alias("mask"), "n")
    bundles = F.sequence(F.lit(1), F.lit((1 << len(services)) - 1))
    offered = (masks.select("n", F.explode(F.filter(bundles, lambda b: b.bitwiseAND(F.col("mask")) != 0)).alias("bundle"))
               .groupBy("bundle").agg(F.sum("n").alias("n_titles")))
    fee = sum([F.coalesce(c, F.lit(0)) for c in in_set("bundle", [s["monthly_fee"] for s in services])], F.lit(0))
    slugs = F.array_compact(F.array(*in_set("bundle", [s["provider"] for s in services])))
    priced = offered.select(F.array_join(slugs, ",").alias("providers"), F.size(slugs).cast("long").alias("n_providers"),
                            fee.cast("decimal(12,2)").alias("monthly_fee"), "n_titles")
    # A row for each fee remains to be compared with all cheaper ones.
    best = priced.groupBy("monthly_fee").agg(F.max("n_titles").alias("n_titles"))
    cheaper = F.max("n_titles").over(Window.orderBy("monthly_fee").rowsBetween(Window.unboundedPreceding, -1))
    unbeaten = best.withColumn("_cheaper", cheaper).where("_cheaper is null or n_titles > _cheaper").drop("_cheaper")
    return priced.join(unbeaten, ["monthly_fee", "n_titles"]).select("providers", "n_providers", "monthly_fee", "n_titles")


def top_titles(titles: DataFrame, providers: DataFrame, n: int = 10, pull: int = 1000) -> DataFrame:
    """The ``n`` best-rated titles per provider and release decade.

    ``titles`` has a row for each provider and title. Scores are drawn towards the mean of all rated
    titles as if ``pull`` votes for it were added, so few votes neither lift a title nor shut it out.
    Equal scores go by title key, then category.
    """
    rated = with_provider(titles.where("release_year is not null and imdb_score is not null and imdb_votes >= 0"), providers)
    mean = rated.agg(F.sum(as_exact(F.col("imdb_score"))).cast("double") / F.count("*")).first()[0] or 0.0
    decade = F.lit(DECADES[0][0])
    for name, start, _ in DECADES[1:]:
        decade = F.when(F.col("release_year") >= start, F.lit(name)).otherwise(decade)
    votes = F.col("imdb_votes")
    scored = rated.withColumn("decade", decade).withColumn(
        "weighted_score", (votes * F.col("imdb_score") + F.lit(pull * mean)) / (votes + F.lit(pull)))
    best = Window.partitionBy("provider", "decade").orderBy(F.desc("weighted_score"), "title_key", "category")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "provider", "decade", "rank", "category", "title_key", "title", "release_year", "imdb_score", "imdb_votes", "weighted_score")
