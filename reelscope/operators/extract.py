"""Extraction from archived API responses: listings, frontier, details.

The crawler's per-response callbacks become jobs over whole archive tables:

* ``latest_per_key`` keeps one archived copy per request (latest fetch, ties by
  the greatest body) with a ``max(struct)`` aggregate, which combines map-side.
* ``explode_listings`` emits one row per usable edge; a bad edge is skipped alone.
* ``listing_frontier`` finds, per crawl and listing, the unbroken run of pages
  from offset 0 and reports where the listing ended or must resume.
* All of them read bodies as VARIANT, by one strict parse (``_parsed``), which tells an explicit JSON ``null`` from a missing key and lets every leaf be
  type-checked before it is cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import dimension, splittable_join
from reelscope.session import stored

PAGE_SIZE = 40
CATEGORIES = ("filmes", "series")
LISTING_KEYS = ["crawl_id", "provider_id", "category", "page_offset"]
PAIR_KEYS = ["crawl_id", "provider_id", "category"]
EDGES_PATH = "$.data.popularTitles.edges"

# Object type of each category in listing requests: films are movies, anything else shows.
MOVIE_CATEGORY, MOVIE, SHOW = "filmes", "MOVIE", "SHOW"


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: str,
                   stamp: str = "fetched_at") -> DataFrame:
    """One row per key: the payload with the latest stamp, ties by the greatest payload."""
    best = F.max(F.struct(F.col(stamp), F.col(payload))).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, F.col(f"_best.{stamp}").alias(stamp), F.col(f"_best.{payload}").alias(payload)))


def listing_seeds(providers: DataFrame, categories: Sequence[str] = CATEGORIES,
                  base_url: str = "") -> DataFrame:
    """Every provider and category as a first listing request at offset 0.

    The URL is ``base_url + /br/provedor/<slug>/<category>``. Categories are
    exploded from a literal array, so this is a projection of the providers.
    """
    cats = F.explode(F.array(*[F.lit(c) for c in categories])).alias("category")
    seeds = providers.select("provider_id", "provider", cats)
    return seeds.select(
        "provider_id", "category", "provider",
        F.concat(F.lit(base_url + "/br/provedor/"), F.col("provider"), F.lit("/"), F.col("category")).alias("url"),
        F.when(F.col("category") == F.lit(MOVIE_CATEGORY), F.lit(MOVIE)).otherwise(F.lit(SHOW)).alias("object_type"),
        F.lit(0).cast("int").alias("page_offset"),
    )


def explode_listings(listing_pages: DataFrame) -> DataFrame:
    """One row per listed edge whose ``node.content.fullPath`` is a non-empty string.

    Pages repeated for one request are read once (latest fetch). Invalid JSON or
    empty, null or missing edges give no rows.
    """
    edges = listed_pages(listing_pages).select(*LISTING_KEYS, F.posexplode("_edges").alias("edge_index", "_edge"))
    edge = F.col("_edge")
    leaves = edges.select(*LISTING_KEYS, F.col("edge_index").cast("int"),
                          F.try_variant_get(edge, "$.node.id", "string").alias("node_id"),
                          F.try_variant_get(edge, "$.node.content.title", "string").alias("title"),
                          edge_path(edge).alias("path"))
    return leaves.where(F.col("path") != F.lit(""))


def listed_pages(listing_pages: DataFrame) -> DataFrame:
    """The latest copy of each page: its edges, and ``kind``: what they mean for the listing.

    ``failed`` without valid JSON, ``more`` with an edge, else ``ended``.
    """
    pages = _parsed(latest_per_key(listing_pages, LISTING_KEYS, "body"))
    edges = F.try_variant_get(F.col("_v"), EDGES_PATH, "array<variant>")
    kind = (F.when(F.col("_v").isNull(), F.lit("failed"))
            .when(F.coalesce(F.size(edges), F.lit(-1)) > 0, F.lit("more"))
            .otherwise(F.lit("ended")))
    return pages.select(*LISTING_KEYS, edges.alias("_edges"), kind.alias("kind"))


def edge_path(edge: Column) -> Column:
    """The path of a listed title, or NULL when it is not a string."""
    path = F.try_variant_get(edge, "$.node.content.fullPath", "variant")
    return F.when(F.schema_of_variant(path) == F.lit("STRING"), F.try_variant_get(path, "$", "string"))


def listing_frontier(listing_pages: DataFrame, seeds: DataFrame,
                     page_size: int = PAGE_SIZE) -> DataFrame:
    """Per crawl and seed pair: ``ended``, ``failed`` or ``open``, the next offset and pages read.

    Pages are walked at offsets 0, ``page_size``, ... : a missing page leaves the
    listing ``open`` at that offset, an invalid body is ``failed`` there, and a page
    with no edges ``ended`` it. Any page with an edge continues the walk; pages
    past the first stop are ignored. A pair never listed is ``open`` at 0.
    """
    return frontier(listed_pages(listing_pages), listing_pages.select("crawl_id"), seeds, page_size)


def frontier(pages: DataFrame, crawls: DataFrame, seeds: DataFrame, page_size: int) -> DataFrame:
    """`listing_frontier` of pages whose ``kind`` is known."""
    step = (F.col("page_offset") / F.lit(page_size)).cast("long")
    on_grid = (F.col("page_offset") >= 0) & (F.pmod(F.col("page_offset"), F.lit(page_size)) == 0)
    walked = pages.where(on_grid).select(*PAIR_KEYS, step.alias("step"), "kind")
    more = walked.where(F.col("kind") == "more")
    w = Window.partitionBy(*PAIR_KEYS).orderBy("step")
    prefix = (more.withColumn("_rn", F.row_number().over(w) - 1)
              .groupBy(*PAIR_KEYS)
              .agg(F.count(F.when(F.col("_rn") == F.col("step"), F.lit(1))).alias("pages_read")))
    stops = walked.where(F.col("kind") != "more").select(*PAIR_KEYS, "step", F.col("kind").alias("stop_kind"))
    # The result has one row per crawl and seed pair by definition, so it is the
    # product of two small, size-checked dimensions (crawl runs and seed pairs).
    grid = seeds.select("provider_id", "category").crossJoin(dimension(crawls.distinct()))
    out = (grid.join(prefix, PAIR_KEYS, "left")
           .withColumn("pages_read", F.coalesce(F.col("pages_read"), F.lit(0)))
           .join(stops.withColumnRenamed("step", "pages_read"), PAIR_KEYS + ["pages_read"], "left"))
    status = F.coalesce(F.col("stop_kind"), F.lit("open"))
    next_offset = F.when(status != F.lit("ended"), (F.col("pages_read") * page_size).cast("int"))
    return out.select(*PAIR_KEYS, status.alias("status"), next_offset.alias("next_offset"),
                      F.col("pages_read").cast("int").alias("pages_read"))


def attach_details(listed: DataFrame, title_details: DataFrame) -> DataFrame:
    """Pair each listed edge with its crawl's detail response for the same path.

    The latest response per (crawl_id, path) is used; listed edges without one
    drop, and responses no listing names are ignored. A title listed twice gives
    two rows with the same body.
    """
    details = latest_per_key(title_details, ["crawl_id", "path"], "body").drop("fetched_at")
    return (splittable_join(listed, details, ["crawl_id", "path"])
            .select(*LISTING_KEYS, "edge_index", "path", "body"))


# ---- Detail bodies as VARIANT.

DETAIL_NULL_PATHS = (
    ("null_data", "$.data"),
    ("null_urlV2", "$.data.urlV2"),
    ("null_node", "$.data.urlV2.node"),
    ("null_content", "$.data.urlV2.node.content"),
    ("null_scoring", "$.data.urlV2.node.content.scoring"),
)
_CONTENT = "$.data.urlV2.node.content"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _parsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the body parsed as VARIANT (``_v``) and whether it is a JSON object (``_obj``).

    The parse is produced by a one-row ``inline``: the optimizer neither pushes
    filters on its result below that generator nor inlines it into later
    projections, so each body is parsed exactly once. It is parsed as the first
    of two elements of an array, since the parser ignores text after a complete value. The second is
    the body's hash, and the body counts only if that is found right behind it.
    Objects that repeat a key are valid JSON; the last value counts.
    """
    closed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))
    parsed = F.struct(closed.alias("_a"), F.col(body).rlike(r"^[ \t\n\r]*\{").alias("_obj"))
    conf, repeated = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(repeated, "false")
    # The setting is read when the expression is analyzed, which happens right here.
    conf.set(repeated, "true")
    try:
        read = df.select(*df.columns, F.inline(F.array(parsed)))
    finally:
        conf.set(repeated, before)
    one = F.try_variant_get(F.col("_a"), "$[1]", "long") == F.xxhash64(body)
    return read.select(*df.columns, F.when(one, F.variant_get(F.col("_a"), "$[0]", "variant")).alias("_v"), "_obj")


def _with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: why a parsed detail body cannot become an item, or NULL when it can.

    ``invalid_json`` when it is not a JSON object; otherwise the first explicit
    ``null`` along data, urlV2, node, content, scoring. Missing keys are fine.
    """
    v = F.col("_v")
    nulls = parsed.select(*parsed.columns, *[
        F.coalesce(F.is_variant_null(F.variant_get(v, path, "variant")), F.lit(False)).alias(f"_{name}")
        for name, path in DETAIL_NULL_PATHS])
    reason = F.when(v.isNull() | ~F.col("_obj"), F.lit("invalid_json"))
    for name, _ in DETAIL_NULL_PATHS:
        reason = reason.when(F.col(f"_{name}"), F.lit(name))
    return nulls.select(*parsed.columns, reason.alias("reason"))


# Detail fields: output column, path under the response, JSON kind.
DETAIL_FIELDS = (
    ("title", "$.data.urlV2.heading1", "string"),
    ("release_year", f"{_CONTENT}.originalReleaseYear", "int"),
    ("runtime_min", f"{_CONTENT}.runtime", "int"),
    ("imdb_score", f"{_CONTENT}.scoring.imdbScore", "number"),
    ("imdb_votes", f"{_CONTENT}.scoring.imdbVotes", "number"),
    ("age_rating", f"{_CONTENT}.ageCertification", "string"),
    ("synopsis", f"{_CONTENT}.shortDescription", "string"),
)


def _typed_leaf(node: Column, kind_name: Column, kind: str) -> Column:
    """A leaf's value when its JSON type matches ``kind``, else NULL."""
    if kind == "string":
        return F.when(kind_name == F.lit("STRING"), F.variant_get(node, "$", "string"))
    if kind == "int":
        return F.when(kind_name.isin(*_INTEGER_TYPES), F.try_variant_get(node, "$", "int"))
    numeric = kind_name.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | kind_name.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(node, "$", "double"))


def _truncated_int(x: Column) -> Column:
    return F.when((x > F.lit(-(2 ** 31) - 1)) & (x < F.lit(2 ** 31)), x.cast("int"))


def flatten_details(paired: DataFrame, base_url: str = "",
                    keys: Sequence[str] = (*LISTING_KEYS, "edge_index")) -> DataFrame:
    """Project the seven detail fields of each paired response into a typed API item.

    Rejected bodies (see ``rejected_details``) drop. A missing key or a value of
    the wrong JSON type gives NULL; votes written as ``1234.0`` are truncated to
    1234. ``url`` is ``base_url + path``. The body is parsed once per row; each
    leaf is extracted once and then type-checked.
    """
    keys = list(keys)
    carried = keys + ([] if "path" in keys else ["path"])
    kept = _with_reason(_parsed(paired.select(*carried, "body"))).where(F.col("reason").isNull())
    leaves = kept.select(*carried, *[F.variant_get(F.col("_v"), path, "variant").alias(f"_{name}")
                                     for name, path, _ in DETAIL_FIELDS])
    kinds = leaves.select(*leaves.columns, *[F.schema_of_variant(F.col(f"_{name}")).alias(f"_k_{name}")
                                             for name, _, _ in DETAIL_FIELDS])
    values = {name: _typed_leaf(F.col(f"_{name}"), F.col(f"_k_{name}"), kind) for name, _, kind in DETAIL_FIELDS}
    values["imdb_votes"] = _truncated_int(values["imdb_votes"])
    return kinds.select(*keys, *[values[name].alias(name) for name, _, _ in DETAIL_FIELDS],
                        F.concat(F.lit(base_url), F.col("path")).alias("url"))


def details_for_listings(listed: DataFrame, title_details: DataFrame, base_url: str = "") -> DataFrame:
    """Listed edges with their typed detail fields: the same rows as
    ``flatten_details(attach_details(listed, title_details))``.

    Each deduplicated response is parsed once per crawl and path before the
    join, so a title listed by every provider is read once and the join carries
    small typed rows instead of response bodies.
    """
    details = latest_per_key(title_details, ["crawl_id", "path"], "body").drop("fetched_at")
    typed = flatten_details(details, base_url=base_url, keys=("crawl_id", "path"))
    edges = listed.select(*LISTING_KEYS, "edge_index", "path")
    joined = splittable_join(edges, typed, ["crawl_id", "path"])
    return joined.select(*LISTING_KEYS, "edge_index", *[name for name, _, _ in DETAIL_FIELDS], "url")


def rejected_details(title_details: DataFrame) -> DataFrame:
    """Every archived detail response (repeats included) that cannot become an item, with why."""
    checked = _with_reason(_parsed(title_details.select("crawl_id", "path", "fetched_at", "body")))
    return checked.where(F.col("reason").isNotNull()).select("crawl_id", "path", "fetched_at", "reason")


def listing_sizes(listing_pages: DataFrame) -> DataFrame:
    """Per crawl, provider and category: listed edges and distinct listed paths.

    Tracks how each provider's listed catalog changes from crawl to crawl.
    """
    edges = explode_listings(listing_pages)
    return (edges.groupBy(*PAIR_KEYS)
            .agg(F.count(F.lit(1)).alias("n_listed"), F.countDistinct("path").alias("n_paths")))


def crawl_changes(listing_pages: DataFrame, seeds: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per provider and category, titles added, removed and kept between consecutive complete crawls.

    Only crawls whose listing ``ended`` (walked to its empty last page) take
    part, so a crawl that stopped early does not show its unread titles as
    removed. Titles compare by path. Each path of a crawl is tagged as the
    "before" side of the step to the next complete crawl and the "after" side
    of the step from the previous one; two aggregates then count the sides,
    with no join on path. Bodies are parsed once, and only their paths are stored.
    """
    listed = F.filter(F.transform("_edges", edge_path), lambda path: path != F.lit(""))
    pages = stored(listed_pages(listing_pages).select(*LISTING_KEYS, "kind", listed.alias("paths")), "listed-paths")
    complete = (frontier(pages, pages.select("crawl_id"), seeds, page_size)
                .where(F.col("status") == "ended").select(*PAIR_KEYS))
    w = Window.partitionBy("provider_id", "category").orderBy("crawl_id")
    steps = dimension(complete.select(*PAIR_KEYS, F.lag("crawl_id").over(w).alias("prev_crawl"),
                                      F.lead("crawl_id").over(w).alias("next_crawl")))
    paths = pages.select(*PAIR_KEYS, F.explode("paths").alias("path")).distinct()
    tagged = paths.join(steps, PAIR_KEYS, "inner")
    before = tagged.where(F.col("next_crawl").isNotNull()).select(
        "provider_id", "category", F.col("crawl_id").alias("from_crawl"), F.col("next_crawl").alias("to_crawl"),
        "path", F.lit(1).alias("_before"), F.lit(0).alias("_after"))
    after = tagged.where(F.col("prev_crawl").isNotNull()).select(
        "provider_id", "category", F.col("prev_crawl").alias("from_crawl"), F.col("crawl_id").alias("to_crawl"),
        "path", F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    step_keys = ["provider_id", "category", "from_crawl", "to_crawl"]
    per_path = (before.unionByName(after).groupBy(*step_keys, "path")
                .agg(F.max("_before").alias("b"), F.max("_after").alias("a")))
    counted = per_path.groupBy(*step_keys).agg(
        F.count(F.when((F.col("b") == 0) & (F.col("a") == 1), F.lit(1))).alias("n_added"),
        F.count(F.when((F.col("b") == 1) & (F.col("a") == 0), F.lit(1))).alias("n_removed"),
        F.count(F.when((F.col("b") == 1) & (F.col("a") == 1), F.lit(1))).alias("n_kept"))
    pairs = steps.where(F.col("next_crawl").isNotNull()).select(
        "provider_id", "category", F.col("crawl_id").alias("from_crawl"), F.col("next_crawl").alias("to_crawl"))
    out = pairs.join(counted, step_keys, "left")
    return out.select(*step_keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("n_added", "n_removed", "n_kept")])
