"""Spark jobs over archived web pages: grid links, page pairing, title fields.

Deduplication and pairing are ordinary aggregates and equi-joins; only the
HTML reading runs in Python, Arrow-batched (``mapInPandas`` for the links, a
struct-returning pandas UDF for the fields), once per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators import html as H
from reelscope.operators.joins import splittable_join

GRID_KEYS = ["crawl_id", "provider", "category", "page_no"]
LINK_KEYS = [*GRID_KEYS, "item_index"]

_LINKS_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("link", T.StringType()),
])
_FIELDS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in H.FIELD_NAMES])


def latest_pages(df: DataFrame, keys: list[str], payload: list[str], stamp: str = "fetched_at") -> DataFrame:
    """One row per key: the columns of the latest fetch, ties by the greatest payload.

    A ``max(struct)`` aggregate: each map task keeps one copy per key before the
    shuffle, so a page fetched very many times (even a third of the archive)
    sends one row per task, not all its copies to one reducer.
    """
    best = F.max(F.struct(F.col(stamp), *[F.col(c) for c in payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [stamp, *payload]]))


def extract_links(grid_pages: DataFrame) -> DataFrame:
    """One row per grid item with a linked anchor: its first href, resolved against the page URL."""
    pages = latest_pages(grid_pages, GRID_KEYS, ["html", "url"]).select(*GRID_KEYS, "url", "html")

    def run(batches):
        return H.links_batches(batches, GRID_KEYS)

    return pages.mapInPandas(run, _LINKS_SCHEMA)


def attach_title_pages(links: DataFrame, title_pages: DataFrame) -> DataFrame:
    """Pair each grid link with its crawl's latest title page at exactly that URL."""
    pages = latest_pages(title_pages, ["crawl_id", "url"], ["html"]).drop("fetched_at")
    keyed = links.withColumnRenamed("link", "url")
    pairs = splittable_join(keyed, pages, ["crawl_id", "url"])
    return pairs.select(*LINK_KEYS, "url", "html")


@F.pandas_udf(_FIELDS_SCHEMA)
def _page_fields(html):
    return H.fields_frame(html)


def extract_fields(paired: DataFrame) -> DataFrame:
    """The six text fields of each paired title page; NULL for a missing part."""
    parsed = paired.select(*LINK_KEYS, "url", _page_fields(F.col("html")).alias("_f"))
    return parsed.select(*LINK_KEYS, *[F.col(f"_f.{n}").alias(n) for n in H.FIELD_NAMES], "url")


def page_fields(title_pages: DataFrame) -> DataFrame:
    """The six text fields of each archived title page (latest fetch per crawl and URL).

    Each page is parsed once, however many grid items link to it.
    """
    pages = latest_pages(title_pages, ["crawl_id", "url"], ["html"])
    parsed = pages.select("crawl_id", "url", _page_fields(F.col("html")).alias("_f"))
    return parsed.select("crawl_id", "url", *[F.col(f"_f.{n}").alias(n) for n in H.FIELD_NAMES])


def fields_for_links(links: DataFrame, title_pages: DataFrame) -> DataFrame:
    """Grid links paired with their title page's fields: the same rows as
    ``extract_fields(attach_title_pages(links, title_pages))``.

    Pages are parsed before the join, so a page linked from many grid items is
    read once and the join moves small field rows instead of HTML; a URL linked
    from a very large share of items is a skewed join key that AQE splits.
    """
    keyed = links.withColumnRenamed("link", "url")
    joined = splittable_join(keyed, page_fields(title_pages), ["crawl_id", "url"])
    return joined.select(*LINK_KEYS, *H.FIELD_NAMES, "url")


def web_items(fields: DataFrame) -> DataFrame:
    """Title-page fields shaped as the web crawler's items (slug, category, texts, url)."""
    return fields.select("provider", "category", "title", "year_text", "runtime_text", "rating_text",
                         "age_rating", "synopsis", "url")


def refetch_title_pages(title_pages: DataFrame) -> DataFrame:
    """Title pages to fetch again: the latest archived copy yields none of the six fields.

    Access-denied and error pages parse to all-NULL items; listing them (with the
    fetch time of the copy that failed) replaces retrying inside the crawler.
    """
    pages = latest_pages(title_pages, ["crawl_id", "url"], ["html"])
    parsed = pages.select("crawl_id", "url", "fetched_at", _page_fields(F.col("html")).alias("_f"))
    empty = F.lit(True)
    for n in H.FIELD_NAMES:
        empty = empty & F.col(f"_f.{n}").isNull()
    return parsed.where(empty).select("crawl_id", "url", "fetched_at", F.lit("no_fields").alias("reason"))
