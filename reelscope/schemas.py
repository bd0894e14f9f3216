"""Fixed schemas of every table the engine reads or writes.

Reading with these schemas (never inferring) keeps types stable across files
written by different crawls and lets Parquet prune columns the query does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
FEE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The stored catalog fact table: one row per crawled (provider, category, title) occurrence.
CATALOG = _struct(
    ("id", L),
    ("provider_id", S),
    ("category", S),
    ("title", S),
    ("release_year", I),
    ("runtime_text", S),
    ("runtime_min", I),
    ("imdb_score", D),
    ("imdb_votes", I),
    ("age_rating", S),
    ("synopsis", S),
    ("url", S),
    ("extracted_at", TS),
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
# A cleaned row before it gets an id.
CATALOG_ROW = T.StructType(CATALOG.fields[1:])
CATALOG_ROW_COLUMNS = CATALOG_COLUMNS[1:]

# The provider dimension: three-letter id, slug, cheapest monthly fee, display name.
PROVIDERS = _struct(
    ("provider_id", S),
    ("provider", S),
    ("monthly_fee", FEE),
    ("display_name", S),
)

# Archived listing responses, one per requested page.
LISTING_PAGES = _struct(
    ("crawl_id", L),
    ("provider_id", S),
    ("category", S),
    ("page_offset", I),
    ("fetched_at", TS),
    ("body", S),
)

# Archived title detail responses.
TITLE_DETAILS = _struct(
    ("crawl_id", L),
    ("path", S),
    ("fetched_at", TS),
    ("body", S),
)

# Archived web listing grids.
GRID_PAGES = _struct(
    ("crawl_id", L),
    ("provider", S),
    ("category", S),
    ("url", S),
    ("page_no", I),
    ("fetched_at", TS),
    ("html", S),
)

# Archived web title pages.
TITLE_PAGES = _struct(
    ("crawl_id", L),
    ("url", S),
    ("fetched_at", TS),
    ("html", S),
)

# Typed items as the API crawler emits them.
API_ITEMS = _struct(
    ("provider_id", S),
    ("category", S),
    ("title", S),
    ("release_year", I),
    ("runtime_min", I),
    ("imdb_score", D),
    ("imdb_votes", I),
    ("age_rating", S),
    ("synopsis", S),
    ("url", S),
    ("emitted_at", TS),
)

# All-text items as the web crawler emits them.
HTML_ITEMS = _struct(
    ("provider", S),
    ("category", S),
    ("title", S),
    ("year_text", S),
    ("runtime_text", S),
    ("rating_text", S),
    ("age_rating", S),
    ("synopsis", S),
    ("url", S),
    ("emitted_at", TS),
)

# The record of loads into the catalog, one row for each attempt to load a crawl.
CRAWL_LOADS = _struct(
    ("load_id", L),
    ("crawl_id", L),
    ("started_at", TS),
    ("finished_at", TS),
    ("first_id", L),
    ("last_id", L),
)

TABLES: dict[str, T.StructType] = {
    "catalog": CATALOG,
    "providers": PROVIDERS,
    "listing_pages": LISTING_PAGES,
    "title_details": TITLE_DETAILS,
    "grid_pages": GRID_PAGES,
    "title_pages": TITLE_PAGES,
    "api_items": API_ITEMS,
    "html_items": HTML_ITEMS,
    "crawl_loads": CRAWL_LOADS,
}
