"""Batch ingest jobs: archived responses or staged items into the catalog store.

Every load follows the same steps:

1. Build the cleaned rows with the extraction and cleansing operators.
2. Check them against the catalog constraints; rejected responses and invalid
   rows go to quarantine tables, with their reasons.
3. Stage the valid rows (without ids) as Parquet in the shared work folder. This
   cuts the lineage, and numbering a file scan is reproducible, so a retried task
   assigns the same ids.
4. Number the staged rows in the id range that the store reserves for the load, and
   write them as the load's folder.

A load is named by ``batch_id``. Archive loads take a fingerprint of their input keys by
default, so running the same archive again (for example after a failed write) replaces the
earlier attempt instead of appending a second copy. Items have no keys and may repeat: each
``append_items`` call is a new load unless a caller who retries passes the same ``batch_id``.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.operators import cleanse as C
from reelscope.operators import extract as X
from reelscope.operators import validate as V
from reelscope.operators import web as W
from reelscope.operators.history import latest_loads
from reelscope.operators.joins import dimension
from reelscope.operators.repair import repair_rows
from reelscope.plans import extract as _X
from reelscope.plans import reports as _R
from reelscope.plans.extract import SITE
from reelscope.plans.loads import not_loaded
from reelscope.plans.reports import ReportSet
from reelscope.session import delete_own, stored, work_dir
from reelscope.sources.store import ID_RANGE, CatalogStore
from reelscope.sources.tables import Tables


@dataclass
class LoadRows:
    """The rows of one load before storage.

    ``checked`` holds every cleaned row with its ``violations``; ``rejected`` the
    archived responses that could not become rows, with reasons.
    """

    checked: DataFrame
    rejected: DataFrame | None = None

    @property
    def valid(self) -> DataFrame:
        return V.split_valid(self.checked)[0]

    @property
    def invalid(self) -> DataFrame:
        return V.split_valid(self.checked)[1]


def api_rows(listing_pages: DataFrame, title_details: DataFrame, site: str = SITE) -> LoadRows:
    """Catalog rows from archived API responses: one per listed edge with a usable detail."""
    items = X.details_for_listings(X.explode_listings(listing_pages), title_details, base_url=site)
    return LoadRows(V.validate_rows(C.clean_api_items(items)), X.rejected_details(title_details))


def html_rows(grid_pages: DataFrame, title_pages: DataFrame, providers: DataFrame) -> LoadRows:
    """Catalog rows from archived web grids and title pages, slugs mapped to provider ids."""
    fields = W.fields_for_links(W.extract_links(grid_pages), title_pages)
    return LoadRows(V.validate_rows(C.clean_html_items(W.web_items(fields), providers)))


def fingerprint(*frames: tuple[DataFrame, list[str]]) -> str:
    """An order-independent fingerprint of the given key columns of the given frames."""
    parts = []
    for df, cols in frames:
        agg = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{agg['n']}-{int(agg['h'] or 0) & 0xFFFFFFFFFFFF:012x}")
    return "_".join(parts)


def store_load(spark: SparkSession, rows: LoadRows, store: CatalogStore, batch_id: str) -> DataFrame:
    """Quarantine, stage, number and write one load; return the appended rows read back.

    The checked rows are computed once, into the staging copy; the quarantine
    and the numbered load are both read from it.
    """
    if rows.rejected is not None:
        store.write_quarantine(rows.rejected, "rejected_responses", batch_id)
    staging = f"{work_dir(spark)}/stage-{uuid.uuid4().hex}"
    rows.checked.select(*schemas.CATALOG_ROW_COLUMNS, "violations").write.parquet(staging)
    try:
        valid, invalid = V.split_valid(spark.read.parquet(staging))
        store.write_quarantine(invalid, "invalid_rows", batch_id)
        return store.write_load(V.number_stored(valid, store.reserve_ids(batch_id), ID_RANGE), batch_id)
    finally:
        delete_own(spark, staging)


def api_catalog_ingest(spark: SparkSession, listing_pages: DataFrame, title_details: DataFrame,
                       store: CatalogStore, batch_id: str | None = None, site: str = SITE) -> DataFrame:
    """Load archived listing and detail responses into the catalog; return the appended rows."""
    if batch_id is None:
        batch_id = "api-" + fingerprint((listing_pages, ["crawl_id", "provider_id", "category", "page_offset",
                                                        "fetched_at"]),
                                        (title_details, ["crawl_id", "path", "fetched_at"]))
    return store_load(spark, api_rows(listing_pages, title_details, site), store, batch_id)


def html_catalog_ingest(spark: SparkSession, grid_pages: DataFrame, title_pages: DataFrame,
                        providers: DataFrame, store: CatalogStore, batch_id: str | None = None) -> DataFrame:
    """Load archived web grids and title pages into the catalog; return the appended rows."""
    if batch_id is None:
        batch_id = "web-" + fingerprint((grid_pages, ["crawl_id", "provider", "category", "page_no", "fetched_at"]),
                                        (title_pages, ["crawl_id", "url", "fetched_at"]))
    return store_load(spark, html_rows(grid_pages, title_pages, dimension(providers)), store, batch_id)


def new_crawl_ingest(spark: SparkSession, archives: dict[str, DataFrame], providers: DataFrame,
                     store: CatalogStore) -> DataFrame:
    """Load every archived crawl that the store has no finished load of; return the appended rows.

    ``archives`` holds the four archive tables by name. The rows of all pending crawls are built in one
    pass and stored by crawl. A crawl's API and web responses make up one load, recorded when all its
    rows are stored. After a failure, the next run takes up the crawls not yet recorded, and a load that
    was cut short is replaced.
    """
    pending = not_loaded(archives, store.read_crawl_loads()).where("crawl_id is not null")
    loads = {r["crawl_id"]: f"crawl-{r['crawl_id']}" for r in pending.select("crawl_id").orderBy("crawl_id").collect()}
    if loads:
        started = datetime.datetime.now()
        own = {name: archive.where(F.col("crawl_id").isin(list(loads))) for name, archive in archives.items()}
        items = X.details_for_listings(X.explode_listings(own["listing_pages"]), own["title_details"], base_url=SITE)
        fields = W.fields_for_links(W.extract_links(own["grid_pages"]), own["title_pages"])
        rows = C.clean_api_items(items, carry=["crawl_id"]).unionByName(
            C.clean_html_items(fields, dimension(providers), carry=["crawl_id"]))
        checked = stored(V.validate_rows(rows), "crawled-rows", "crawl_id")
        rejected = stored(X.rejected_details(own["title_details"]).withColumn("_crawl", F.col("crawl_id")), "rejected-responses", "_crawl")
    for crawl, batch_id in loads.items():
        load = LoadRows(checked.where(F.col("crawl_id") == crawl), rejected.where(F.col("_crawl") == crawl).drop("_crawl"))
        store_load(spark, load, store, batch_id)
        store.record_crawl(crawl, batch_id, started)
    return store.read_crawls(loads)


def repair_catalog(store: CatalogStore, providers: DataFrame) -> DataFrame:
    """Mend the stored catalog's provider ids and runtimes (`repair.repair_rows`); return it read back."""
    return store.replace_catalog(lambda rows: repair_rows(rows, providers))


def remove_repeated_loads(store: CatalogStore, loads: DataFrame | None = None) -> DataFrame:
    """Keep only the latest load of each crawl in the stored catalog (`history.latest_loads`); return it read back.

    Uses the store's own record of loads unless another is given.
    """
    recorded = store.read_crawl_loads() if loads is None else loads
    return store.replace_catalog(lambda rows: latest_loads(rows, recorded))


def append_items(spark: SparkSession, items: DataFrame, store: CatalogStore,
                 batch_id: str | None = None) -> DataFrame:
    """Clean, check, number and append API items; return the whole catalog read back."""
    if batch_id is None:
        batch_id = f"items-{uuid.uuid4().hex}"
    store_load(spark, LoadRows(V.validate_rows(C.clean_api_items(items))), store, batch_id)
    return store.read_catalog()


def crawl_catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: the size report of the catalog found in the archived API responses alone.

    Rejected responses and rows failing the catalog checks are left out, exactly
    as the API load would quarantine them.
    """
    t = Tables(spark, tables_dir)
    rows = api_rows(t.listing_pages(), t.title_details()).valid
    return ReportSet(rows, t.providers(), as_of_year=datetime.date.today().year).size()


def post_ingest_exclusivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusivity over the stored catalog plus the valid rows a load of the archives adds."""
    t = Tables(spark, tables_dir)
    new = api_rows(t.listing_pages(), t.title_details()).valid
    bag = t.catalog().select(*schemas.CATALOG_ROW_COLUMNS).unionByName(new.select(*schemas.CATALOG_ROW_COLUMNS))
    return ReportSet(bag, t.providers(), as_of_year=datetime.date.today().year).exclusivity()


# ---- Plain-SQL statements of the crawl reports, built on the extraction and report statements.

# The catalog constraints that a crawled row can break.
VALID_ROW_SQL = """
length(provider_id) BETWEEN 1 AND 50 AND length(category) BETWEEN 1 AND 20 AND coalesce(length(title), 0) <= 200
  AND coalesce(length(age_rating), 0) <= 20 AND coalesce(length(url), 0) <= 500
"""

# Valid rows a load of the archives adds (empty strings as NULL, catalog constraints applied).
_VALID_CRAWL_ROWS = f"""
SELECT * FROM (
  SELECT NULLIF(provider_id, '') AS provider_id, NULLIF(category, '') AS category,
         NULLIF(title, '') AS title, NULLIF(age_rating, '') AS age_rating, NULLIF(url, '') AS url
  FROM ({_X.FLATTEN_DETAILS_SQL}) f) r
WHERE {VALID_ROW_SQL}
"""

CRAWL_CATALOG_SIZE_SQL = (f"WITH bag AS ({_VALID_CRAWL_ROWS})\n"
                          + _R.CATALOG_SIZE_SQL.replace("FROM catalog", "FROM bag"))

POST_INGEST_EXCLUSIVITY_SQL = (
    f"WITH bag AS (SELECT provider_id, category, title FROM catalog UNION ALL "
    f"SELECT provider_id, category, title FROM ({_VALID_CRAWL_ROWS}) v)\n"
    + _R.EXCLUSIVITY_SQL.replace("FROM catalog", "FROM bag"))

_RUNTIME = "'(?:([0-9]+)h(?: ([0-9]+)min)?|([0-9]+)min)'"
_MINUTES = " + ".join(f"{unit} * CAST('0' || regexp_extract(runtime_text, {_RUNTIME}, {group}) AS HUGEINT)"
                      for group, unit in ((1, 60), (2, 1), (3, 1)))
REPAIR_CATALOG_SQL = f"""
SELECT * REPLACE (
  CASE WHEN provider_id IN (SELECT provider_id FROM providers) THEN provider_id
       ELSE coalesce((SELECT min(p.provider_id) FROM providers p WHERE p.provider = c.provider_id), provider_id)
  END AS provider_id,
  coalesce(runtime_min, CASE WHEN regexp_full_match(runtime_text, {_RUNTIME}) THEN TRY_CAST({_MINUTES} AS INTEGER) END)
    AS runtime_min)
FROM catalog c
"""
