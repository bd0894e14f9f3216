"""The catalog store: a namespace with the catalog and provider tables.

Both tables are external Parquet tables registered in the session catalog, so
they are readable by name from SQL and by path from any job. The catalog table
is a folder of *load folders*, one per append (``batch-<id>``), read together
with ``recursiveFileLookup``. An append writes its whole load folder in
overwrite mode, so re-running a load that failed half-way replaces what it left
instead of adding rows twice; loads never touch each other's folders.

Each load numbers its rows in an id range of its own, reserved in the store, so
loads and streams that run side by side, or stop half-way, never repeat an id.
Only the first reservation reads the catalog, to find what was copied in before.

Nothing here deduplicates rows: the catalog is an append-only bag, and repeated
crawls of one title are expected rows.
"""

from __future__ import annotations

import datetime
import re
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.session import create_file, list_children, make_folder, move_own

# Ids reserved for one load: far more than its rows.
ID_RANGE = 1 << 32

_SAFE = re.compile(r"[^A-Za-z0-9_.-]")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_folder_name(batch_id: str) -> str:
    return "batch-" + _SAFE.sub("_", str(batch_id))


def _load_of_file() -> Column:
    """The name of the folder that a row's file lies in."""
    return F.element_at(F.split("_metadata.file_path", "/"), -2)


class CatalogStore:
    """Paths and tables of one catalog namespace rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "reelscope"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    @property
    def catalog_path(self) -> str:
        """The folder of the catalog: the first one, or what `replace_catalog` last put in its place."""
        versions = [name.partition("=") for name, _ in list_children(self.spark, self.versions_path)]
        return f"{self.root}/{max(versions, key=lambda v: int(v[0]))[2] if versions else 'catalog'}"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/catalog_versions"

    @property
    def crawl_loads_path(self) -> str:
        return f"{self.root}/crawl_loads"

    @property
    def providers_path(self) -> str:
        return f"{self.root}/providers"

    def quarantine_path(self, kind: str) -> str:
        return f"{self.root}/quarantine/{kind}"

    def load_path(self, batch_id: str) -> str:
        return f"{self.catalog_path}/{load_folder_name(batch_id)}"

    @property
    def ranges_path(self) -> str:
        return f"{self.root}/id_ranges"

    # ---- Reading.

    def read_catalog(self) -> DataFrame:
        """Every stored catalog row, with the catalog's fixed schema."""
        return (self.spark.read.schema(schemas.CATALOG).option("recursiveFileLookup", "true")
                .parquet(self.catalog_path))

    def read_loads(self, prefix: str) -> DataFrame:
        """The rows of all loads whose name starts with ``prefix``, from their folders alone."""
        start = load_folder_name(prefix)
        paths = [f"{self.catalog_path}/{name}" for name, is_folder in list_children(self.spark, self.catalog_path)
                 if is_folder and name.startswith(start)]
        if not paths:
            return self.spark.createDataFrame([], schemas.CATALOG)
        return self.spark.read.schema(schemas.CATALOG).parquet(*paths)

    def read_load(self, batch_id: str) -> DataFrame:
        """The rows one load appended."""
        return self.spark.read.schema(schemas.CATALOG).parquet(self.load_path(batch_id))

    def read_crawls(self, batch_ids: dict[int, str]) -> DataFrame:
        """The rows of one load for each crawl, with its ``crawl_id``."""
        if not batch_ids:
            return self.spark.createDataFrame([], schemas.CATALOG).select(F.lit(0).cast("long").alias("crawl_id"), "*")
        crawls = F.broadcast(self.spark.createDataFrame(
            [(load_folder_name(batch), crawl) for crawl, batch in batch_ids.items()], "_load string, crawl_id long"))
        rows = self.spark.read.schema(schemas.CATALOG).parquet(*[self.load_path(batch) for batch in batch_ids.values()])
        return (rows.select("*", _load_of_file().alias("_load")).join(crawls, "_load")
                .select("crawl_id", *schemas.CATALOG_COLUMNS))

    def read_crawl_loads(self) -> DataFrame:
        """The record of crawls loaded; empty before the first."""
        if not list_children(self.spark, self.crawl_loads_path):
            return self.spark.createDataFrame([], schemas.CRAWL_LOADS)
        return (self.spark.read.schema(schemas.CRAWL_LOADS).option("recursiveFileLookup", "true")
                .parquet(self.crawl_loads_path))

    def read_providers(self) -> DataFrame:
        return self.spark.read.schema(schemas.PROVIDERS).parquet(self.providers_path)

    def max_id(self) -> int:
        """The largest stored id, from the id column alone; 0 in an empty store."""
        if not list_children(self.spark, self.catalog_path):
            return 0
        return self.read_catalog().agg(F.max("id")).first()[0] or 0

    # ---- Ids.

    def reserve_ids(self, batch_id: str) -> int:
        """The id above which load ``batch_id`` may number its rows, up to ``ID_RANGE`` of them.

        Ranges are taken by creating a file that must not exist yet, so two loads that run at the
        same time never share one. A load that is run again finds its own range. The first
        reservation also takes all ranges up to the ids stored and recorded so far.
        """
        load, owners = load_folder_name(batch_id), list_children(self.spark, f"{self.ranges_path}/owners")
        own = [int(name.rpartition("=")[2]) for name, _ in owners if name.rpartition("=")[0] == load]
        if own:
            return min(own) * ID_RANGE
        if not owners:
            recorded = self.read_crawl_loads().agg(F.max("last_id")).first()[0] or 0
            self._take_range(max(self.max_id(), recorded) // ID_RANGE)
        number = 1 + max(int(name) for name, _ in list_children(self.spark, f"{self.ranges_path}/taken"))
        while not self._take_range(number):
            number += 1
        create_file(self.spark, f"{self.ranges_path}/owners/{load}={number}")
        return number * ID_RANGE

    def _take_range(self, number: int) -> bool:
        return create_file(self.spark, f"{self.ranges_path}/taken/{number}")

    # ---- Writing.

    def write_load(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Write ``rows`` as load ``batch_id`` (replacing any earlier attempt) and read it back.

        Rows that were not numbered in a range reserved for the load are read for their largest id,
        so that no later load is given the same ones.
        """
        rows.select(*schemas.CATALOG_COLUMNS).write.mode("overwrite").parquet(self.load_path(batch_id))
        written, load = self.read_load(batch_id), load_folder_name(batch_id)
        if not any(name.rpartition("=")[0] == load for name, _ in list_children(self.spark, f"{self.ranges_path}/owners")):
            self._take_range((written.agg(F.max("id")).first()[0] or 0) // ID_RANGE)
        return written

    def record_crawl(self, crawl_id: int, batch_id: str, started_at: datetime.datetime) -> None:
        """Record that load ``batch_id`` has brought in the whole crawl, also when it has no rows."""
        first, last = self.read_load(batch_id).agg(F.min("id"), F.max("id")).first()
        load_id = 1 + (self.read_crawl_loads().agg(F.max("load_id")).first()[0] or 0)
        row = self.spark.createDataFrame(
            [(load_id, crawl_id, started_at, datetime.datetime.now(), first, last)], schemas.CRAWL_LOADS)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.crawl_loads_path}/{load_folder_name(batch_id)}")

    def replace_catalog(self, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the stored catalog as ``change`` gives it, and return it read back.

        The new rows go to a folder beside the old one, with the same load folders, so a load can
        still be run again. Readers see the old catalog until the new one is complete; it is never
        deleted here. Loads must not run meanwhile: one that adds a folder makes this fail, and
        leaves the old catalog in place.
        """
        old, name = self.catalog_path, f"catalog-{uuid.uuid4().hex}"
        loads = sorted(list_children(self.spark, old))
        in_load = F.when(_load_of_file() == old.rpartition("/")[2], "batch-unnamed").otherwise(_load_of_file())
        rows = change(self.read_catalog().select("*", in_load.alias("load")))
        new = f"{self.root}/{name}"
        rows.select(*schemas.CATALOG_COLUMNS, "load").write.partitionBy("load").parquet(new)
        for folder, _ in list_children(self.spark, new):
            if folder.startswith("load="):
                move_own(self.spark, f"{new}/{folder}", f"{new}/{folder.removeprefix('load=')}")
        for load, is_folder in loads:
            if is_folder and not load.startswith(("_", ".")):
                make_folder(self.spark, f"{new}/{load}")
        if sorted(list_children(self.spark, old)) != loads or self.catalog_path != old:
            raise RuntimeError("the catalog changed while it was rewritten; the rewrite was not used")
        number = len(list_children(self.spark, self.versions_path)) + 1
        create_file(self.spark, f"{self.versions_path}/{number}={name}")
        self._move_table(old, new)
        return self.read_catalog()

    def _move_table(self, old: str, new: str) -> None:
        """Let the session catalog's table, if it was made for this store, read the new folder."""
        table = f"`{self.namespace}`.catalog"
        if self.spark.catalog.tableExists(table):
            described = self.spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()
            if urlparse(described["data_type"]).path.rstrip("/") == urlparse(old).path:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
                self.spark.catalog.refreshTable(table)

    def write_quarantine(self, rows: DataFrame, kind: str, batch_id: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path(kind)}/{load_folder_name(batch_id)}")

    def read_quarantine(self, kind: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.quarantine_path(kind))


def init_tables(spark: SparkSession, root: str, providers: DataFrame,
                namespace: str = "reelscope") -> DataFrame:
    """Create the namespace and both tables if absent; seed providers only into an empty table.

    Safe to run any number of times: a second run creates nothing and adds no
    rows. Returns the provider table read back.
    """
    store = CatalogStore(spark, root, namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{store.root}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.catalog ({_ddl(schemas.CATALOG)}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{store.catalog_path}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.providers ({_ddl(schemas.PROVIDERS)}) USING parquet "
              f"LOCATION '{store.providers_path}'")
    table = f"`{namespace}`.providers"
    spark.catalog.refreshTable(table)
    if spark.table(table).limit(1).count() == 0:
        providers.select(*[f.name for f in schemas.PROVIDERS.fields]).write.insertInto(table)
        spark.catalog.refreshTable(table)
    return spark.table(table)


def append_catalog(rows: DataFrame, store: CatalogStore, batch_id: str) -> DataFrame:
    """Append ``rows`` to the catalog by column name, as load ``batch_id``.

    No upsert or dedup: every row is appended, equal rows included. An empty
    ``rows`` writes an empty load and changes no read. Returns the whole catalog
    read back.
    """
    store.write_load(rows, batch_id)
    return store.read_catalog()


def append_catalog_jdbc(rows: DataFrame, url: str, table: str, properties: dict,
                        batch_size: int = 100, num_partitions: int | None = None) -> None:
    """Append catalog rows to a relational table over JDBC, by column name.

    Rows go in ``batch_size`` inserts per round trip, from at most
    ``num_partitions`` parallel connections (coalesced when given, so a large
    cluster does not open one connection per task). Validate the rows first:
    a database rejects the whole batch on one over-long value.
    """
    out = rows.select(*schemas.CATALOG_COLUMNS)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
