"""Streaming ingest of crawler items into the catalog store.

Items arrive as Parquet files in a landing folder. A file-source stream reads
them with a fixed schema, ``maxFilesPerTrigger`` files per micro-batch, and
``foreachBatch`` cleans, checks, numbers and writes each micro-batch as a load of its own:

* The micro-batch's load folder is named by the query name and batch id and
  written in overwrite mode. Spark replays a batch after a failure with the
  same files and the same batch id, so a replay replaces its own earlier output
  and adds no duplicate rows.
* Each micro-batch numbers its rows in an id range that the store reserves for it by
  name, so a replay uses the same range, and streams on one store never share one.
* ``trigger(availableNow=True)`` processes everything that has landed, the last
  partial batch included, and stops; the checkpoint makes the next run resume
  after the last committed batch without loss.

No watermark or event-time logic is involved: arrival order and late
``emitted_at`` values do not change which rows are appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelscope import schemas
from reelscope.operators import cleanse as C
from reelscope.operators import validate as V
from reelscope.operators.joins import dimension
from reelscope.plans.ingest import LoadRows, store_load
from reelscope.sources.store import CatalogStore

def item_stream(spark: SparkSession, landing: str, schema: StructType,
                max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the item files landing in ``landing``, read with a fixed schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def stream_ingest(spark: SparkSession, items: DataFrame, clean: Callable[[DataFrame], DataFrame],
                  store: CatalogStore, checkpoint: str, query_name: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Clean, check and append each micro-batch of ``items`` to the catalog store.

    ``clean`` maps raw items to catalog rows without ids. Invalid rows go to the
    ``invalid_rows`` quarantine, one folder per micro-batch.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = LoadRows(V.validate_rows(clean(batch)))
        store_load(batch.sparkSession, rows, store, f"{query_name}-{batch_id:010d}")

    writer = (items.writeStream.queryName(query_name).option("checkpointLocation", f"{checkpoint}/state")
              .foreachBatch(load_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def api_item_stream(spark: SparkSession, landing: str, store: CatalogStore, checkpoint: str,
                    max_files_per_trigger: int = 1, query_name: str = "api_items") -> StreamingQuery:
    """Stream API item files into the catalog (clean, check, stamp per micro-batch, append)."""
    items = item_stream(spark, landing, schemas.API_ITEMS, max_files_per_trigger)
    return stream_ingest(spark, items, C.clean_api_items, store, checkpoint, query_name)


def html_item_stream(spark: SparkSession, landing: str, providers: DataFrame, store: CatalogStore,
                     checkpoint: str, max_files_per_trigger: int = 1,
                     query_name: str = "html_items") -> StreamingQuery:
    """Stream web item files into the catalog, mapping slugs to provider ids."""
    items = item_stream(spark, landing, schemas.HTML_ITEMS, max_files_per_trigger)
    dim = dimension(providers.select("provider_id", "provider"))
    return stream_ingest(spark, items, lambda b: C.clean_html_items(b, dim), store, checkpoint, query_name)


def read_stream_loads(store: CatalogStore, query_name: str) -> DataFrame:
    """The rows a stream appended, over all of its micro-batches."""
    return store.read_loads(f"{query_name}-")
