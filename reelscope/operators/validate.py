"""Constraint checks and id assignment for rows about to enter the catalog.

Parquet enforces neither NOT NULL nor ``VARCHAR(n)`` limits, so ``validate_rows``
checks them before a write and lists every rule a row breaks; valid rows are
appended and the rest quarantined, instead of one bad row failing a batch.

``assign_ids`` gives dense, unique ids above the current maximum. Rows are numbered
by their place in stored files, so a retried task, or a later job that splits the
files differently, numbers them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import stored

# Catalog constraints: columns that must not be NULL, and maximum lengths in characters.
NOT_NULL = ("provider_id", "category")
MAX_LENGTH = (
    ("provider_id", 50),
    ("category", 20),
    ("title", 200),
    ("runtime_text", 50),
    ("age_rating", 20),
    ("url", 500),
)


def violations(df: DataFrame) -> "F.Column":
    """The array of broken rule names, in rule order; empty for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in NOT_NULL]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"{c}_length")) for c, n in MAX_LENGTH]
    return F.array_compact(F.array(*checks))


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``violations``: every catalog rule the row breaks. No row is dropped."""
    return df.withColumn("violations", violations(df))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``violations``, invalid rows with it)."""
    ok = F.size("violations") == 0
    return checked.where(ok).drop("violations"), checked.where(~ok)


def max_id(existing: DataFrame) -> int:
    """The largest id in ``existing``, or 0 when it is empty."""
    return existing.agg(F.max("id").alias("m")).first()["m"] or 0


def assign_ids(rows: DataFrame, above: int) -> DataFrame:
    """Prefix unique, dense ids ``above + 1, above + 2, ...`` to ``rows``.

    The rows are stored first and numbered by their place in the files written, which no later
    job can see differently, however it splits those files.
    """
    return number_stored(stored(rows, "numbered"), above).select("id", *rows.columns)


def number_stored(rows: DataFrame, above: int, room: int | None = None) -> DataFrame:
    """Prefix unique ids greater than ``above`` to rows read from Parquet files.

    Each file has an offset, and a row's id follows from its position there. Rows filtered out
    since leave gaps. More than ``room`` ids are an error. One row for each file, of which a load writes one per task, reaches the driver.
    """
    place = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    last = {r["_file"]: r["n"] for r in place.groupBy("_file").agg((F.max("_row") + 1).alias("n")).collect()}
    offsets, running = [], above
    for file in sorted(last):
        offsets.append((file, running))
        running += last[file]
    if room is not None and running - above > room:
        raise ValueError(f"{running - above} rows exceed the {room} ids reserved for a load")
    offsets = F.broadcast(rows.sparkSession.createDataFrame(offsets, "_file string, _offset long"))
    return (place.join(offsets, "_file")
            .select((F.col("_offset") + F.col("_row") + 1).alias("id"), *rows.columns))
