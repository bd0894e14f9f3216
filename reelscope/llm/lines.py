"""Drop lines that many documents share, keeping each in one of them.

Lines are known by a 128-bit hash of their key: the line without outer white space, A-Z in lower
case. Documents come in batches. Every batch adds a run: its keys in order, with the number of
documents that hold each and the largest of those. Runs lie in levels; when a level is full, its
runs are merged into one of the next. A document's lines are then merged against the runs: those
whose key is frequent and belongs to another document go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
# Runs of a level that are merged into one of the next.
FANOUT = 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line as it is compared. Only A-Z are lowered; `lower` does just that to an ASCII line."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return (F.when(F.length(bare) == F.octet_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, _UPPER, _UPPER.lower())))


class LineRuns:
    """Sorted runs of line hashes in the session's shared work folder, merged level by level."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``h1``, ``h2`` and ``doc``; a document's lines come in one batch."""
        held = lines.select("h1", "h2", "doc").distinct()
        run = _run(held.select("h1", "h2", F.lit(1).cast("long").alias("docs"), F.col("doc").alias("last")))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = _run(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            level += 1

    def frequent(self, least_documents: int) -> DataFrame:
        """Keys that at least so many documents hold, over all runs, of which there is one at least."""
        runs = [run for level in self.levels for run in level]
        keys = runs[0] if len(runs) == 1 else _merged(reduce(DataFrame.unionByName, runs))
        return keys.where(F.col("docs") >= least_documents)


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _run(keys: DataFrame) -> DataFrame:
    return stored(_merged(keys).sortWithinPartitions("h1", "h2"), "line-run")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
                        batches: int = BATCHES) -> DataFrame:
    """``row`` (the input row, with the lines left as its text), ``n_lines`` and ``n_dropped``.

    A key of at least ``least_length`` characters that at least ``least_documents`` documents hold
    loses its lines everywhere but in the largest document that has it, which keeps all of them.
    A text that is NULL or empty is one empty line. Rows that repeat a document's key count as one
    document; rows without a key lose the lines that others share, and count for none.
    """
    # Columns made here stand beside the input row, so no name of its can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rows = rows.select("row", F.col(f"row.`{key}`").alias("doc"),
                       F.coalesce(F.col(f"row.`{text}`"), F.lit("")).alias("text"))
    found = (rows.select("doc", F.xxhash64("text").alias("mark"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("doc", "mark", "at", line_key(F.col("line")).alias("line"))
             .where(F.length("line") >= least_length)
             .select("doc", "mark", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                     F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch")))
    found = stored(found, "lines", "batch")

    runs = LineRuns()
    for batch in range(batches):
        runs.add(found.where((F.col("batch") == batch) & F.col("doc").isNotNull()))
    repeated = runs.frequent(least_documents)
    dropped = (found.join(repeated, ["h1", "h2"]).where(~F.col("doc").eqNullSafe(F.col("last")))
               .groupBy("doc", "mark").agg(F.collect_set("at").alias("dropped"))
               .select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"), "dropped"))

    held = rows.select("row", "doc", F.xxhash64("text").alias("mark"), F.split("text", "\n").alias("lines"))
    held = held.withColumn("row", F.col("row").withField(f"`{text}`", F.lit(None).cast("string")))
    joined = held.join(dropped, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n"))
    return joined.select(F.col("row").withField(f"`{text}`", kept).alias("row"),
                         F.size("lines").cast("long").alias("n_lines"),
                         F.when(F.col("dropped").isNotNull(), F.size("dropped")).otherwise(0).cast("long").alias("n_dropped"))
