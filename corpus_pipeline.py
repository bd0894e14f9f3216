"""A corpus pipeline: from raw documents to packed training windows.

`run` applies the stages in order. Each one gets the documents that the one before it left, works
on all of them, and returns documents again; the last one returns the packed pieces. Between
stages, the documents are stored in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import lines, mixing, packing, queries, simhash, toxicity
from reelscope.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model trained on the labelled documents."""
    labels = queries.read(spark, tables_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(docs.select("doc_id", "text"), labels))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that another one keeps."""
    return _counted(lines.drop_repeated_lines(docs).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text, so ids may be missing, or stand for several texts.
    """
    marked = docs.select(F.xxhash64("doc_id", "text").alias("mark"), "doc_id", "text", F.struct("*").alias("row"))
    groups = simhash.near_duplicates(marked.select("mark", "text"), key="mark").select("mark", "component_id").distinct()
    first = (groups.join(marked.select("mark", "doc_id").distinct(), "mark").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "mark")).alias("kept")))
    kept = marked.select("mark", "row").join(first.select("kept.mark"), "mark", "left_semi")
    return kept.dropDuplicates(["mark"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes them."""
    return mixing.mixed_documents(docs, mixing.mix(docs, queries.SOURCE_WEIGHTS))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents in training windows."""
    return packing.pack(docs, queries.TOKENIZER)


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
