"""Corpus jobs of ``(spark, tables_dir)``: each applies one operator to a whole table.

They return digests (hashes, counts, ids) of what the operators give, to be compared between runs;
the operators themselves return texts, spans and tokens. A tables folder holds ``documents``,
``embeddings``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (languages, lines, mixing, packing, pages, quality, search, simhash, tokens, toxicity,
                           vectors)

# The default tokenizer; the variable is read where a task runs.
TOKENIZER = os.path.join("$TOKENIZER_DIR", "byte_bpe_50k.json")
# Sources weigh 3, 1 and 2 in turn, in code point order.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """The part of ``folds`` that a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the rows marked ``held_out``."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.reliable").alias("reliable"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes, and in which slot first."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    taken = (mixed.spans.groupBy("source_no", "place")
             .agg(F.sum("words").alias("taken"), F.min("position").alias("first_slot")))
    return (mixed.documents.withColumn("place", F.when(F.col("size") > 0, F.col("place")))
            .join(taken, ["source_no", "place"], "left")
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document it is connected to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are dropped as repeated elsewhere, and what is left."""
    kept = lines.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("row.text").cast("binary"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens.token_count(F.col("text"), TOKENIZER).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vectors.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1,024 tokens."""
    packed = packing.pack(read(spark, tables_dir, "documents"), TOKENIZER)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of ``held_out`` rows."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    labels = read(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    model = toxicity.train(toxicity.labelled_texts(docs, labels.select("doc_id", "toxic")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by weighted words."""
    return search.rank(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that never saw the rows marked ``held_out``."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    trusted = read(spark, tables_dir, "labels").where(~held_out & (F.col("quality") == 1))
    model = quality.train(docs.where(~held_out), trusted)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
