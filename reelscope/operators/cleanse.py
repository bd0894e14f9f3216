"""Turn crawled items into typed catalog rows, as native Spark expressions.

Every step is a projection: no UDF, no shuffle. Invalid text gives NULL instead
of failing the batch, so one bad value never blocks a load. Regex guards decide
what counts as a number before any cast, so Spark's more permissive casts (such
as ``1.5d`` read as a double) never accept text the rules reject.

API items arrive typed and only need a runtime text, empty strings as NULL and a
batch stamp. Web items arrive as text: outer white space is stripped, the text
``None`` becomes NULL, then years, ratings, vote counts and runtimes are parsed.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.functions.text import blank_to_null as blank_expr
from reelscope.functions.text import none_to_null, strip_scraped, strip_ws

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Text patterns. Digits are ASCII; white space is Unicode ((?U) flag).
SIGNED_INT = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
HOURS_MINUTES = r"(?U)([0-9]+)h\s*([0-9]*)min"
MINUTES_ONLY = r"([0-9]+)min"
HOURS_ONLY = r"([0-9]+)h"

# The six text fields a web title page yields.
SCRAPED_TEXT = ["year_text", "title", "runtime_text", "age_rating", "synopsis", "rating_text"]


def _int_in_range(value: Column) -> Column:
    """A long or double as INT, truncated toward zero; NULL outside the INT range."""
    return F.when((value > F.lit(INT_MIN - 1)) & (value < F.lit(INT_MAX + 1)), value.cast("int"))


# ---- Runtime text from minutes.

def runtime_text(minutes: Column) -> Column:
    """Render minutes as ``2h 30min``, ``2h``, ``45min`` or ``0min``; NULL stays NULL.

    Hours are ``floor(m / 60)`` and the rest ``m - 60 * hours`` (0 to 59, also for
    negative ``m``); only parts above zero are shown.
    """
    m = minutes.cast("long")
    h = F.floor(m / F.lit(60)).cast("long")
    r = m - h * 60
    hs, rs = h.cast("string"), r.cast("string")
    text = (F.when((h > 0) & (r > 0), F.concat(hs, F.lit("h "), rs, F.lit("min")))
            .when(h > 0, F.concat(hs, F.lit("h")))
            .when(r > 0, F.concat(rs, F.lit("min")))
            .otherwise(F.lit("0min")))
    return F.when(minutes.isNotNull(), text)


def format_runtimes(df: DataFrame, minutes_col: str = "runtime_min",
                    text_col: str = "runtime_text") -> DataFrame:
    """Add ``text_col`` rendered from ``minutes_col``."""
    return df.withColumn(text_col, runtime_text(F.col(minutes_col)))


# ---- Runtime minutes from text.

def with_runtime_minutes(df: DataFrame, text_col: str, out_col: str = "runtime_min",
                         bare_hours: bool = False) -> DataFrame:
    """Add minutes parsed from ``2h 30min`` / ``1hmin`` / ``45min`` text; NULL when nothing matches.

    The first ``<h>h <m>min`` match wins, then the first ``<m>min``. A bare
    ``2h`` is NULL unless ``bare_hours``. Matching is case-sensitive. Each
    pattern is matched once per row, in its own projection.
    """
    text = F.col(text_col)
    parts = [F.regexp_extract(text, HOURS_MINUTES, 1).alias("_rt_h"),
             F.regexp_extract(text, HOURS_MINUTES, 2).alias("_rt_hm"),
             F.regexp_extract(text, MINUTES_ONLY, 1).alias("_rt_m")]
    if bare_hours:
        parts.append(F.regexp_extract(text, HOURS_ONLY, 1).alias("_rt_b"))
    staged = df.select("*", *parts)
    h, hm, mo = F.col("_rt_h"), F.col("_rt_hm"), F.col("_rt_m")
    minutes = F.when(hm == F.lit(""), F.lit(0).cast("long")).otherwise(hm.try_cast("long"))
    combined = F.try_add(F.try_multiply(h.try_cast("long"), F.lit(60)), minutes)
    result = (F.when(h != F.lit(""), _int_in_range(combined))
              .when(mo != F.lit(""), _int_in_range(mo.try_cast("long"))))
    if bare_hours:
        bo = F.col("_rt_b")
        result = result.when(bo != F.lit(""), _int_in_range(F.try_multiply(bo.try_cast("long"), F.lit(60))))
    out = staged.withColumn(out_col, F.when(text.isNotNull(), result))
    return out.drop(*[c for c in ("_rt_h", "_rt_hm", "_rt_m", "_rt_b") if c in out.columns])


def parse_runtimes(df: DataFrame, bare_hours: bool = False, text_col: str = "runtime_text",
                   out_col: str = "runtime_min") -> DataFrame:
    """Add ``runtime_min`` parsed from the stripped runtime text."""
    staged = df.withColumn("_rt_text", strip_scraped(F.col(text_col)))
    return with_runtime_minutes(staged, "_rt_text", out_col, bare_hours).drop("_rt_text")


# ---- Strings.

def blank_to_null(df: DataFrame) -> DataFrame:
    """Every exactly-empty string becomes NULL, in every string column."""
    return df.select([blank_expr(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])


def batch_stamp(at: datetime.datetime | None = None) -> Column:
    """One whole-second local timestamp (no time zone) for every row of a batch.

    ``localtimestamp`` is fixed once per query, so all rows of a batch share it.
    """
    if at is not None:
        return F.lit(at.replace(microsecond=0)).cast("timestamp_ntz")
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def stamp_batch(df: DataFrame, at: datetime.datetime | None = None,
                col: str = "extracted_at") -> DataFrame:
    """Add the batch stamp as ``extracted_at``."""
    return df.withColumn(col, batch_stamp(at))


def strip_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip outer Unicode white space from the scraped text columns present; ``None`` -> NULL."""
    targets = [c for c in (cols or SCRAPED_TEXT) if c in df.columns]
    stripped = df.select([strip_ws(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])
    return stripped.select([none_to_null(F.col(c)).alias(c) if c in targets else F.col(c)
                            for c in df.columns])


# ---- Years, ratings and votes.

def year_value(stripped: Column) -> Column:
    """Integer year from stripped text such as ``(2019)``; NULL when invalid."""
    bare = F.translate(stripped, "()", "")
    return F.when(bare.rlike(SIGNED_INT), bare.try_cast("int"))


def parse_years(df: DataFrame, text_col: str = "year_text") -> DataFrame:
    """Add ``release_year`` parsed from the year text."""
    staged = df.withColumn("_yr_text", F.translate(strip_scraped(F.col(text_col)), "()", ""))
    bare = F.col("_yr_text")
    return staged.withColumn("release_year", F.when(bare.rlike(SIGNED_INT), bare.try_cast("int"))).drop("_yr_text")


def with_rating_parts(df: DataFrame, stripped_col: str, exact_votes: bool = False,
                      score_col: str | None = "imdb_score", votes_text_col: str | None = None,
                      votes_col: str | None = None) -> DataFrame:
    """Add the score, the raw vote text and/or the vote count from stripped rating text.

    score: the text before the first space, when it is a decimal number. Vote
    text: between the first ``(`` and the next ``)``, NULL when absent or blank.
    Vote count: lower-cased and trimmed, ``k`` x 1,000, else ``m`` x 1,000,000,
    the product an IEEE double truncated toward zero (so ``32.3k`` is 32299, as
    the crawler computed it; ``exact_votes`` multiplies decimals instead), NULL
    when invalid or outside INT. Every regex runs once per row.
    """
    rating = F.col(stripped_col)
    staged = df.select("*", F.split_part(rating, F.lit(" "), F.lit(1)).alias("_rp_head"),
                       F.regexp_extract(rating, r"\(([^)]*)\)", 1).alias("_rp_inner"))
    inner = F.col("_rp_inner")
    staged = staged.withColumn("_rp_vt", F.when(strip_ws(inner) != F.lit(""), inner))
    staged = staged.withColumn("_rp_v", F.lower(strip_ws(F.col("_rp_vt"))))
    v = F.col("_rp_v")
    has_k, has_m = v.contains("k"), v.contains("m")
    staged = staged.select("*",
                           F.when(has_k, F.replace(v, F.lit("k"), F.lit("")))
                           .when(has_m, F.replace(v, F.lit("m"), F.lit(""))).otherwise(v).alias("_rp_rest"),
                           F.when(has_k, F.lit(1000)).when(has_m, F.lit(1000000)).otherwise(F.lit(1))
                           .alias("_rp_factor"))
    rest = F.col("_rp_rest")
    number = rest.try_cast("decimal(38,10)") if exact_votes else rest.try_cast("double")
    head = F.col("_rp_head")
    out = staged
    if score_col:
        out = out.withColumn(score_col, F.when(head.rlike(DECIMAL_NUMBER), head.try_cast("double")))
    if votes_text_col:
        out = out.withColumn(votes_text_col, F.col("_rp_vt"))
    if votes_col:
        out = out.withColumn(votes_col, F.when(rest.rlike(DECIMAL_NUMBER),
                                               _int_in_range(number * F.col("_rp_factor"))))
    return out.drop("_rp_head", "_rp_inner", "_rp_vt", "_rp_v", "_rp_rest", "_rp_factor")


def split_ratings(df: DataFrame, text_col: str = "rating_text") -> DataFrame:
    """Add ``imdb_score`` and ``votes_text`` split from rating text like ``7.5 (120k)``."""
    staged = df.withColumn("_rp_text", strip_scraped(F.col(text_col)))
    return with_rating_parts(staged, "_rp_text", votes_text_col="votes_text").drop("_rp_text")


def expand_votes(df: DataFrame, text_col: str = "rating_text", exact: bool = False) -> DataFrame:
    """Add ``imdb_votes`` from the vote text inside the rating text."""
    staged = df.withColumn("_rp_text", strip_scraped(F.col(text_col)))
    return with_rating_parts(staged, "_rp_text", exact, score_col=None, votes_col="imdb_votes").drop("_rp_text")


# ---- Whole items.

def clean_api_items(items: DataFrame, at: datetime.datetime | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """API items to catalog rows: runtime text, empty strings to NULL, one batch stamp.

    ``emitted_at`` is dropped and no id is given; over-long values are kept for
    ``validate_rows`` to flag. Columns named in ``carry`` come along.
    """
    rows = blank_to_null(format_runtimes(items))
    return stamp_batch(rows, at).select(*carry, *schemas.CATALOG_ROW_COLUMNS)


def clean_html_items(items: DataFrame, providers: DataFrame,
                     at: datetime.datetime | None = None, bare_hours: bool = False,
                     exact_votes: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Web items to catalog rows, mapping the provider slug to its id. Columns in ``carry`` come along.

    The slug maps to ``providers.provider_id`` by exact match; an unknown slug is
    kept as the id. Pass ``providers`` through ``joins.dimension`` to broadcast it.
    """
    stripped = strip_text(items)
    slugs = providers.select(F.col("provider").alias("_slug"), F.col("provider_id").alias("_pid"))
    mapped = stripped.join(slugs, stripped["provider"] == slugs["_slug"], "left")
    parsed = with_rating_parts(mapped, "rating_text", exact_votes, votes_col="imdb_votes")
    parsed = with_runtime_minutes(parsed, "runtime_text", "runtime_min", bare_hours)
    rows = parsed.select(
        *carry, F.coalesce(F.col("_pid"), F.col("provider")).alias("provider_id"),
        "category", "title",
        year_value(F.col("year_text")).alias("release_year"),
        "runtime_text", "runtime_min", "imdb_score", "imdb_votes",
        "age_rating", "synopsis", "url",
    )
    return stamp_batch(rows, at).select(*carry, *schemas.CATALOG_ROW_COLUMNS)


def union_item_sources(api_rows: DataFrame, html_rows: DataFrame) -> DataFrame:
    """Bag union of cleaned API and web rows by column name; nothing deduplicated."""
    return api_rows.unionByName(html_rows, allowMissingColumns=True)
