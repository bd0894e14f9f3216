"""Item-cleaning jobs over the staged crawler items of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame: the API
items (``api_items``) or web items (``html_items``) with one cleaning step
applied, whole items cleaned into catalog rows, or those rows checked against
the catalog's constraints. All steps are projections over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import cleanse as C
from reelscope.operators import validate as V
from reelscope.operators.joins import dimension
from reelscope.sources.tables import Tables


def format_runtimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API items with ``runtime_text`` rendered from ``runtime_min``."""
    return C.format_runtimes(Tables(spark, tables_dir).api_items())


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API items with every exactly-empty string turned into NULL."""
    return C.blank_to_null(Tables(spark, tables_dir).api_items())


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API items with one whole-second batch stamp as ``extracted_at``."""
    return C.stamp_batch(Tables(spark, tables_dir).api_items())


def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items with the six scraped text columns stripped and ``None`` as NULL."""
    return C.strip_text(Tables(spark, tables_dir).html_items())


def parse_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items with ``release_year`` parsed from the year text."""
    return C.parse_years(Tables(spark, tables_dir).html_items())


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items with the score and raw vote text split from the rating text."""
    return C.split_ratings(Tables(spark, tables_dir).html_items())


def expand_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items with ``imdb_votes`` expanded from k / m vote text."""
    return C.expand_votes(Tables(spark, tables_dir).html_items())


def parse_runtimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items with ``runtime_min`` parsed from the runtime text."""
    return C.parse_runtimes(Tables(spark, tables_dir).html_items())


def clean_api_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API items as catalog rows without ids."""
    return C.clean_api_items(Tables(spark, tables_dir).api_items())


def clean_html_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web items as typed catalog rows without ids, slugs mapped to provider ids."""
    t = Tables(spark, tables_dir)
    return C.clean_html_items(t.html_items(), dimension(t.providers()))


def union_item_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned API rows and cleaned web rows as one bag of catalog rows."""
    t = Tables(spark, tables_dir)
    api = C.clean_api_items(t.api_items())
    web = C.clean_html_items(t.html_items(), dimension(t.providers()))
    return C.union_item_sources(api, web)


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned API rows with the list of catalog rules each breaks."""
    return V.validate_rows(C.clean_api_items(Tables(spark, tables_dir).api_items()))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned API rows with unique ids above every id in the stored catalog."""
    t = Tables(spark, tables_dir)
    rows = C.clean_api_items(t.api_items())
    return V.assign_ids(rows, V.max_id(t.catalog()))


# ---- Plain-SQL statements of the cleaning jobs (RE2 regular expressions).

# Unicode white space as Python's str.strip sees it: ASCII controls, separators, NEL and category Z.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _scraped(col: str) -> str:
    return f"NULLIF({_strip(col)}, 'None')"


_HTML_COLS = ["provider", "category", "title", "year_text", "runtime_text", "rating_text", "age_rating",
              "synopsis", "url", "emitted_at"]
_INT_RANGE = "{x} > -2147483649 AND {x} < 2147483648"

FORMAT_RUNTIMES_SQL = """
SELECT * EXCLUDE (_h, _r),
       CASE WHEN runtime_min IS NULL THEN NULL
            WHEN _h > 0 AND _r > 0 THEN CAST(_h AS VARCHAR) || 'h ' || CAST(_r AS VARCHAR) || 'min'
            WHEN _h > 0 THEN CAST(_h AS VARCHAR) || 'h'
            WHEN _r > 0 THEN CAST(_r AS VARCHAR) || 'min'
            ELSE '0min' END AS runtime_text
FROM (SELECT *, CAST(floor(runtime_min / 60.0) AS BIGINT) AS _h,
             runtime_min - 60 * CAST(floor(runtime_min / 60.0) AS BIGINT) AS _r
      FROM api_items) a
"""

BLANK_TO_NULL_SQL = """
SELECT NULLIF(provider_id, '') AS provider_id, NULLIF(category, '') AS category, NULLIF(title, '') AS title,
       release_year, runtime_min, imdb_score, imdb_votes, NULLIF(age_rating, '') AS age_rating,
       NULLIF(synopsis, '') AS synopsis, NULLIF(url, '') AS url, emitted_at
FROM api_items
"""

STRIP_TEXT_SQL = "SELECT " + ", ".join(
    f"{_scraped(c)} AS {c}" if c in ("title", "year_text", "runtime_text", "rating_text", "age_rating", "synopsis")
    else c for c in _HTML_COLS) + " FROM html_items"

PARSE_YEARS_SQL = f"""
SELECT * EXCLUDE (_y),
       CASE WHEN regexp_full_match(_y, '[+-]?[0-9]+') THEN TRY_CAST(_y AS INTEGER) END AS release_year
FROM (SELECT *, replace(replace({_scraped("year_text")}, '(', ''), ')', '') AS _y FROM html_items) h
"""

_RATING_PARTS = f"""
SELECT *, split_part(_t, ' ', 1) AS _head,
       CASE WHEN {_strip("regexp_extract(_t, '\\(([^)]*)\\)', 1)")} <> ''
            THEN regexp_extract(_t, '\\(([^)]*)\\)', 1) END AS _vt
FROM (SELECT *, {_scraped("rating_text")} AS _t FROM html_items) h
"""

SPLIT_RATINGS_SQL = f"""
SELECT * EXCLUDE (_t, _head, _vt),
       CASE WHEN regexp_full_match(_head, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(_head AS DOUBLE) END AS imdb_score,
       _vt AS votes_text
FROM ({_RATING_PARTS}) r
"""

EXPAND_VOTES_SQL = f"""
SELECT * EXCLUDE (_t, _head, _vt, _v, _rest, _n),
       CASE WHEN regexp_full_match(_rest, '[+-]?[0-9]+(\\.[0-9]+)?') AND {_INT_RANGE.format(x="_n")}
            THEN CAST(trunc(_n) AS INTEGER) END AS imdb_votes
FROM (SELECT *, TRY_CAST(_rest AS DOUBLE) * (CASE WHEN contains(_v, 'k') THEN 1000
                                                   WHEN contains(_v, 'm') THEN 1000000 ELSE 1 END) AS _n
      FROM (SELECT *, CASE WHEN contains(_v, 'k') THEN replace(_v, 'k', '')
                           WHEN contains(_v, 'm') THEN replace(_v, 'm', '') ELSE _v END AS _rest
            FROM (SELECT *, lower({_strip("_vt")}) AS _v FROM ({_RATING_PARTS}) r) a) b) c
"""

PARSE_RUNTIMES_SQL = f"""
SELECT * EXCLUDE (_t, _h, _hm, _mo, _c),
       CASE WHEN _t IS NULL THEN NULL
            WHEN _h <> '' THEN CASE WHEN {_INT_RANGE.format(x="_c")} THEN CAST(_c AS INTEGER) END
            WHEN _mo <> '' THEN TRY_CAST(_mo AS INTEGER) END AS runtime_min
FROM (SELECT *, TRY_CAST(_h AS BIGINT) * 60 + COALESCE(TRY_CAST(NULLIF(_hm, '') AS BIGINT), 0) AS _c
      FROM (SELECT *, regexp_extract(_t, '([0-9]+)h{_WS}*([0-9]*)min', 1) AS _h,
                   regexp_extract(_t, '([0-9]+)h{_WS}*([0-9]*)min', 2) AS _hm,
                   regexp_extract(_t, '([0-9]+)min', 1) AS _mo
            FROM (SELECT *, {_scraped("runtime_text")} AS _t FROM html_items) h) a) b
"""
