"""Texts as compressed bytes, for shuffles that have to carry whole documents."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def compress(text: Column) -> Column:
    """The text as zlib data; NULL stays NULL."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(t.encode(), 1), na_action="ignore")

    return of(text)


def expand(data: Column) -> Column:
    """The text that `compress` was given."""
    @F.pandas_udf("string")
    def of(packed: pd.Series) -> pd.Series:
        return packed.map(lambda d: zlib.decompress(d).decode(), na_action="ignore")

    return of(data)
