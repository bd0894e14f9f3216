"""Token counts of texts, without the tokens.

A text's pre-tokens are few distinct ones, repeated. Each distinct pre-token's number of pieces is
worked out once in a worker; a text's count is the sum over its pre-tokens, each looked up there.
No list of token ids is ever made for a text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def token_count(text: Column, tokenizer: str) -> Column:
    """How many tokens the byte-level BPE in the file ``tokenizer`` gives; 0 for NULL or empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        from reelscope.llm.wordpieces import word_pieces

        table = word_pieces(tokenizer)
        return pd.Series([table.count(t) for t in texts.fillna("")], dtype="int64")

    return of(text)
