"""Text helpers: the normalised form used to expose name variants, and URL hosts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _normalizer():
    # Built inside a function so the UDF is shipped to workers by value and needs no package
    # installed on them.
    def normalize_one(value):
        if value is None:
            return None
        return unicodedata.normalize("NFC", value).strip().lower()

    def normalize_batch(values: pd.Series) -> pd.Series:
        return values.map(normalize_one)

    return pandas_udf(normalize_batch, T.StringType())


def normalized_text(c: Column | str) -> Column:
    """Unicode NFC, outer white space removed, full Unicode lower-casing.

    Spark has no Unicode normalisation function, so this is an Arrow-batched pandas UDF; it is
    applied to distinct values only by the callers, never to every row of a large table.
    """
    return _normalizer()(F.col(c) if isinstance(c, str) else c)


def url_host(c: Column | str) -> Column:
    """Lower-cased text after '://' up to the next '/', '?' or the end; NULL when absent or empty."""
    url = F.col(c) if isinstance(c, str) else c
    host = F.regexp_extract(url, r"://([^/?]*)", 1)
    return F.when(url.contains("://") & (host != ""), F.lower(host))
