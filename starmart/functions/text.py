"""Text normalization for tolerant title matching.

``normalize_key`` is the only per-row Python in the engine: Spark has no built-in Unicode NFC
normalization. It runs as an Arrow-batched pandas UDF, and callers apply it only to distinct
(artist, title) keys, never to raw log rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_text(value: str | None) -> str | None:
    """NFC form, outer white space removed, then lower-cased by the locale-independent Unicode
    rules."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normalize_key(c: str | Column) -> Column:
    """Column form of :func:`normalize_text`."""
    return _normalize_series(F.col(c) if isinstance(c, str) else c)
