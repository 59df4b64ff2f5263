"""Folding of place names, to find spellings that differ only in blanks,
Unicode composition or letter case.

Spark has no Unicode normalization function, so NFC runs in a vectorized
pandas UDF.  Jobs apply it to distinct names only, never per reading.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(name: str | None) -> str | None:
    """Name trimmed of white space, NFC-normalized, then lower-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).lower()


def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(fold_text)


def fold_name(name) -> Column:
    """Column form of :func:`fold_text`, as a vectorized pandas UDF."""
    fold = F.pandas_udf(_fold_batch, "string")
    return fold(F.col(name) if isinstance(name, str) else name)
