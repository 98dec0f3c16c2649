"""Text normalization that matches file systems insensitive to case and Unicode normalization form."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
    )


def folded(text: Column) -> Column:
    """Normalize the text to Unicode NFC and lowercase it, independent of locale.

    Uses a pandas UDF because Spark has no normalization function. Where `is_ascii` is true, `lower` is equivalent.
    """
    return F.pandas_udf(_normalize_batch, "string")(text)


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII characters."""
    return F.octet_length(text) == F.length(text)
