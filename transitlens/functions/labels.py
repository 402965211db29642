"""Text normalisation for fleet labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tidy_label(label: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, then
    upper-cased with full Unicode case mapping."""
    if label is None:
        return None
    return " ".join(unicodedata.normalize("NFC", label).split()).upper()


@F.pandas_udf(T.StringType())
def label_key(labels: pd.Series) -> pd.Series:
    """Vectorised ``tidy_label`` over an Arrow batch of labels."""
    return labels.map(tidy_label, na_action="ignore")
