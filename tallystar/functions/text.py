"""Text functions that Spark lacks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Text in decomposed Unicode form (NFD) without its combining marks."""
    return texts.str.normalize("NFD").map(lambda text: "".join(c for c in text if not unicodedata.combining(c)), na_action="ignore")
