"""Text normalisation that Spark has no built-in for.

Unicode NFKC normalisation and full case folding have no JVM-side equivalent in
Spark SQL, so they run in a vectorised pandas UDF. It is a per-value helper only:
Spark still partitions, groups and shuffles the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_name_key, na_action="ignore")


def name_key(value: Column | str) -> Column:
    """NFKC form, full case fold, trimmed, inner white space runs collapsed to one space."""
    return _name_key_udf(F.col(value) if isinstance(value, str) else value)
