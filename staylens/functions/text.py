"""Text helpers that Spark's built-in functions lack.

Spark SQL has no Unicode normalisation, and ``lower`` is not full case folding
(it keeps 'ß'), so these are vectorised pandas UDFs. Label folding is applied to
distinct labels only, never to every listing row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors need not have this package installed: its task functions travel
# with the job, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_label_value(value: str | None) -> str | None:
    """Outer white space trimmed, NFC-normalised and fully case-folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).strip().casefold())


@F.pandas_udf(T.StringType())
def fold_label(values: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_label_value` over a column of labels."""
    return values.map(fold_label_value, na_action="ignore")


@F.pandas_udf(T.StringType())
def compose(values: pd.Series) -> pd.Series:
    """NFC form of each text, so that composed and decomposed letters are the same."""
    return values.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")
