"""Headered CSV files that round-trip text exactly.

Fields holding a comma, quote or line break are quoted with doubled quotes; a
null is an empty field and an empty string a quoted empty field; blanks are
neither trimmed nor added (Spark trims on write by default, so both options are
switched off). Reading uses multi-line records and an explicit schema, never
inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV files under ``path``."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, failfast: bool = True) -> DataFrame:
    """Read headered CSV files under ``path`` with ``schema``, binding columns by position."""
    opts = {k: v for k, v in _CSV_OPTIONS.items() if k not in ("emptyValue", "lineSep", "nullValue")}
    # The parser yields ``nullValue`` for an unquoted empty field and
    # ``emptyValue`` for a quoted one; a marker that never occurs in text keeps
    # the two apart, so null stays null and an empty string stays empty.
    opts.update({"multiLine": "true", "mode": "FAILFAST" if failfast else "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""})
    return spark.read.schema(schema).options(**opts).csv(path)
