"""Reading the stored input tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_changes")


def listing_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_openings")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def listing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_archives")


def neighbourhood_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighbourhood_ref")
