"""Catalog tables: create the namespace if needed and replace a table's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_table(df: DataFrame, namespace: str, table: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as ``namespace.table``, replacing any earlier contents; return the stored table.

    The namespace is created if absent. With ``location`` the table's files live
    there (an external table), which keeps reruns working with catalogs that do
    not outlive the session.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    full = f"{_quote(namespace)}.{_quote(table)}"
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(full)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def scan(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Every row and column of a stored table."""
    return spark.table(f"{_quote(namespace)}.{_quote(table)}")
