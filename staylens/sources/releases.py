"""Stored tables that change together, and never halfway.

A release names the folders that hold each table of one root folder. New data goes to new
folders; then one small file is added that names them, and only with it do readers see any
of it. A run that stops before leaves the last release as it was, and can be repeated. Data
of older releases stays where it is, so jobs that still read it can finish; removing it is
left to whoever owns the folder. One writer at a time may publish to a root.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.tables import stored

LOG = "releases"  # the folder of the files that name a release's folders, so no name for a table
LOG_ROW = "release long, name string, folder string"


class Release:
    """The next release of the tables under ``root``: the last one, but for what is written to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.folders = _last(spark, root)
        self._run = uuid.uuid4().hex[:12]

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[posixpath.join(self.root, folder) for folder in folders])

    def table(self, name: str) -> DataFrame | None:
        """A table as this release has it so far; None if it has none of that name."""
        return self._read(self.folders[name]) if name in self.folders else None

    def write(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Store a table anew, or ``append`` to it; returns the stored rows of ``df``."""
        folder = posixpath.join(name, self._run)
        df.write.parquet(posixpath.join(self.root, folder))
        self.folders[name] = [*(self.folders.get(name, []) if append else []), folder]
        return self._read([folder])

    def publish(self) -> None:
        """Show everything that was written to readers at once."""
        rows = [(self.number + 1, name, folder) for name, folders in self.folders.items() for folder in folders]
        self.spark.createDataFrame(rows, LOG_ROW).coalesce(1).write.mode("append").parquet(posixpath.join(self.root, LOG))


def _last(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    log = stored(spark, posixpath.join(root, LOG))
    if log is None:
        return 0, {}
    number = log.agg({"release": "max"}).first()[0] or 0
    folders: dict[str, list[str]] = {}
    for row in log.where(log["release"] == number).collect():
        folders.setdefault(row["name"], []).append(row["folder"])
    return number, folders


def publish(spark: SparkSession, root: str, named: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace these tables under ``root`` all at once; returns them as stored. Others stay."""
    release = Release(spark, root)
    written = {name: release.write(name, df) for name, df in named.items()}
    release.publish()
    return written


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the last release under ``root``; None if there is none."""
    return Release(spark, root).table(name)
