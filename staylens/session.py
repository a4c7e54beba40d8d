"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Time zone UTC makes calendar days and minute
# windows independent of the machine; AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting handles the hot host.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "staylens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the package's defaults, reusing an active one."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when set.

    Jobs that cut lineage or keep streaming progress write below it. It must be
    a folder every executor can reach (HDFS, S3, a shared mount). When the
    session names none, a ``_checkpoints`` folder in the warehouse is used and
    registered with the SparkContext. On a cluster that folder must not lie on
    one machine's own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = posixpath.join(output_root(spark), "_checkpoints")
        if not spark.sparkContext.master.startswith("local") and urlparse(path).scheme in ("", "file"):
            raise RuntimeError(f"executors may not share {path}: set spark.checkpoint.dir to a folder that all of them reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Default folder for written outputs: a ``staylens`` folder in the warehouse.

    On a cluster all executors must reach the warehouse, as for Spark's own tables. It may
    be a shared mount, whose address looks like that of a local disk.
    """
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "staylens")


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Like ``checkpoint()`` this cuts lineage and survives lost executors, and
    because the result is a file scan Spark knows its size: joins against it
    are broadcast only when the measured size is under the broadcast threshold.
    The table stays until the end of the :func:`intermediates` block around it, or for good.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that :func:`materialize` writes inside the block once it ends.

    For jobs that store their results elsewhere: whatever is to be read later must not
    depend on these tables. The block gets the list of their folders, the newest last; one
    taken from it stays.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
