"""The four reports, kept up to date while listing changes stream in.

Each batch of changes is stored, and the reports are made anew from the export and the last
change of every listing so far. Nothing is counted up or down, so changes may come late,
repeatedly or in any order, and a batch may run again.

The export is stored in buckets by listing id. Changes go to the buckets of their listings,
so the export itself is never shuffled or stored again, however many batches come.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import changes as change_ops
from staylens.operators import reports
from staylens.schema import LABEL_COLUMNS
from staylens.session import intermediates, materialize
from staylens.sources import releases
from staylens.sources.tables import stored
from staylens.streaming.jobs import AVAILABLE_NOW
from staylens.streaming.sinks import write_epoch


def start_from(accepted: DataFrame, root: str) -> None:
    """Begin under ``root`` with the reports of the export's accepted listings.

    Listings without group or neighbourhood are in no report, and no change gives them one.
    """
    spark = accepted.sparkSession
    # As many buckets as a shuffle has partitions: accepted rows lie in those already.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = accepted.dropna(subset=reports.REPORTED).write.bucketBy(buckets, "id").sortBy("id")
    writer.mode("overwrite").format("parquet").option("path", posixpath.join(root, "export")).saveAsTable(_table_name(root))
    with intermediates(spark):
        _publish(spark, root)


def _table_name(root: str) -> str:
    return "live_export_" + hashlib.sha256(root.encode()).hexdigest()[:16]


def _export(spark: SparkSession, root: str) -> DataFrame:
    """The export; its buckets are known where the catalog still has the table, else it is shuffled."""
    if spark.catalog.tableExists(_table_name(root)):
        return spark.table(_table_name(root))
    return spark.read.parquet(posixpath.join(root, "export"))


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The listings that count in reports after all changes so far."""
    export, changes = _export(spark, root), stored(spark, posixpath.join(root, "changes"))
    return (export if changes is None else change_ops.current_listings(export, changes)).dropna(subset=LABEL_COLUMNS)


def _publish(spark: SparkSession, root: str) -> None:
    fact = current_fact(spark, root)
    sums = materialize(reports.price_sums(fact), "live_sums")
    # Names can be long, so they are only fetched for the few listings that lead a list.
    ranked = fact.select("id", *LABEL_COLUMNS, "price", "number_of_reviews", "reviews_per_month")
    leading = materialize(reports.leading_listings(ranked), "live_leading")
    leading = materialize(_export(spark, root).select("id", "name").join(leading, "id"), "live_leading_named")
    named = {
        "avg_price": reports.averages_of_sums(sums, "neighbourhood"),
        "avg_price_group": reports.averages_of_sums(sums, "neighbourhood_group"),
        "top_listings": reports.top_listings(leading),
        "pop_listings": reports.top_popular_listings(leading),
    }
    releases.publish(spark, posixpath.join(root, "reports"), named)


def follow_changes(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in listing changes and publish the reports anew after each batch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        with intermediates(batch.sparkSession):
            write_epoch(change_ops.last_changes(batch), posixpath.join(root, "changes"), epoch_id)
            _publish(batch.sparkSession, root)

    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four reports as last published, by name."""
    release = releases.Release(spark, posixpath.join(root, "reports"))
    return {name: release.table(name) for name in release.folders}
