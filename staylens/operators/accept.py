"""Acceptance of the listing export: which rows may enter the model.

Exact copies of a row count once. An id that still has more than one distinct
version is a conflict: every version is quarantined and none is chosen. A row
without a host id is quarantined too.

Rows are shuffled once, by ``id``, and sorted. Copies then lie side by side, so they are
removed and versions counted in the same pass. A task sorts in bounded memory, as sorted rows can go
to disk, and holds one id's versions at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.schema import LABEL_COLUMNS, LISTING_COLUMNS


def distinct_versions(listings: DataFrame) -> DataFrame:
    """Distinct rows of the export with ``n_versions``, the number of distinct rows of their id."""
    copies = Window.partitionBy(*LISTING_COLUMNS).orderBy("id")
    by_id = listings.select(*LISTING_COLUMNS).repartition("id")
    versions = by_id.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
    return versions.withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy("id")))


def accepted_listings(listings: DataFrame) -> DataFrame:
    """One row per accepted id with the sixteen export columns, unchanged."""
    return accepted_versions(distinct_versions(listings))


def accepted_versions(versions: DataFrame) -> DataFrame:
    """The accepted rows among the result of :func:`distinct_versions`."""
    return versions.where((F.col("n_versions") == 1) & F.col("host_id").isNotNull()).select(*LISTING_COLUMNS)


def quarantined_listings(listings: DataFrame) -> DataFrame:
    """Every listing row that is not accepted, with ``reason``.

    ``conflicting_id``: the id has two or more distinct versions (all are kept
    here, exact copies once); ``null_host_id``: the row has no host id.
    """
    return quarantined_versions(distinct_versions(listings))


def quarantined_versions(versions: DataFrame) -> DataFrame:
    """The rejected rows among the result of :func:`distinct_versions`, with ``reason``."""
    reason = F.when(F.col("n_versions") > 1, F.lit("conflicting_id")).when(F.col("host_id").isNull(), F.lit("null_host_id"))
    return versions.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*LISTING_COLUMNS, "reason")


def listing_fact_rows(listings: DataFrame) -> DataFrame:
    """Accepted listings that carry all three labels: the rows of the fact table.

    Labels stay as found; only rows with a missing group, neighbourhood or room
    type drop out, exactly as the fact's inner joins to its dimensions drop them.
    """
    acc = accepted_listings(listings)
    return acc.where(F.col(LABEL_COLUMNS[0]).isNotNull() & F.col(LABEL_COLUMNS[1]).isNotNull() & F.col(LABEL_COLUMNS[2]).isNotNull())


def primary_key_violations(listings: DataFrame) -> DataFrame:
    """Ids that occur in more than one row: row count and distinct versions.

    ``n_versions`` 1 marks a pure repeat, more a conflict.
    """
    row = F.struct(*[F.col(c) for c in LISTING_COLUMNS])
    return (
        listings.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values of ``df`` that repeat or contain a null: keys and ``n_rows``."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
    )


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``child_key`` has no match in ``parent``."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")
