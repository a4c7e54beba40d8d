"""Batch pipelines that write outputs: the checked model, the reports, the whole run.

Outputs go under ``output_dir`` (default: a ``staylens`` folder in the Spark
warehouse) as releases: the tables of a run replace those of the last one all at once,
after every check, so a run that fails or stops leaves the last outputs as they were.
Reruns with the same input give identical outputs. ``releases.published`` reads a table.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import accept, changes, geo, lookups, model, reports
from staylens.schema import ENDPOINT_LABELS, ENDPOINT_POINT, LABEL_COLUMNS, LISTING_COLUMNS, LISTING_SCHEMA
from staylens.session import intermediates, materialize, output_root
from staylens.sources import archives, catalog, csv_io, releases, tables


class CheckFailed(RuntimeError):
    """A key or foreign-key check failed; nothing was written."""


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir or posixpath.join(output_root(spark), job)


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, n_rows bigint")


def check_model(listing_model: model.ListingModel) -> None:
    """Raise ``CheckFailed`` if any key is repeated or null or any foreign key dangles."""
    bad = model.model_violations(listing_model).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}:{r.check}={r.n_rows}" for r in bad)
        raise CheckFailed(f"model checks failed: {detail}")


def _write_all(release: releases.Release, named: dict[str, DataFrame]) -> list[tuple[str, int]]:
    return [(name, release.write(name, df).count()) for name, df in named.items()]


def add_model(listing_model: model.ListingModel, release: releases.Release) -> list[tuple[str, int]]:
    """Check the model, then write its five tables to a release; (table, rows written) pairs."""
    check_model(listing_model)
    in_order = replace(listing_model, fact_listing=model.clustered(listing_model.fact_listing))
    return _write_all(release, in_order.tables())


def write_model(listing_model: model.ListingModel, root: str) -> list[tuple[str, int]]:
    """Check the model, then replace the five tables under ``root``; (table, rows written) pairs."""
    release = releases.Release(listing_model.fact_listing.sparkSession, root)
    written = add_model(listing_model, release)
    release.publish()
    return written


def model_in(release: releases.Release) -> model.ListingModel:
    """The five model tables of a release."""
    return model.ListingModel(**{name: release.table(name) for name in model.MODEL_KEYS})


def read_model(spark: SparkSession, root: str) -> model.ListingModel:
    """The five model tables last written under ``root``."""
    return model_in(releases.Release(spark, root))


def model_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, check and write the listing model from the export; rows written per table."""
    with intermediates(spark):
        written = write_model(_model_of(tables.listings(spark, data_dir)), _out(spark, output_dir, "model"))
    return _counts(spark, written, "table_name")


def _model_of(listings: DataFrame) -> model.ListingModel:
    """The model over accepted rows materialised once in the shared checkpoint folder.

    Five tables and the checks all read the accepted rows; without this each
    would recompute the acceptance shuffle.
    """
    return model.build_model(None, materialize(accept.accepted_listings(listings), "accepted_listings"))


def refresh_model(current: DataFrame, root: str) -> DataFrame:
    """Bring the model stored under ``root`` up to ``current`` listings; returns the stored fact.

    Dimension members keep their ids; room types not seen before join with ids of their
    own. The new fact is checked before anything stored changes.
    """
    release = releases.Release(current.sparkSession, root)
    old = model_in(release)
    current = materialize(current, "current_listings")
    added = materialize(model.new_room_types(current, old.dim_room_type), "new_room_types")
    rooms = old.dim_room_type.unionByName(added)
    fact = materialize(model.fact_listing(current, old.dim_group, old.dim_neighbourhood, rooms), "refreshed_fact")
    check_model(replace(old, dim_room_type=rooms, fact_listing=fact))
    missing = current.dropna(subset=LABEL_COLUMNS).count() - fact.count()
    if missing:
        raise CheckFailed(f"{missing} listings have a neighbourhood that the stored model lacks")
    if not added.isEmpty():
        release.write("dim_room_type", rooms.coalesce(1))
    refreshed = release.write("fact_listing", model.clustered(fact))
    release.publish()
    return refreshed


def _new_root(spark: SparkSession, job: str) -> str:
    return posixpath.join(output_root(spark), job, uuid.uuid4().hex[:12])


def _refresh(spark: SparkSession, data_dir: str, root: str) -> model.ListingModel:
    """Apply the change feed to the model stored under ``root``, which is built from the export first if there is none."""
    with intermediates(spark):
        accepted = materialize(accept.accepted_listings(tables.listings(spark, data_dir)), "accepted_listings")
        if releases.published(spark, root, "fact_listing") is None:
            write_model(model.build_model(None, accepted), root)
        refresh_model(changes.current_listings(accepted, tables.listing_changes(spark, data_dir)), root)
    return read_model(spark, root)


def model_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the stored model in ``output_dir``; returns the fact as stored.

    The model is built from the export first if the folder holds none. Without
    ``output_dir`` that happens in a folder of its own. A rerun changes nothing.
    """
    return _refresh(spark, data_dir, output_dir or _new_root(spark, "refreshed_models")).fact_listing


def stored_model_answers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer every logged lookup from the stored model, after bringing it up to date."""
    fact = model.labelled_fact(_refresh(spark, data_dir, output_dir or _new_root(spark, "refreshed_models")))
    answers = lookups.request_log_answers(fact, tables.lookup_requests(spark, data_dir))
    return answers.select("request_id", "endpoint", "average_price", "n_listings")


def answer_from_model(
    spark: SparkSession, root: str, neighbourhood: str | None = None, room_type: str | None = None, latitude: float = 41.38, longitude: float = 2.17
) -> DataFrame:
    """Answer one lookup of each endpoint from the model stored under ``root``: endpoint, average_price, n_listings.

    An absent or empty label fits all; others must equal the model's exactly. Labels become
    the few ids that they have, and these filters and the box reach the scan of the fact,
    which skips what lies outside.
    """
    stored = read_model(spark, root)
    by_label = stored.fact_listing
    if neighbourhood:
        members = stored.dim_neighbourhood.where(F.col("neighbourhood") == F.lit(neighbourhood)).select("neighbourhood_id").collect()
        by_label = by_label.where(F.col("neighbourhood_id").isin([row[0] for row in members]))
    if room_type:
        members = stored.dim_room_type.where(F.col("room_type") == F.lit(room_type)).select("room_type_id").collect()
        by_label = by_label.where(F.col("room_type_id").isin([row[0] for row in members]))
    answers = {ENDPOINT_LABELS: lookups.average_price(by_label), ENDPOINT_POINT: lookups.average_price_near(stored.fact_listing, latitude, longitude)}
    labels, point = (df.select(F.lit(endpoint).alias("endpoint"), "*") for endpoint, df in answers.items())
    return labels.unionByName(point)


def stored_price_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, neighbourhood: str | None = None, room_type: str | None = None, latitude: float = 41.38, longitude: float = 2.17
) -> DataFrame:
    """One answer of each endpoint from the stored model in ``output_dir``, which is built and brought up to date if there is none."""
    root = output_dir or _new_root(spark, "refreshed_models")
    if releases.published(spark, root, "fact_listing") is None:
        _refresh(spark, data_dir, root)
    return answer_from_model(spark, root, neighbourhood, room_type, latitude, longitude)


REPORT_NAMES = ["avg_price", "avg_price_group", "top_listings", "pop_listings"]


def build_reports(fact_rows: DataFrame) -> dict[str, DataFrame]:
    """The four reports over labelled fact rows."""
    return {
        "avg_price": reports.avg_price_by_neighbourhood(fact_rows),
        "avg_price_group": reports.avg_price_by_group(fact_rows),
        "top_listings": reports.top_listings(fact_rows),
        "pop_listings": reports.top_popular_listings(fact_rows),
    }


def write_reports(named: dict[str, DataFrame], root: str, fmt: str = "parquet") -> list[tuple[str, int]]:
    """Write each report as its own dataset under ``root``: a release of tables, or a folder of headered CSV each."""
    if fmt == "parquet":
        release = releases.Release(next(iter(named.values())).sparkSession, root)
        written = _write_all(release, named)
        release.publish()
        return written
    if fmt != "csv":
        raise ValueError(f"unknown report format {fmt!r}")
    for name, df in named.items():
        csv_io.write_csv(df.coalesce(1), posixpath.join(root, name))
    return [(name, csv_io.read_csv(df.sparkSession, posixpath.join(root, name), df.schema).count()) for name, df in named.items()]


def read_report(spark: SparkSession, root: str, name: str, schema, fmt: str = "parquet") -> DataFrame:
    return csv_io.read_csv(spark, posixpath.join(root, name), schema) if fmt == "csv" else releases.published(spark, root, name)


def report_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the four reports under one location; rows written per report."""
    root = _out(spark, output_dir, "reports")
    fact_rows = accept.listing_fact_rows(tables.listings(spark, data_dir))
    return _counts(spark, write_reports(build_reports(fact_rows), root, fmt), "report_name")


def csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write accepted listings as headered CSV and return them read back."""
    path = _out(spark, output_dir, "accepted_csv")
    csv_io.write_csv(accept.accepted_listings(tables.listings(spark, data_dir)), path)
    return csv_io.read_csv(spark, path, LISTING_SCHEMA)


def table_replace(spark: SparkSession, data_dir: str, namespace: str = "staylens", output_dir: str | None = None) -> DataFrame:
    """Store accepted listings as table ``raw_listings`` in ``namespace``, replacing it; read it back."""
    location = _out(spark, output_dir, posixpath.join("tables", namespace, "raw_listings"))
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return catalog.replace_table(acc, namespace, "raw_listings", location)


def archive_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load every landed archive into the raw listings table, beside a quarantine; returns the table."""
    with intermediates(spark):
        ing = archives.ingest_archives(tables.listing_archives(spark, data_dir))
        raw = ing.accepted.select("archive_path", *LISTING_COLUMNS)
        return releases.publish(spark, _out(spark, output_dir, "archives"), {"raw_listings": raw, "quarantine": ing.quarantine})["raw_listings"]


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records and unreadable archives, with the first failing column."""
    return archives.ingest_archives(tables.listing_archives(spark, data_dir)).quarantine


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, how many records were accepted and rejected, and the column that fails most."""
    landed = tables.listing_archives(spark, data_dir)
    return archives.summarise_archives(landed, archives.ingest_archives(landed))


def archive_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge all landed drops by id into the table ``current_listings`` of ``output_dir``; returns the table.

    The latest drop of a listing wins, be it stored or new, so loading a drop
    again changes nothing. Without ``output_dir`` the table starts empty in a
    folder of its own.
    """
    root = output_dir or _new_root(spark, "archive_upserts")
    with intermediates(spark):
        latest = archives.latest_versions(archives.ingest_archives(tables.listing_archives(spark, data_dir)).accepted)
        stored = releases.published(spark, root, "current_listings")
        merged = latest if stored is None else archives.latest_versions(stored.unionByName(latest))
        return releases.publish(spark, root, {"current_listings": merged})["current_listings"]


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings re-exported in later drops and which export columns changed."""
    ing = archives.ingest_archives(tables.listing_archives(spark, data_dir))
    return archives.archive_revisions(ing.accepted)


def archive_ingest_strict(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All-or-nothing load of every archive into ``raw_listings_strict``.

    Any unreadable archive or bad value fails the load, and the last table stays.
    Returns one row: status ('loaded' or 'failed'), n_rows written, and the
    error naming the first bad archive or value.
    """
    loaded = archives.load_archives_strict(tables.listing_archives(spark, data_dir))
    try:
        n = releases.publish(spark, _out(spark, output_dir, "strict"), {"raw_listings_strict": loaded})["raw_listings_strict"].count()
    except PySparkException as exc:
        if "USER_RAISED_EXCEPTION" not in str(exc):  # not about the data: a full disk, a lost cluster
            raise
        return spark.createDataFrame([("failed", 0, str(exc).split("\n")[0][:500])], "status string, n_rows bigint, error string")
    return spark.createDataFrame([("loaded", n, None)], "status string, n_rows bigint, error string")


def _add_outputs(accepted: DataFrame, release: releases.Release) -> list[tuple[str, int]]:
    """Model, reports and heatmap cells of accepted listings, written to a release."""
    written = add_model(model.build_model(None, materialize(accepted, "accepted_listings")), release)
    fact_rows = model.denormalize(model_in(release))
    cells = geo.heatmap_cells(geo.mean_price_by_point(fact_rows))
    return written + _write_all(release, {**build_reports(fact_rows), "heatmap_cells": cells})


def etl_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed archives to raw table, quarantine, checked model, four reports and heatmap cells.

    All outputs change at once, when the last is written; a failed step leaves those of
    the last run. The raw listings table holds every accepted record; the model is built
    from the latest version of each id across drops. Returns rows written per output.
    """
    release = releases.Release(spark, _out(spark, output_dir, "etl"))
    with intermediates(spark):
        ing = archives.ingest_archives(tables.listing_archives(spark, data_dir))
        written = _write_all(release, {"raw_listings": ing.accepted.select("archive_path", *LISTING_COLUMNS), "quarantine": ing.quarantine})
        written += _add_outputs(accept.accepted_listings(archives.latest_versions(ing.accepted)), release)
        release.publish()
    return _counts(spark, written, "output_name")


def load_new_archives(landed: DataFrame, root: str) -> DataFrame:
    """Load the archives that no earlier run has handled into the outputs under ``root``; returns the labelled fact.

    The outputs are those of :func:`etl_run`, beside ``archives``, the list of handled
    paths, and ``latest_records``, the records of each listing's latest drop. Only new
    archives are opened; what they say of a listing counts if their drop is later than the
    one stored. A listing whose latest drop has differing records is left out. How
    archives are spread over runs makes no difference, and a run without new ones
    changes nothing.
    """
    spark = landed.sparkSession
    release = releases.Release(spark, root)
    with intermediates(spark):
        new = archives.unopened(landed, release.table("archives"))
        if release.number and new.select("archive_path").isEmpty():
            return model.denormalize(model_in(release))
        ing = archives.ingest_unopened(new)
        release.write("archives", new.select("archive_path", "received_at"), append=True)
        release.write("raw_listings", ing.accepted.select("archive_path", *LISTING_COLUMNS), append=True)
        release.write("quarantine", ing.quarantine, append=True)
        known = release.table("latest_records")
        latest = release.write("latest_records", archives.latest_records(ing.accepted if known is None else known.unionByName(ing.accepted)))
        _add_outputs(accept.accepted_listings(latest), release)
        release.publish()
    return model.denormalize(model_in(release))
