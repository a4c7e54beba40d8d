"""Jobs that keep tables store what they return, a rerun changes nothing, and plans leave listings in place."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staylens import session
from staylens.operators import accept, lookups
from staylens.plans import change_jobs, listing_jobs, pipeline
from staylens.sources import archives, releases, tables
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="stored-", dir="/tmp")


def test_ingest_stores_records_and_quarantine(spark, sf0001):
    out = _folder()
    got = _rows(pipeline.archive_ingest(spark, sf0001, out))
    assert_same_rows(_rows(releases.published(spark, out, "raw_listings")), got)
    assert_same_rows(_rows(releases.published(spark, out, "quarantine")), _rows(pipeline.archive_quarantine(spark, sf0001)))


@pytest.mark.parametrize("job", [pipeline.archive_upsert, change_jobs.change_feed_upsert])
def test_upserts_keep_a_table_that_a_rerun_leaves_alone(spark, sf0001, job):
    out = _folder()
    first = _rows(job(spark, sf0001, out))
    assert first
    job(spark, sf0001, out)
    assert_same_rows(_rows(releases.published(spark, out, "current_listings")), first)


def test_archives_merge_into_the_stored_table(spark, sf0001):
    """Loading the drops in two parts, the later one first, gives the same table as all at once."""
    drops = tables.listing_archives(spark, sf0001)
    middle = drops.selectExpr("percentile_approx(received_at, 0.5) AS m").first().m
    out = _folder()
    for part in (drops.where(drops.received_at > middle), drops.where(drops.received_at <= middle)):
        folder = _folder()
        part.write.parquet(os.path.join(folder, "listing_archives.parquet"))
        merged = pipeline.archive_upsert(spark, folder, out)
    assert_same_rows(_rows(merged), _rows(pipeline.archive_upsert(spark, sf0001)))


def test_acceptance_stores_what_it_rejects(spark, sf0001):
    out = _folder()
    listing_jobs.listing_accept(spark, sf0001, out)
    stored = releases.published(spark, out, "listing_quarantine")
    assert_same_rows(_rows(stored), _rows(listing_jobs.listing_quarantine(spark, sf0001)))


def test_acceptance_shuffles_listings_once_and_sorts_them(spark, sf0001, capsys):
    """A hash table of all rows that a task reads would grow with the files' row groups."""
    accept.accepted_listings(tables.listings(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def _cluster():
    settings = {"spark.sql.warehouse.dir": "file:/data/warehouse"}
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)


def test_cluster_needs_a_shared_checkpoint_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_cluster())


def test_cluster_stores_outputs_in_a_warehouse_on_a_shared_mount():
    assert session.output_root(_cluster()) == "file:/data/warehouse/staylens"


def test_point_lookups_leave_out_the_rest_of_the_city(spark):
    """Only points near some box are copied to levels and sorted, however many there are elsewhere."""
    city = spark.range(100).select(F.col("id").alias("y")).crossJoin(spark.range(100).select((F.col("id") / 10).alias("plon")))
    boxes = spark.createDataFrame([(10, 21, 4.5, 5.5)], "y0 long, y1 long, lon_lo double, lon_hi double")
    found = lookups.near_boxes(city, boxes, 3, 1.0)
    assert (found.agg(F.min("y"), F.max("y"), F.min("plon"), F.max("plon")).first()) == (8, 23, 4.0, 5.9)
    assert found.count() == 16 * 20
    assert lookups.near_boxes(city, boxes.limit(0), 3, 1.0).count() == 0


@pytest.mark.parametrize("as_of", ["2026-02-01", "2026-05-17", "2027-01-01"])
def test_history_holds_the_state_of_any_day(spark, sf0001, as_of):
    day = dt.datetime.fromisoformat(as_of)
    history = change_jobs.listing_history(spark, sf0001)
    then = history.where(f"coalesce(valid_from <= '{as_of}', true) AND coalesce(valid_to > '{as_of}', true)").drop("valid_from", "valid_to")
    assert_same_rows(_rows(then), _rows(change_jobs.listing_state_as_of(spark, sf0001, day)))


def test_loading_archives_in_parts_equals_loading_all(spark, sf0001):
    whole, parts = _folder(), _folder()
    want = _rows(pipeline.load_new_archives(tables.listing_archives(spark, sf0001), whole))
    for part in ("hash(archive_path) % 2 = 0", "hash(archive_path) % 3 = 0", "true"):
        pipeline.load_new_archives(tables.listing_archives(spark, sf0001).where(part), parts)
    before = releases.Release(spark, parts)
    again = pipeline.load_new_archives(tables.listing_archives(spark, sf0001), parts)
    assert releases.Release(spark, parts).number == before.number > 1
    assert want
    assert_same_rows(_rows(again), want)
    for name in releases.Release(spark, whole).folders:
        assert_same_rows(_rows(before.table(name)), _rows(releases.published(spark, whole, name)))


def test_a_new_archive_is_the_only_one_opened(spark, sf0001):
    drops = tables.listing_archives(spark, sf0001)
    paths = sorted({r.archive_path for r in drops.select("archive_path").collect()})
    handled = spark.createDataFrame([(p,) for p in paths[1:]], "archive_path string")
    assert [r.archive_path for r in archives.unopened(drops, handled).collect()] == paths[:1]


class Seen(Exception):
    """Ends a job once its plan for reading archives is known."""


def test_archive_bytes_are_not_shuffled(spark, sf0001, monkeypatch):
    """Archives are opened where their files are read: no job exchanges them first."""

    def noted(df):
        raise Seen(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(archives, "archive_records", noted)
    landed = tables.listing_archives(spark, sf0001)
    names = ["archive_ingest", "archive_ingest_strict", "archive_upsert", "archive_revisions", "archive_quarantine", "quarantine_summary", "etl_run"]
    for job in [*(partial(getattr(pipeline, name), spark, sf0001) for name in names), partial(pipeline.load_new_archives, landed, _folder())]:
        with pytest.raises(Seen) as seen:
            job()
        plan = str(seen.value)
        assert "payload" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def _breaks(df, column):
    """The rows, with one that raises an error when it is written."""
    return df.withColumn(column, F.when(F.monotonically_increasing_id() >= 0, F.raise_error(F.lit("stopped on purpose")).cast(df.schema[column].dataType)))


def test_a_stopped_upsert_keeps_the_merged_listings(spark, sf0001, monkeypatch):
    out = _folder()
    first = _rows(pipeline.archive_upsert(spark, sf0001, out))
    with monkeypatch.context() as patch:
        patch.setattr(archives, "latest_versions", lambda df: _breaks(df, "id"))
        with pytest.raises(Exception, match="stopped on purpose"):
            pipeline.archive_upsert(spark, sf0001, out)
    assert_same_rows(_rows(releases.published(spark, out, "current_listings")), first)
    assert_same_rows(_rows(pipeline.archive_upsert(spark, sf0001, out)), first)


def test_intermediates_go_when_a_job_ends(spark, sf0001):
    made = os.path.join(session.checkpoint_root(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(made)) if os.path.isdir(made) else set()
    pipeline.etl_run(spark, sf0001, _folder())
    pipeline.model_refresh(spark, sf0001, _folder())
    assert set(os.listdir(made)) <= before


def test_repaired_export_builds_a_model_of_published_neighbourhoods(spark, sf0001):
    out = _folder()
    repaired = listing_jobs.neighbourhood_repair(spark, sf0001, out)
    counts = {r.table_name: r.n_rows for r in pipeline.model_build(spark, out, _folder()).collect()}
    before = {r.table_name: r.n_rows for r in pipeline.model_build(spark, sf0001, _folder()).collect()}
    assert counts["dim_neighbourhood"] < before["dim_neighbourhood"]
    assert counts["fact_listing"] >= before["fact_listing"]
    assert repaired.count() == spark.read.parquet(os.path.join(out, "listings.parquet")).count()
