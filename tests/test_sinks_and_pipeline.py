"""Writers round-trip their rows; pipelines replace outputs and refuse bad models."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staylens.operators import accept
from staylens.plans import pipeline
from staylens.schema import LISTING_SCHEMA
from staylens.sources import catalog, csv_io, releases
from tests.conftest import assert_same_rows, data_root
from tests.fixtures import golden


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_round_trip_keeps_text(spark):
    extra = [(9, "", 15, "Émile 😀", " padded ", "Côte Verte", None, None, "Hotel room", None, None, None, None, None, None, None)]
    df = golden(spark, extra)
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    csv_io.write_csv(df, out)
    back = csv_io.read_csv(spark, out, LISTING_SCHEMA)
    assert_same_rows(_rows(back), _rows(df))


def test_table_replace_replaces(spark):
    loc = tempfile.mkdtemp(prefix="tbl-", dir="/tmp")
    g = golden(spark)
    catalog.replace_table(g, "staylens_test", "raw_listings", loc)
    back = catalog.replace_table(g.where("id <= 3"), "staylens_test", "raw_listings", loc)
    assert sorted(r.id for r in back.collect()) == [1, 2, 3]


def test_model_build_is_idempotent(spark):
    sf = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="model-", dir="/tmp")
    first = {r.table_name: r.n_rows for r in pipeline.model_build(spark, sf, out).collect()}
    snap = _rows(releases.published(spark, out, "fact_listing"))
    second = {r.table_name: r.n_rows for r in pipeline.model_build(spark, sf, out).collect()}
    assert first == second
    assert_same_rows(_rows(releases.published(spark, out, "fact_listing")), snap)


def test_reports_round_trip_in_both_formats(spark):
    fact = accept.listing_fact_rows(golden(spark))
    named = pipeline.build_reports(fact)
    for fmt in ("parquet", "csv"):
        out = tempfile.mkdtemp(prefix=f"rep-{fmt}-", dir="/tmp")
        counts = dict(pipeline.write_reports(named, out, fmt))
        assert set(counts) == set(pipeline.REPORT_NAMES)
        for name, df in named.items():
            back = pipeline.read_report(spark, out, name, df.schema, fmt)
            assert_same_rows(_rows(back), _rows(df))


def test_etl_run_outputs(spark):
    sf = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="etl-", dir="/tmp")
    counts = {r.output_name: r.n_rows for r in pipeline.etl_run(spark, sf, out).collect()}
    assert set(counts) == {
        "raw_listings", "quarantine", "dim_host", "dim_group", "dim_neighbourhood", "dim_room_type", "fact_listing",
        "avg_price", "avg_price_group", "top_listings", "pop_listings", "heatmap_cells",
    }
    accepted = pipeline.archive_ingest(spark, sf, tempfile.mkdtemp(prefix="ingest-", dir="/tmp"))
    assert counts["raw_listings"] == accepted.count() and counts["fact_listing"] <= counts["raw_listings"]
    again = {r.output_name: r.n_rows for r in pipeline.etl_run(spark, sf, out).collect()}
    assert again == counts
    fact = releases.published(spark, out, "fact_listing")
    assert fact.groupBy("id").count().where(F.col("count") > 1).count() == 0
