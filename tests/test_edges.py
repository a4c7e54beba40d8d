"""Cases at the edges: many labels, far coordinates, requests out of order, other time zones."""

from __future__ import annotations

import datetime as dt
import math
import os

from staylens.operators import accept, changes, lookups
from staylens.session import checkpoint_root
from staylens.sources import tables


def test_far_coordinates_are_found(spark):
    located = spark.createDataFrame([(5e9, 5e9, 10.0, 1), (5e9, -3.0, 7.0, 1), (1.0, 1.0, 4.0, 1)], "latitude double, longitude double, sum_price double, n_priced long")
    points = located.select("latitude", "longitude")
    got = {(r[0], r[1]): r[2] for r in lookups.box_sums(points, located).collect()}
    assert got == {(5e9, 5e9): 10.0, (5e9, -3.0): 7.0, (1.0, 1.0): 4.0}


def test_as_of_is_utc_in_any_session(spark, sf0001):
    accepted, feed = accept.accepted_listings(tables.listings(spark, sf0001)), tables.listing_changes(spark, sf0001)
    want = sorted(map(str, changes.listings_as_of(accepted, feed, dt.datetime(2026, 7, 1)).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, changes.listings_as_of(accepted, feed, dt.datetime(2026, 7, 1)).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
