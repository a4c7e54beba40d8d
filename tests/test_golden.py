"""Worked answers on the eight-listing golden input."""

from __future__ import annotations

import math

import pytest

from staylens.operators import accept, lookups, reports
from tests.fixtures import GOLDEN_ROWS, golden


@pytest.fixture(scope="module")
def fact(spark):
    return accept.listing_fact_rows(golden(spark))


def test_average_price_reports(fact):
    by_nb = [(r.neighbourhood, r.average_price) for r in reports.avg_price_by_neighbourhood(fact).collect()]
    assert by_nb == [("Marsh", 0.0), ("King's Quay", 90.0), ("Docks", 150.0), ("Fields", 210.0)]
    by_group = [(r.neighbourhood_group, r.average_price) for r in reports.avg_price_by_group(fact).collect()]
    assert by_group == [("South", 105.0), ("North", 126.0)]


def test_top_listings_break_ties_by_id(fact):
    assert [r.id for r in reports.top_listings(fact).collect()] == [2, 1, 4, 5, 7, 6]


def test_top_popular_listings(fact):
    got = [(r.neighbourhood_group, r.id, r.popularity_score, round(r.scaled_popularity_score, 6), r.rank) for r in reports.top_popular_listings(fact).collect()]
    assert got == [
        ("North", 5, 90.0, 10.0, 1),
        ("North", 3, 45.0, 5.5, 2),
        ("North", 1, 20.0, 3.0, 3),
        ("South", 7, 36.0, 4.6, 1),
        ("South", 6, 6.0, 1.6, 2),
    ]


def test_constant_scores_scale_to_one(spark):
    rows = [r[:11] + (5, None, None) + r[14:] for r in GOLDEN_ROWS]
    fact = accept.listing_fact_rows(spark.createDataFrame(rows, golden(spark).schema))
    assert {r.scaled_popularity_score for r in reports.popularity_scores(fact).collect()} == {1.0}


def test_lookups(fact):
    def one(nb=None, rt=None):
        r = lookups.average_price(fact, nb, rt).first()
        return r.average_price, r.n_listings

    assert one() == (120.0, 7)
    assert one("") == (120.0, 7)
    assert one("Docks") == (150.0, 3)
    assert one(rt="Entire home/apt") == (152.0, 5)
    assert one("King's Quay", "Private room") == (80.0, 1)
    assert one("Docks", "Shared room") == (None, 0)
    assert one("x' OR '1'='1") == (None, 0)
    near = lookups.average_price_near(fact, 40.7, -74.0).first()
    assert (near.average_price, near.n_listings) == (150.0, 3)
    assert lookups.average_price_near(fact, 40.509, -74.242).first().average_price == 0.0
    assert lookups.average_price_near(fact, 0.0, 0.0).first().n_listings == 0


def test_batch_answers_equal_single_answers(spark, fact):
    from staylens.schema import REQUEST_SCHEMA
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    reqs = [
        (1, t, "/average-price", None, None, None, None, "a"),
        (2, t, "/average-price", "Docks", "", None, None, "a"),
        (3, t, "/average-price", "docks", None, None, None, "a"),
        (4, t, "/average-price", "King's Quay", "Private room", None, None, "b"),
        (5, t, "/average-price-lat-long", None, None, 40.7, -74.0, "b"),
        (6, t, "/average-price-lat-long", None, None, 40.509, -74.242, "b"),
        (7, t, "/average-price-lat-long", None, None, 0.0, 0.0, "c"),
        (7, t, "/average-price-lat-long", None, None, 0.0, 0.0, "c"),
        (8, t, "/average-price-lat-long", None, None, 40.69, -74.01, "c"),
    ]
    df = spark.createDataFrame(reqs, REQUEST_SCHEMA)
    got = {r.request_id: (r.average_price, r.n_listings, r.found) for r in lookups.request_log_answers(fact, df).collect()}
    assert len(got) == 8
    for rid, _, ep, nb, rt, lat, lon, _ in reqs:
        if ep == "/average-price":
            one = lookups.average_price(fact, nb, rt).first()
        else:
            one = lookups.average_price_near(fact, lat, lon).first()
        assert got[rid][:2] == (one.average_price, one.n_listings), rid
        assert got[rid][2] == (one.n_listings > 0)
