"""Approximate answers stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from staylens.operators import accept, lookups, reports
from staylens.sources import tables
from tests.conftest import data_root

SF = "sf0.01"


def _fact(spark):
    return accept.listing_fact_rows(tables.listings(spark, os.path.join(data_root(), SF)))


def test_distinct_hosts_within_five_percent(spark):
    fact = _fact(spark)
    exact = {r[0]: r[1] for r in fact.groupBy("neighbourhood_group").agg({"host_id": "count_distinct"}).collect()} if False else {
        r.neighbourhood_group: r.n for r in fact.selectExpr("neighbourhood_group", "host_id").distinct().groupBy("neighbourhood_group").count().withColumnRenamed("count", "n").collect()
    }
    est = {r.neighbourhood_group: r.n_hosts_estimate for r in reports.approx_distinct_hosts_by_group(fact).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n


def _rank_ok(values: list, got: float, q: float) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_price_quantiles_within_rank_bounds(spark):
    fact = _fact(spark)
    prices = fact.select("neighbourhood", "price").toPandas()
    for r in reports.approx_price_quantiles(fact).collect():
        vals = prices.loc[(prices.neighbourhood == r.neighbourhood) & prices.price.notna(), "price"].tolist()
        assert r.n_prices == len(vals)
        if vals:
            assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)
        else:
            assert r.p50 is None and r.p90 is None


def test_top_clients_conditions(spark):
    req = tables.lookup_requests(spark, os.path.join(data_root(), SF))
    pdf = req.toPandas().drop_duplicates("request_id")
    counts = pdf.client_id.value_counts()
    n = len(pdf)
    got = {r.client_id: r.n_requests_estimate for r in lookups.top_clients(req).collect()}
    assert len(got) <= 10
    for c, cnt in counts.items():
        if cnt > 0.03 * n:
            assert c in got
    for c, est in got.items():
        assert counts[c] > 0.01 * n
        assert abs(est - counts[c]) <= 0.001 * n


def test_client_sessions_split_on_idle_gaps(spark):
    import datetime as dt

    from staylens.schema import REQUEST_SCHEMA

    t = dt.datetime(2026, 1, 1, 23, 50)
    m = dt.timedelta(minutes=1)
    # Made-up request log: one client crossing midnight, exact 30-minute gap, repeats.
    rows = [
        (1, t, "/average-price", None, None, None, None, "c1"),
        (2, t + 20 * m, "/average-price", None, None, None, None, "c1"),
        (2, t + 20 * m, "/average-price", None, None, None, None, "c1"),
        (3, t + 50 * m, "/average-price", None, None, None, None, "c1"),
        (4, t + 81 * m, "/average-price", None, None, None, None, "c1"),
        (5, t, "/average-price", None, None, None, None, "c2"),
    ]
    got = sorted((r.client_id, r.session_start, r.session_end, r.n_requests) for r in lookups.client_sessions(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect())
    assert got == [("c1", t, t + 50 * m, 3), ("c1", t + 81 * m, t + 81 * m, 1), ("c2", t, t, 1)]
    assert isinstance(pd.Timestamp(t), pd.Timestamp)
