"""Label canonicalisation, quarantine reasons and change-feed merging on made-up rows."""

from __future__ import annotations

import datetime as dt
import unicodedata

from staylens.operators import accept, changes, quality
from staylens.schema import CHANGE_SCHEMA
from tests.fixtures import GOLDEN_ROWS, golden


def test_quarantine_reasons(spark):
    dup = GOLDEN_ROWS[0]
    conflict = GOLDEN_ROWS[1][:9] + (301,) + GOLDEN_ROWS[1][10:]
    no_host = (20, "Nohost", None) + GOLDEN_ROWS[0][3:]
    df = golden(spark, [dup, conflict, no_host])
    acc = sorted(r.id for r in accept.accepted_listings(df).collect())
    assert acc == [1, 3, 4, 5, 6, 7, 8]
    q = sorted((r.id, r.reason) for r in accept.quarantined_listings(df).collect())
    assert q == [(2, "conflicting_id"), (2, "conflicting_id"), (20, "null_host_id")]
    pk = {r.id: (r.n_rows, r.n_versions) for r in accept.primary_key_violations(df).collect()}
    assert pk == {1: (2, 1), 2: (2, 2)}


def test_label_canonicalise_ignores_case_blanks_and_form(spark):
    decomposed = unicodedata.normalize("NFD", "Côte Verte")
    rows = [
        (1, "a", 1, "h", " NORTH ", decomposed, 1.0, 1.0, "Private room", 1, 1, 1, None, None, 1, 1),
        (2, "b", 1, "h", "North", "côte verte", 1.0, 1.0, "Private room", 1, 1, 1, None, None, 1, 1),
        (3, "c", 1, "h", "North", "Nowhere", 1.0, 1.0, "Private room", 1, 1, 1, None, None, 1, 1),
    ]
    acc = accept.accepted_listings(golden(spark).limit(0).unionByName(spark.createDataFrame(rows, golden(spark).schema)))
    ref = spark.createDataFrame([("Côte Verte", "North", 0.0, 0.0)], "neighbourhood string, neighbourhood_group string, centre_latitude double, centre_longitude double")
    got = {(r.neighbourhood, r.neighbourhood_group): (r.canonical_neighbourhood, r.canonical_group) for r in quality.label_canonicalise(acc, ref).collect()}
    assert got[(decomposed, " NORTH ")] == ("Côte Verte", "North")
    assert got[("côte verte", "North")] == ("Côte Verte", "North")
    assert got[("Nowhere", "North")] == (None, None)
    assert quality.label_conformance(acc, ref).count() == 3


def test_late_and_repeated_changes(spark):
    t = dt.datetime(2026, 5, 1)
    h = dt.timedelta(hours=1)
    ch = [
        (1, 1, "upsert", t, t, 150, 2, 11, None, None, 300, "Private room"),
        (2, 1, "upsert", t - h, t + 48 * h, 90, 1, 1, None, None, 1, "Shared room"),
        (2, 1, "upsert", t - h, t + 48 * h, 90, 1, 1, None, None, 1, "Shared room"),
        (3, 6, "delete", t, t, None, None, None, None, None, None, None),
        (4, 6, "upsert", t, t, 5, 1, 1, None, None, 1, "Shared room"),
        (5, 99, "upsert", t, t, 70, 1, 0, None, None, 10, "Hotel room"),
    ]
    cdf = spark.createDataFrame(ch, CHANGE_SCHEMA)
    state = {r.id: r for r in changes.current_listings(accept.accepted_listings(golden(spark)), cdf).collect()}
    assert state[1].price == 150 and state[1].room_type == "Private room" and state[1].name == "Loft"
    assert state[6].price == 5  # equal times: the greater change id wins
    assert state[99].name is None and state[99].price == 70
    assert state[2].price == 300
    late = {r.day: (r.n_changes, r.n_late, r.max_delay_seconds) for r in changes.late_changes(cdf).collect()}
    assert late[dt.date(2026, 4, 30)] == (1, 1, 49 * 3600)


def test_time_results_ignore_session_time_zone(spark):
    from staylens.operators import lookups
    from staylens.schema import REQUEST_SCHEMA

    t = dt.datetime(2026, 3, 8, 1, 50)  # a daylight-saving change night in New York
    m = dt.timedelta(minutes=1)
    # Made-up request log spanning the clock change.
    rows = [(i, t + 25 * i * m, "/average-price", None, None, None, None, "c1") for i in range(6)]
    ch = [(1, 5, "upsert", t, t + 2 * dt.timedelta(hours=1), 10, 1, 1, None, None, 1, "Private room")]

    def answers():
        sessions = sorted(tuple(r) for r in lookups.client_sessions(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect())
        late = [tuple(r) for r in changes.late_changes(spark.createDataFrame(ch, CHANGE_SCHEMA)).collect()]
        return sessions, late

    before = answers()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = answers()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert before[1] == [(dt.date(2026, 3, 8), 1, 1, 7200)]
