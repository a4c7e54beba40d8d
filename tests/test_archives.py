"""Reading zipped CSV drops: first entry only, null tokens, record rejection, quarantine."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from staylens.schema import ARCHIVE_SCHEMA, LISTING_COLUMNS
from staylens.sources import archives

HEADER = "id,name,host_id,host_name,neighbourhood_group,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews,last_review,reviews_per_month,calculated_host_listings_count,availability_365\n"

# Made-up export records: good rows, quoted names spanning lines, null tokens,
# and values that must not convert.
GOOD = [
    '1,Loft,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,100,1,10,2019-05-01,1.0,3,365',
    '2,"Cosy, ""quiet""\nflat",10,N/A,North,Docks,40.7,-74.0,Entire home/apt, 300 ,2,0,,NA,3,0',
    '3,Studio,NULL,Ada,North,King\'s Quay,.5,+1e1,Private room,-5,1,20,2019-06-01,nan,3,100',
]
BAD = [
    ('4,Bad price,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,$121,1,10,2019-05-01,1.0,3,365', "price"),
    ('5,Float int,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,12.0,1,10,2019-05-01,1.0,3,365', "price"),
    ('6,Bad date,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,10,1,10,2019-02-30,1.0,3,365', "last_review"),
    ('7,Word,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,10,two,10,2019-05-01,1.0,3,365', "minimum_nights"),
    ('8,Overflow,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,99999999999,1,10,2019-05-01,1.0,3,365', "price"),
    ('None,No id,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,10,1,10,2019-05-01,1.0,3,365', "id"),
    ('9,Short,10', "*"),
]


def zip_of(entries: list[tuple[str, str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def landed(spark):
    t = dt.datetime(2026, 3, 1)
    main_csv = HEADER + "\n".join(GOOD[:2] + [b for b, _ in BAD] + GOOD[2:]) + "\n"
    first = zip_of([("export.csv", main_csv), ("._aaa.csv", "junk,entry\n1,2\n")])
    header_only = zip_of([("empty.csv", HEADER)])
    later = zip_of([("export2.csv", HEADER + '1,Loft v2,10,Ada,North,Docks,40.7,-74.0,Entire home/apt,110,1,11,2019-05-01,1.0,3,365\n')])
    rows = [
        ("drop/a.zip", t, first),
        ("drop/a.zip", t, first),
        ("drop/b.zip", t + dt.timedelta(days=1), header_only),
        ("drop/c.zip", t + dt.timedelta(days=2), first[: len(first) // 2]),
        ("drop/d.zip", t + dt.timedelta(days=3), later),
    ]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_accepted_records(landed):
    ing = archives.ingest_archives(landed)
    rows = sorted(ing.accepted.collect(), key=lambda r: (r.archive_path, r.id))
    assert [(r.archive_path, r.id) for r in rows] == [("drop/a.zip", 1), ("drop/a.zip", 2), ("drop/a.zip", 3), ("drop/d.zip", 1)]
    r2 = rows[1]
    assert r2.name == 'Cosy, "quiet"\nflat'
    assert r2.host_name is None and r2.reviews_per_month is None and r2.last_review is None
    assert r2.price == 300
    r3 = rows[2]
    assert r3.host_id is None and r3.latitude == 0.5 and r3.longitude == 10.0 and r3.price == -5


def test_quarantine_names_first_failing_column(landed):
    q = {(r.archive_path, r.record_no): r.column_name for r in archives.ingest_archives(landed).quarantine.collect()}
    expected = {("drop/a.zip", 3 + i): col for i, (_, col) in enumerate(BAD)}
    expected[("drop/c.zip", None)] = None
    assert q == expected


def test_strict_load_fails_on_any_bad_unit(landed):
    with pytest.raises(Exception, match="bad value|unreadable"):
        archives.load_archives_strict(landed).count()
    clean = landed.where("archive_path = 'drop/d.zip'")
    assert archives.load_archives_strict(clean).count() == 1


def test_latest_version_and_revisions(landed):
    ing = archives.ingest_archives(landed)
    latest = {r.id: r for r in archives.latest_versions(ing.accepted).collect()}
    assert latest[1].archive_path == "drop/d.zip" and latest[1].price == 110
    assert latest[2].archive_path == "drop/a.zip"
    rev = archives.archive_revisions(ing.accepted).collect()
    assert [(r.archive_path, r.id, r.previous_path) for r in rev] == [("drop/d.zip", 1, "drop/a.zip")]
    assert rev[0].changed_columns == ["name", "price", "number_of_reviews"]


def test_broken_compression_and_long_fields(spark):
    """A byte changed on purpose in compressed data rejects that archive alone; a very long name loads."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("export.csv", HEADER + "\n".join(GOOD * 40) + "\n")
    whole = buf.getvalue()
    broken = [whole[:at] + bytes([whole[at] ^ 0xFF]) + whole[at + 1 :] for at in range(45, 245, 10)]
    long_name = zip_of([("export.csv", HEADER + GOOD[0].replace("Loft", "L" * 200_000) + "\n")])
    assert all(archives._records_of(payload) is None for payload in broken)
    assert len(archives._records_of(long_name)) == 1


def test_summary_counts_every_archive(landed):
    ing = archives.ingest_archives(landed)
    rows = {r.archive_path: r for r in archives.summarise_archives(landed, ing).collect()}
    assert set(rows) == {r.archive_path for r in landed.select("archive_path").collect()}
    assert sum(r.n_accepted for r in rows.values()) == ing.accepted.count()
    assert sum(r.n_rejected for r in rows.values()) == ing.quarantine.where("record_no IS NOT NULL").count()
    assert (rows["drop/a.zip"].n_accepted, rows["drop/a.zip"].n_rejected) == (3, len(BAD))
    failing = [column for _, column in BAD]
    order = [*LISTING_COLUMNS, "*"]
    top = min(set(failing), key=lambda c: (-failing.count(c), order.index(c)))
    assert (rows["drop/a.zip"].top_failing_column, rows["drop/a.zip"].n_top_failing) == (top, failing.count(top))
    broken = rows["drop/c.zip"]
    assert (broken.readable, broken.n_accepted, broken.n_rejected, broken.top_failing_column, broken.n_top_failing) == (False, 0, 0, None, 0)
