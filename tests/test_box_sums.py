"""Box sums over tiles of the map against a plain count, on random points made up here."""

from __future__ import annotations

import random

import pytest

from staylens.operators import lookups


@pytest.mark.parametrize("crowded", [4_000_000, 40])
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_box_sums_equal_a_plain_count(spark, crowded, keys):
    draw = random.Random(1)
    rows = [(draw.randrange(3), round(draw.uniform(0, 0.2), 3), round(draw.uniform(-0.1, 0.2), 3), float(draw.randrange(100)), draw.randrange(4)) for _ in range(1200)]
    located = spark.createDataFrame(rows, "k long, latitude double, longitude double, sum_price double, n_priced long")
    expected = {}
    for k, lat, lon, _, _ in rows:
        inside = [r for r in rows if lat - 0.01 <= r[1] <= lat + 0.01 and lon - 0.01 <= r[2] <= lon + 0.01 and (not keys or r[0] == k)]
        expected[(*[k for _ in keys], lat, lon)] = (sum(r[3] for r in inside), sum(r[4] for r in inside))
    found = lookups.box_sums(located, located, 0.01, crowded=crowded, keys=keys).collect()
    assert {tuple(r[:-2]): tuple(r[-2:]) for r in found} == expected


def test_a_point_is_copied_to_few_rows(spark, capsys):
    """A point used to become a row for each of nine levels, and its box a dozen lookups."""
    points = spark.range(10).selectExpr("id / 100D AS latitude", "0D AS longitude", "1D AS sum_price", "1L AS n_priced")
    lookups.box_sums(points, points).explain()
    assert "Window" not in capsys.readouterr().out
