"""Small hand-built inputs with worked answers."""

from __future__ import annotations

import datetime as dt

from staylens.schema import LISTING_SCHEMA

D = dt.date

# Eight listings of a made-up city: a quoted name with a comma and a line
# break, an apostrophe in a label, a host without a name, a zero price, and a
# listing without a room type (which the fact drops).
GOLDEN_ROWS = [
    (1, "Loft", 10, "Ada", "North", "Docks", 40.7, -74.0, "Entire home/apt", 100, 1, 10, D(2019, 5, 1), 1.0, 3, 365),
    (2, 'Cosy, "quiet"\nflat', 10, "Ada", "North", "Docks", 40.7, -74.0, "Entire home/apt", 300, 2, 0, None, None, 3, 0),
    (3, "Studio", 10, "Ada", "North", "Docks", 40.701, -74.001, "Entire home/apt", 50, 1, 20, D(2019, 6, 1), 2.5, 3, 100),
    (4, "Attic", 11, None, "North", "King's Quay", 40.75, -73.95, "Entire home/apt", 100, 3, 5, D(2019, 1, 15), 1.5, 1, 20),
    (5, "Room", 12, "Bo", "North", "King's Quay", 40.751, -73.951, "Private room", 80, 1, 80, D(2019, 7, 1), 1.0, 1, 200),
    (6, "Sofa", 13, "Cy", "South", "Marsh", 40.509, -74.242, "Shared room", 0, 1, 1, D(2018, 12, 31), 0.5, 1, 5),
    (7, "Barn", 14, "Di", "South", "Fields", 40.602, -74.1, "Entire home/apt", 210, 7, 30, D(2019, 3, 3), 0.6, 2, 90),
    (8, "Shed", 14, "Di", "South", "Fields", 40.602, -74.1, None, 999, 1, 0, None, None, 2, 0),
]


def golden(spark, extra=()):
    return spark.createDataFrame(GOLDEN_ROWS + list(extra), LISTING_SCHEMA)
