"""Scalar column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in kilometres, used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_index(x: str | Column, size: float = 0.007) -> Column:
    """Cell index of coordinate ``x`` on a grid of ``size`` degrees.

    Equals the floor of the exact quotient ``x / size`` as floored division from
    the exact remainder computes it, so a coordinate on a cell edge lands in the
    same cell as in the original heatmap (40.509 / 0.007 gives 5786, where
    ``floor(x / size)`` would give 5787). ``size`` is a double literal.
    """
    x = col_(x)
    s = F.lit(float(size))
    rem = x % s
    return F.round((x - rem) / s).cast("bigint") - F.when(rem < 0, 1).otherwise(0)


def popularity_score(reviews: str | Column = "number_of_reviews", rate: str | Column = "reviews_per_month", weight: float = 10.0) -> Column:
    """Review count plus ``weight`` times the monthly review rate.

    A missing rate counts as 0 inside the score only; a missing review count
    gives a missing score.
    """
    return col_(reviews).cast("double") + F.lit(float(weight)) * F.coalesce(col_(rate), F.lit(0.0))


def scale_between(x: str | Column, lo: Column, hi: Column, new_lo: float = 1.0, new_hi: float = 10.0) -> Column:
    """Linear rescale of ``x`` from [lo, hi] to [new_lo, new_hi]; new_lo when hi equals lo."""
    x = col_(x)
    span = hi - lo
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit(float(new_lo))
    ).otherwise(F.lit(float(new_lo)) + F.lit(float(new_hi - new_lo)) * (x - lo) / span)


def clamp01(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def blank_to_null(x: str | Column) -> Column:
    """An empty string means 'not given'."""
    x = col_(x)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def box_bounds(x: str | Column, half_width: float = 0.01) -> tuple[Column, Column]:
    """Lower and upper edge of the interval x ± half_width, computed as doubles."""
    x = col_(x).cast("double")
    h = F.lit(float(half_width))
    return x - h, x + h



def utc_date(df, column: str) -> Column:
    """UTC calendar day of a timestamp column, whatever the session time zone.

    Time-zone-free timestamps are taken as UTC wall-clock time; zoned ones are
    instants, whose day is taken from the epoch seconds.
    """
    from pyspark.sql import types as T

    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return F.to_date(F.col(column))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int"))


def z_order(latitude: str | Column, longitude: str | Column) -> Column:
    """Number of a place on a curve that keeps near places together: bits of both coordinates in turn."""

    def spread(degrees: Column, span: float) -> Column:
        bits = F.floor((degrees + span / 2) * (2**24 / span)).cast("bigint")
        for shift, mask in [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread(col_(latitude), 180.0), 1).bitwiseOR(spread(col_(longitude), 360.0))
