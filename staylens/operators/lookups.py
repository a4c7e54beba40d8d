"""Average-price lookups, singly and for whole request logs.

A single lookup is a filter plus a global average. A log of lookups is
answered in one job instead of one query per request:

* label lookups join to the cube of (neighbourhood, room type) averages, a
  table bounded by the number of label pairs, with a null-safe equi-join;
* point lookups sum up prices within boxes (:func:`box_sums`). Listings are first
  collapsed to distinct points (price sum and count), and requests to distinct
  points, so shared coordinates and repeated questions cost one lookup each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import blank_to_null, box_bounds, utc_date
from staylens.operators.box_totals import totals_in_tile
from staylens.operators.reports import avg_price_cube
from staylens.schema import ENDPOINT_LABELS, ENDPOINT_POINT
from staylens.session import materialize

# Coordinates beyond this magnitude share the outermost cells of the lookup grid.
_MAX_ABS_COORD = 1.0e9

TILE_HALF_WIDTHS = 6  # side of a tile of the map, in half widths of a box


def average_price(fact: DataFrame, neighbourhood: str | None = None, room_type: str | None = None) -> DataFrame:
    """Mean price of fact listings matching the optional labels; always one row.

    ``None`` or the empty string means no filter. Given values are compared as
    data (column literals), never pasted into SQL text.
    """
    return with_labels(fact, neighbourhood, room_type).agg(F.avg("price").alias("average_price"), F.count("price").alias("n_listings"))


def with_labels(df: DataFrame, neighbourhood: str | None = None, room_type: str | None = None) -> DataFrame:
    """Rows that carry the given labels; ``None`` or the empty string fits all."""
    if neighbourhood:
        df = df.where(F.col("neighbourhood") == F.lit(neighbourhood))
    if room_type:
        df = df.where(F.col("room_type") == F.lit(room_type))
    return df


def within_box(df: DataFrame, latitude: float, longitude: float, half_width: float = 0.01) -> DataFrame:
    """Rows whose point lies within ± half_width of (latitude, longitude), edges included."""
    lat_lo, lat_hi = float(latitude) - half_width, float(latitude) + half_width
    lon_lo, lon_hi = float(longitude) - half_width, float(longitude) + half_width
    return df.where(F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi))


def average_price_near(fact: DataFrame, latitude: float = 41.38, longitude: float = 2.17, half_width: float = 0.01) -> DataFrame:
    """Mean price of fact listings in the box around a point; always one row."""
    return within_box(fact, latitude, longitude, half_width).agg(
        F.avg("price").alias("average_price"), F.count("price").alias("n_listings")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request id once (repeated log lines are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def answer_label_requests(cube: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer label lookups from the cube of averages: adds ``average_price`` and ``n_listings``.

    Empty strings become 'no filter'; any other value must equal a label exactly.
    """
    cube = cube.select(
        F.col("neighbourhood").alias("_nb"), F.col("room_type").alias("_rt"), "average_price", "n_listings"
    )
    req = requests.withColumn("_qn", blank_to_null("neighbourhood")).withColumn("_qr", blank_to_null("room_type"))
    joined = req.join(
        cube,
        F.col("_qn").eqNullSafe(F.col("_nb")) & F.col("_qr").eqNullSafe(F.col("_rt")),
        "left",
    )
    return joined.drop("_qn", "_qr", "_nb", "_rt").withColumn("n_listings", F.coalesce("n_listings", F.lit(0).cast("bigint")))


def _cell(x, size: float):
    return F.floor(F.greatest(F.least(x, F.lit(_MAX_ABS_COORD)), F.lit(-_MAX_ABS_COORD)) / F.lit(size)).cast("bigint")


def near_boxes(points: DataFrame, boxes: DataFrame, level: int, width: float, keys: Sequence[str] = ()) -> DataFrame:
    """Points in the tiles that some box touches, with their ``section``.

    A tile is 2**level strips high and one section of ``width`` degrees wide. Points have a
    strip ``y`` and a longitude ``plon``; boxes reach over the strips ``y0`` to ``y1`` and
    from ``lon_lo`` to ``lon_hi``. A box only touches points that agree with it in ``keys``.
    """
    strips = F.sequence(F.shiftright("y0", level), F.shiftright("y1", level))
    sections = F.sequence(_cell(F.col("lon_lo"), width), _cell(F.col("lon_hi"), width))
    tiles = boxes.select(*keys, F.explode(strips).alias("tile"), sections.alias("sections")).select(*keys, "tile", F.explode("sections").alias("section"))
    tiles = materialize(tiles.distinct(), "asked_tiles")
    placed = points.withColumns({"tile": F.shiftright("y", level), "section": _cell(F.col("plon"), width)})
    return placed.join(tiles, [*keys, "tile", "section"], "left_semi")


def box_sums(points: DataFrame, located: DataFrame, half_width: float = 0.01, crowded: int = 4_000_000, value_cols: tuple[str, str] = ("sum_price", "n_priced"), keys: Sequence[str] = ()) -> DataFrame:
    """For each distinct query point, sum ``value_cols`` of ``located`` points inside its box.

    ``points`` has (latitude, longitude); ``located`` has (latitude, longitude)
    and the two value columns. Returns qlat, qlon and the two sums (0 for an
    empty box). With ``keys``, columns that both tables have and that are never null,
    a box holds only points that agree with it in them; they are returned as well.

    The map is cut into tiles a few boxes wide. A point goes to its tile, a box to every
    tile that it touches, one or two as a rule, and the sums of its tiles are added up. A
    tile's boxes are answered together, each in a number of steps that grows with the logarithm
    of the tile's points (see ``box_totals``). A tile with more than ``crowded`` points or
    boxes is dealt out to several tasks. Points far from every box are left out before.
    """
    s_col, n_col = value_cols
    side = half_width * TILE_HALF_WIDTHS
    box = [*keys, "qlat", "qlon"]
    q = materialize(points.select(*keys, F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon")).distinct(), "asked_boxes")
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box_bounds("qlat", half_width), box_bounds("qlon", half_width)
    edges = {"y0": _cell(lat_lo, side), "y1": _cell(lat_hi, side), "lon_lo": lon_lo, "lon_hi": lon_hi}
    probe = q.where("qlat IS NOT NULL AND qlon IS NOT NULL").withColumns(edges)
    pts = located.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        *keys, F.col("latitude").cast("double").alias("plat"), F.col("longitude").cast("double").alias("plon"), F.col(s_col).cast("double").alias("_s"), F.col(n_col).cast("bigint").alias("_n")
    )
    near = materialize(near_boxes(pts.withColumn("y", _cell(F.col("plat"), side)), probe, 0, side, keys).drop("y"), "points_near_boxes")
    sections = F.sequence(_cell(F.col("lon_lo"), side), _cell(F.col("lon_hi"), side))
    asked = probe.select(*box, F.explode(F.sequence("y0", "y1")).alias("tile"), sections.alias("sections")).select(*box, "tile", F.explode("sections").alias("section"))

    # How many parts a tile's points and boxes are cut into; each part of one meets each of the other.
    tile = ["tile", "section"]
    n_points, n_boxes = (df.groupBy(*tile).agg(F.ceil(F.count(F.lit(1)) / crowded).cast("int").alias(name)) for df, name in ((near, "point_parts"), (asked, "box_parts")))
    parts = materialize(n_points.join(n_boxes, tile), "tile_parts")

    def dealt(df, own, other, columns):
        if keys:  # those that agree in their keys meet in one part
            return df.join(parts, tile).withColumns({"own": F.pmod(F.xxhash64(*keys), F.greatest(own, other)), "other": F.lit(0)})
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(parts, tile).withColumn("own", F.pmod(F.xxhash64(*columns), F.col(own))).withColumn("other", every)

    boxes = dealt(asked, "box_parts", "point_parts", ["qlat", "qlon"]).select(*box, *tile, "own", "other")
    placed = dealt(near, "point_parts", "box_parts", ["plat", "plon"]).select(*keys, "plat", "plon", "_s", "_n", *tile, "own", "other")
    of_points = [*tile, "own", "other"] if keys else [*tile, "other", "own"]
    schema = T.StructType([*[q.schema[c] for c in box], T.StructField("_s", T.DoubleType()), T.StructField("_n", T.LongType())])
    found = boxes.groupBy(*tile, "own", "other").cogroup(placed.groupBy(*of_points)).applyInArrow(totals_in_tile(list(keys), half_width), schema)
    sums = found.groupBy(*box).agg(F.sum("_s").alias(s_col), F.sum("_n").alias(n_col))
    return q.join(sums, box, "left").select(
        *box, F.coalesce(s_col, F.lit(0.0)).alias(s_col), F.coalesce(n_col, F.lit(0)).cast("bigint").alias(n_col)
    )


def priced_points(fact: DataFrame) -> DataFrame:
    """Distinct located points of priced fact listings with their price sum and count."""
    return (
        fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("price").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.sum(F.col("price").cast("bigint")).alias("sum_price"), F.count(F.lit(1)).alias("n_priced"))
    )


def answer_point_requests(priced: DataFrame, requests: DataFrame, half_width: float = 0.01) -> DataFrame:
    """Answer point lookups from :func:`priced_points`: adds ``average_price`` and ``n_listings``."""
    pts = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("latitude", "longitude").distinct()
    sums = box_sums(pts, priced, half_width)
    ans = sums.select(
        F.col("qlat").alias("latitude"),
        F.col("qlon").alias("longitude"),
        F.when(F.col("n_priced") > 0, F.col("sum_price") / F.col("n_priced")).alias("average_price"),
        F.col("n_priced").alias("n_listings"),
    )
    return requests.join(ans, ["latitude", "longitude"], "left").withColumn(
        "n_listings", F.coalesce("n_listings", F.lit(0).cast("bigint"))
    )


def average_price_batch(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged label lookup: request_id, average_price, n_listings."""
    req = distinct_requests(requests.where(F.col("endpoint") == ENDPOINT_LABELS))
    return answer_label_requests(avg_price_cube(fact), req).select("request_id", "average_price", "n_listings")


def average_price_near_batch(fact: DataFrame, requests: DataFrame, half_width: float = 0.01) -> DataFrame:
    """Answer every logged point lookup: request_id, average_price, n_listings."""
    req = distinct_requests(requests.where(F.col("endpoint") == ENDPOINT_POINT))
    return answer_point_requests(priced_points(fact), req, half_width).select("request_id", "average_price", "n_listings")


ANSWER_COLUMNS = ["request_id", "endpoint", "client_id", "requested_at", "average_price", "n_listings", "found"]


def answer_requests(cube: DataFrame, priced: DataFrame, requests: DataFrame, half_width: float = 0.01) -> DataFrame:
    """Answer already de-duplicated requests of both endpoints as the service would.

    ``cube`` and ``priced`` are ``avg_price_cube`` and :func:`priced_points` of the fact.
    """
    cols = ["request_id", "endpoint", "client_id", "requested_at", "neighbourhood", "room_type", "latitude", "longitude"]
    req = requests.select(*cols)
    lab = answer_label_requests(cube, req.where(F.col("endpoint") == ENDPOINT_LABELS))
    pt = answer_point_requests(priced, req.where(F.col("endpoint") == ENDPOINT_POINT), half_width)
    other = (
        req.where(~F.col("endpoint").isin(ENDPOINT_LABELS, ENDPOINT_POINT) | F.col("endpoint").isNull())
        .withColumn("average_price", F.lit(None).cast("double"))
        .withColumn("n_listings", F.lit(0).cast("bigint"))
    )
    out = lab.unionByName(pt).unionByName(other)
    return out.withColumn("found", F.col("n_listings") > 0).select(*ANSWER_COLUMNS)


def request_log_answers(fact: DataFrame, requests: DataFrame, half_width: float = 0.01) -> DataFrame:
    """Answer every logged lookup of both endpoints, each request id once."""
    return answer_requests(avg_price_cube(fact), priced_points(fact), distinct_requests(requests), half_width)


def not_found_requests(answers: DataFrame) -> DataFrame:
    """Per UTC day and endpoint: requests, those that found nothing, and their share."""
    return (
        answers.groupBy(utc_date(answers, "requested_at").alias("day"), "endpoint")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.sum(F.when(F.col("n_listings") == 0, 1).otherwise(0)).cast("bigint").alias("n_not_found"))
        .withColumn("not_found_share", F.col("n_not_found") / F.col("n_requests"))
    )


def repeated_lookups(requests: DataFrame) -> DataFrame:
    """Questions asked by two or more requests, as caching candidates."""
    req = distinct_requests(requests)
    return (
        req.groupBy(
            "endpoint",
            blank_to_null("neighbourhood").alias("neighbourhood"),
            blank_to_null("room_type").alias("room_type"),
            "latitude",
            "longitude",
        )
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("client_id").alias("n_clients"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .where(F.col("n_requests") >= 2)
    )


def client_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each client's requests, split where the idle gap exceeds ``gap_minutes``.

    A single window per client would put a heavy client's whole history into one
    task. Instead the work is split by (client, UTC day): a small per-day summary
    carries the previous day's last request time and the last open session start
    across day borders, and the rows themselves are windowed per client-day.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ts = F.col("requested_at")
    req = distinct_requests(requests).select("client_id", "request_id", "requested_at", utc_date(requests, "requested_at").alias("day"))
    per_day = req.groupBy("client_id", "day").agg(F.max("requested_at").alias("day_last"))
    wd = Window.partitionBy("client_id").orderBy("day")
    per_day = per_day.withColumn("prev_day_last", F.lag("day_last").over(wd))
    wr = Window.partitionBy("client_id", "day").orderBy("requested_at", "request_id")
    flagged = (
        req.join(per_day.select("client_id", "day", "prev_day_last"), ["client_id", "day"])
        .withColumn("prev_t", F.coalesce(F.lag("requested_at").over(wr), F.col("prev_day_last")))
        .withColumn("is_start", F.col("prev_t").isNull() | (F.timestamp_diff("MICROSECOND", F.col("prev_t"), ts) > gap_us))
        .withColumn("start_in_day", F.max(F.when(F.col("is_start"), ts)).over(wr.rowsBetween(Window.unboundedPreceding, 0)))
    )
    day_starts = flagged.groupBy("client_id", "day").agg(F.max(F.when(F.col("is_start"), ts)).alias("last_start"))
    carry = day_starts.withColumn(
        "carry_start", F.last("last_start", ignorenulls=True).over(wd.rowsBetween(Window.unboundedPreceding, -1))
    ).select("client_id", "day", "carry_start")
    sessions = flagged.join(carry, ["client_id", "day"]).withColumn("session_start", F.coalesce("start_in_day", "carry_start"))
    return sessions.groupBy("client_id", "session_start").agg(
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
    )


def top_clients(requests: DataFrame, k: int = 10, min_share: float = 0.01) -> DataFrame:
    """Heaviest clients: up to ``k`` clients holding more than ``min_share`` of requests.

    Counts are exact keyed aggregates (partial counts per task, so a hot client
    costs one row per task before the shuffle); the share floor comes from a
    scalar subquery over the same de-duplicated log.
    """
    req = distinct_requests(requests).select("client_id")
    total = req.agg(F.count(F.lit(1))).scalar()
    counts = req.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_requests_estimate"))
    return (
        counts.where(F.col("n_requests_estimate") > total * F.lit(min_share))
        .orderBy(F.col("n_requests_estimate").desc(), F.col("client_id"))
        .limit(k)
    )
