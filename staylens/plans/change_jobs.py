"""Jobs over the listing change feed."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import accept, changes
from staylens.plans.listing_jobs import ACCEPTED_LISTINGS_CTE
from staylens.session import output_root
from staylens.sources import releases, tables


def change_feed_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the whole feed to the export by id and store the result as ``current_listings``; returns the table.

    The table is replaced by what export and feed say, so a rerun changes nothing.
    """
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    current = changes.current_listings(acc, tables.listing_changes(spark, data_dir))
    return releases.publish(spark, output_dir or posixpath.join(output_root(spark), "changes"), {"current_listings": current})["current_listings"]


def listing_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return changes.listings_as_of(acc, tables.listing_changes(spark, data_dir), as_of)


def price_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.price_change_stats(tables.listing_changes(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_changes(tables.listing_changes(spark, data_dir))


def hot_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.hot_listing_changes(tables.listing_changes(spark, data_dir))


def deleted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.deleted_listings(tables.listings(spark, data_dir), tables.listing_changes(spark, data_dir))


def new_supply_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings per month and neighbourhood group, the supply they add up to, and how many have left."""
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return changes.supply_by_month(acc, tables.listing_openings(spark, data_dir), tables.listing_changes(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past and present state of each listing with the time it held, to read any past day from one table."""
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return changes.listing_history(acc, tables.listing_changes(spark, data_dir))


def host_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of each host's listings at the end of every month, to follow how hosts reprice."""
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return changes.host_price_trend(acc, tables.listing_changes(spark, data_dir))


def price_move_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether mean prices moved because hosts repriced, or because listings left or joined, per month and group."""
    acc = accept.accepted_listings(tables.listings(spark, data_dir))
    return changes.price_move_breakdown(acc, tables.listing_changes(spark, data_dir))


# Expected-answer SQL (DuckDB dialect), compared with the jobs above by the tests.


def _state_sql(change_filter: str) -> str:
    return ACCEPTED_LISTINGS_CTE + f""",
ch AS (SELECT DISTINCT * FROM listing_changes WHERE {change_filter}),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch)
  WHERE rn = 1
)
SELECT coalesce(a.id, l.listing_id) AS id, a.name, a.host_id, a.host_name, a.neighbourhood_group, a.neighbourhood, a.latitude,
       a.longitude,
       CASE WHEN l.op = 'upsert' THEN l.room_type ELSE a.room_type END AS room_type,
       CASE WHEN l.op = 'upsert' THEN l.price ELSE a.price END AS price,
       CASE WHEN l.op = 'upsert' THEN l.minimum_nights ELSE a.minimum_nights END AS minimum_nights,
       CASE WHEN l.op = 'upsert' THEN l.number_of_reviews ELSE a.number_of_reviews END AS number_of_reviews,
       CASE WHEN l.op = 'upsert' THEN l.last_review ELSE a.last_review END AS last_review,
       CASE WHEN l.op = 'upsert' THEN l.reviews_per_month ELSE a.reviews_per_month END AS reviews_per_month,
       a.calculated_host_listings_count,
       CASE WHEN l.op = 'upsert' THEN l.availability_365 ELSE a.availability_365 END AS availability_365
FROM accepted a FULL OUTER JOIN last l ON a.id = l.listing_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


CHANGE_FEED_UPSERT_SQL = _state_sql("TRUE")
LISTING_STATE_AS_OF_SQL = _state_sql("changed_at <= TIMESTAMP '2026-07-01 00:00:00'")

PRICE_CHANGE_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM listing_changes WHERE op = 'upsert'),
o AS (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM u WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at, change_id))
SELECT listing_id, count(*) AS n_upserts, arg_min({'p': price}, (changed_at, change_id)).p AS first_price,
       arg_max({'p': price}, (changed_at, change_id)).p AS last_price, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE rn > 1 AND price IS DISTINCT FROM prev) AS n_price_changes
FROM o GROUP BY listing_id
"""

LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes)
SELECT CAST(changed_at AS DATE) AS day, count(*) AS n_changes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
       max(CAST(trunc((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM c GROUP BY ALL
"""

HOT_LISTING_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
n AS (SELECT listing_id, count(*) AS n_changes, count(*) FILTER (WHERE op = 'delete') AS n_deletes FROM c GROUP BY listing_id)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, listing_id) AS INTEGER) AS rank, listing_id, n_changes, n_deletes
FROM n ORDER BY n_changes DESC, listing_id LIMIT 20
"""

DELETED_LISTINGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c) WHERE rn = 1)
SELECT listing_id AS id, changed_at AS deleted_at FROM last
WHERE op = 'delete' AND listing_id IN (SELECT id FROM listings)
"""

NEW_SUPPLY_BY_MONTH_SQL = ACCEPTED_LISTINGS_CTE + """,
opened AS (
  SELECT listing_id, CAST(date_trunc('month', min(opened_at)) AS DATE) AS opened_month FROM listing_openings
  WHERE epoch_us(opened_at) <> 0 GROUP BY listing_id
),
last AS (SELECT listing_id, arg_max(op, (changed_at, change_id)) AS op FROM listing_changes GROUP BY listing_id),
months AS (
  SELECT o.opened_month, a.neighbourhood_group, count(*) AS n_listings, count(*) FILTER (WHERE l.op = 'delete') AS n_removed
  FROM accepted a LEFT JOIN opened o ON o.listing_id = a.id LEFT JOIN last l ON l.listing_id = a.id GROUP BY ALL
)
SELECT m.*, (SELECT sum(e.n_listings)::BIGINT FROM months e
             WHERE e.neighbourhood_group IS NOT DISTINCT FROM m.neighbourhood_group AND e.opened_month <= m.opened_month) AS total_listings
FROM months m
"""

_VALUES = "room_type, price, minimum_nights, number_of_reviews, last_review, reviews_per_month, availability_365"

LISTING_HISTORY_SQL = ACCEPTED_LISTINGS_CTE + f""",
steps AS (
  SELECT id, NULL AS since, 'upsert' AS op, {_VALUES} FROM accepted
  UNION ALL
  SELECT listing_id, changed_at, op, {_VALUES} FROM listing_changes c
  WHERE NOT EXISTS (SELECT 1 FROM listing_changes d WHERE d.listing_id = c.listing_id AND d.changed_at = c.changed_at AND d.change_id > c.change_id)
  GROUP BY ALL
),
compared AS (
  SELECT *, lag(op, 1, 'delete') OVER w AS old_op, row({_VALUES}) AS v, lag(row({_VALUES})) OVER w AS old_v
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY since NULLS FIRST)
),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to
  FROM compared WHERE op <> old_op OR (op = 'upsert' AND v IS DISTINCT FROM old_v)
)
SELECT p.id, a.name, a.host_id, a.host_name, a.neighbourhood_group, a.neighbourhood, a.latitude, a.longitude, p.room_type, p.price,
       p.minimum_nights, p.number_of_reviews, p.last_review, p.reviews_per_month, a.calculated_host_listings_count, p.availability_365,
       p.since AS valid_from, p.valid_to
FROM periods p LEFT JOIN accepted a ON a.id = p.id WHERE p.op = 'upsert'
"""

HOST_PRICE_TREND_SQL = ACCEPTED_LISTINGS_CTE + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', changed_at) AS DATE) AS month FROM listing_changes),
last AS (
  SELECT m.month, c.listing_id, arg_max({'op': c.op, 'price': c.price}, (c.changed_at, c.change_id)) AS c
  FROM months m JOIN listing_changes c ON c.changed_at < m.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT a.host_id, m.month, count(*) AS n_listings, avg(CASE WHEN l.c IS NULL THEN a.price ELSE l.c.price END) AS average_price
FROM accepted a CROSS JOIN months m LEFT JOIN last l ON l.listing_id = a.id AND l.month = m.month
WHERE l.c IS NULL OR l.c.op <> 'delete' GROUP BY ALL
"""

PRICE_MOVE_BREAKDOWN_SQL = ACCEPTED_LISTINGS_CTE + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', changed_at) AS DATE) AS month FROM listing_changes),
bounds AS (SELECT month AS b FROM months UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM months),
last AS (
  SELECT b, listing_id, arg_max({'op': op, 'room_type': room_type, 'price': price}, (changed_at, change_id)) AS c
  FROM bounds JOIN listing_changes ON changed_at < b GROUP BY ALL
),
states AS (
  SELECT bounds.b, a.id, a.neighbourhood_group, CASE WHEN c IS NULL THEN a.price ELSE c.price END AS price
  FROM bounds CROSS JOIN accepted a LEFT JOIN last ON last.b = bounds.b AND last.listing_id = a.id
  WHERE (c IS NULL OR c.op <> 'delete') AND a.neighbourhood_group IS NOT NULL AND a.neighbourhood IS NOT NULL
    AND CASE WHEN c IS NULL THEN a.room_type ELSE c.room_type END IS NOT NULL
    AND CASE WHEN c IS NULL THEN a.price ELSE c.price END IS NOT NULL
),
opening AS (SELECT month, s.* FROM months JOIN states s ON s.b = month),
closing AS (SELECT month, s.* FROM months JOIN states s ON s.b = month + INTERVAL 1 MONTH)
SELECT coalesce(o.month, e.month) AS month, coalesce(o.neighbourhood_group, e.neighbourhood_group) AS neighbourhood_group,
       count(*) FILTER (WHERE o.id = e.id) AS n_stayed, count(*) FILTER (WHERE e.id IS NULL) AS n_left,
       count(*) FILTER (WHERE o.id IS NULL) AS n_joined, avg(o.price) AS opening_average,
       avg(o.price) FILTER (WHERE o.id = e.id) AS stayed_opening_average, avg(e.price) FILTER (WHERE o.id = e.id) AS stayed_closing_average,
       avg(e.price) AS closing_average
FROM opening o FULL OUTER JOIN closing e ON o.month = e.month AND o.id = e.id
GROUP BY 1, 2
"""
