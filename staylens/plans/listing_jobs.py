"""Jobs over the listing export: model tables, checks, reports and the heatmap.

Each job reads the stored tables of ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import accept, geo, model, quality, reports
from staylens.schema import LISTING_COLUMNS
from staylens.session import materialize, output_root
from staylens.sources import releases, tables


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept.accepted_listings(tables.listings(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept.listing_fact_rows(tables.listings(spark, data_dir))


def _accepted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows stored once in the shared checkpoint folder.

    The fact and its dimensions each read the accepted rows with different
    projections, so Spark cannot share one exchange between them; storing the
    rows once keeps the acceptance shuffle to a single run.
    """
    return materialize(_accepted(spark, data_dir), "accepted_listings")


# Acceptance and model tables


def listing_accept(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accepted rows of the export; conflicting ids and host-less rows are stored as ``listing_quarantine``."""
    versions = materialize(accept.distinct_versions(tables.listings(spark, data_dir)), "listing_versions")
    releases.publish(spark, output_dir or posixpath.join(output_root(spark), "acceptance"), {"listing_quarantine": accept.quarantined_versions(versions)})
    return accept.accepted_versions(versions)


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export rows that acceptance rejects, each with its reason."""
    return accept.quarantined_listings(tables.listings(spark, data_dir))


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_host(_accepted(spark, data_dir))


def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_group(_accepted(spark, data_dir))


def dim_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _accepted_once(spark, data_dir)
    return model.dim_neighbourhood(acc, model.dim_group(acc))


def dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_room_type(_accepted(spark, data_dir))


def fact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_model(None, _accepted_once(spark, data_dir)).fact_listing


def listing_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.denormalize(model.build_model(None, _accepted_once(spark, data_dir)))


# Checks


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept.primary_key_violations(tables.listings(spark, data_dir))


def host_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.host_name_conflicts(_accepted(spark, data_dir))


def neighbourhood_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.neighbourhood_name_collisions(_fact(spark, data_dir))


def listing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_quality_profile(tables.listings(spark, data_dir))


def review_field_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.review_field_consistency(tables.listings(spark, data_dir))


def host_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.host_count_mismatch(_accepted(spark, data_dir))


def label_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_conformance(_accepted(spark, data_dir), tables.neighbourhood_ref(spark, data_dir))


def label_canonicalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_canonicalise(_accepted(spark, data_dir), tables.neighbourhood_ref(spark, data_dir))


def neighbourhood_repair(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The published neighbourhood of every listing, and how it was found.

    Accepted listings are also stored with these labels as ``listings.parquet`` in
    ``output_dir``, an export that all jobs can read. Where no neighbourhood was found they keep theirs.
    """
    accepted = _accepted_once(spark, data_dir)
    repaired = materialize(quality.neighbourhood_repair(accepted, tables.neighbourhood_ref(spark, data_dir)), "repaired_labels")
    root = output_dir or posixpath.join(output_root(spark), "repaired", uuid.uuid4().hex[:12])
    found = repaired.select("id", F.col("neighbourhood").alias("_n"), F.col("neighbourhood_group").alias("_g"), "decided_by")
    export = accepted.join(found, "id").withColumns({"neighbourhood": F.coalesce("_n", "neighbourhood"), "neighbourhood_group": F.coalesce("_g", "neighbourhood_group")})
    export.select(*LISTING_COLUMNS).write.mode("overwrite").parquet(posixpath.join(root, "listings.parquet"))
    return repaired


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_check(tables.listing_changes(spark, data_dir), tables.listings(spark, data_dir))


# Reports


def avg_price_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_price_by_neighbourhood(_fact(spark, data_dir))


def avg_price_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_price_by_group(_fact(spark, data_dir))


def top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_listings(_fact(spark, data_dir))


def top_popular_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_popular_listings(_fact(spark, data_dir))


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.popularity_scores(_fact(spark, data_dir)).select(
        "id", "neighbourhood_group", "popularity_score", "scaled_popularity_score"
    )


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_portfolio(_fact(spark, data_dir))


def room_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_type_mix(_fact(spark, data_dir))


def price_quantiles_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_quantiles_by_neighbourhood(_fact(spark, data_dir))


def review_recency_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_recency_by_group(_fact(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_histogram(_fact(spark, data_dir))


def group_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.group_price_rollup(_fact(spark, data_dir))


def avg_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_price_cube(_fact(spark, data_dir))


def title_word_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words in titles go with higher or lower prices than comparable listings ask."""
    return reports.title_word_premium(_fact(spark, data_dir))


# Heatmap and box queries


def mean_price_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.mean_price_by_point(_fact(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.heatmap_cells(geo.mean_price_by_point(_fact(spark, data_dir)))


def _cells_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells stored once, for jobs that read them repeatedly."""
    return materialize(_cells(spark, data_dir), "heatmap_cells")


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir).orderBy("lat_idx", "lon_idx")


def heatmap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.heatmap_pivot(_cells_once(spark, data_dir))


def heatmap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.heatmap_bounds(_cells(spark, data_dir))


def approx_heatmap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.approx_heatmap_bounds(_cells(spark, data_dir))


def heatmap_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells_once(spark, data_dir)
    return geo.heatmap_intensity(cells, geo.heatmap_bounds(cells))


def grid_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.grid_bin(_fact(spark, data_dir))


def heatmap_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.heatmap_gap_fill(_cells_once(spark, data_dir))


def price_zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.price_zone_components(_cells_once(spark, data_dir))


def local_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.local_price_premium(_fact(spark, data_dir))


def approx_distinct_hosts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_hosts_by_group(_fact(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_price_quantiles(_fact(spark, data_dir))


# Expected-answer SQL (DuckDB dialect, tables registered as views under their names).
# Tests run it over the same tables and compare it with the jobs above.

ACCEPTED_LISTINGS_CTE = """
WITH versions AS (SELECT DISTINCT * FROM listings),
accepted AS (
  SELECT * FROM versions
  WHERE host_id IS NOT NULL
    AND id IN (SELECT id FROM versions GROUP BY id HAVING count(*) = 1)
),
fact AS (
  SELECT * FROM accepted
  WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
)
"""

MODEL_CTE = ACCEPTED_LISTINGS_CTE + """,
dim_group AS (
  SELECT CAST(row_number() OVER (ORDER BY neighbourhood_group ASC NULLS LAST) AS INTEGER) AS neighbourhood_group_id, neighbourhood_group
  FROM (SELECT DISTINCT neighbourhood_group FROM accepted)
),
dim_room_type AS (
  SELECT CAST(row_number() OVER (ORDER BY room_type ASC NULLS LAST) AS INTEGER) AS room_type_id, room_type
  FROM (SELECT DISTINCT room_type FROM accepted)
),
dim_neighbourhood AS (
  SELECT CAST(row_number() OVER (ORDER BY neighbourhood ASC NULLS LAST, neighbourhood_group_id) AS INTEGER) AS neighbourhood_id,
         neighbourhood, neighbourhood_group_id
  FROM (SELECT DISTINCT a.neighbourhood, g.neighbourhood_group_id FROM accepted a JOIN dim_group g ON a.neighbourhood_group = g.neighbourhood_group)
),
dim_host AS (
  SELECT host_id, CASE WHEN count(DISTINCT host_name) = 1 THEN max(host_name) END AS host_name,
         CAST(count(DISTINCT host_name) AS INTEGER) AS n_names
  FROM accepted GROUP BY host_id
),
fact_listing AS (
  SELECT a.id, a.name, a.host_id, n.neighbourhood_id, a.latitude, a.longitude, r.room_type_id, a.price, a.minimum_nights,
         a.number_of_reviews, a.last_review, a.reviews_per_month, a.calculated_host_listings_count, a.availability_365
  FROM accepted a
  JOIN dim_group g ON a.neighbourhood_group = g.neighbourhood_group
  JOIN dim_neighbourhood n ON a.neighbourhood = n.neighbourhood AND g.neighbourhood_group_id = n.neighbourhood_group_id
  JOIN dim_room_type r ON a.room_type = r.room_type
)
"""

LISTING_ACCEPT_SQL = ACCEPTED_LISTINGS_CTE + "SELECT * FROM accepted"
LISTING_QUARANTINE_SQL = """
WITH versions AS (SELECT DISTINCT * FROM listings),
per_id AS (SELECT id, count(*) AS n_versions FROM versions GROUP BY id)
SELECT v.*, CASE WHEN p.n_versions > 1 THEN 'conflicting_id' ELSE 'null_host_id' END AS reason
FROM versions v JOIN per_id p USING (id)
WHERE p.n_versions > 1 OR v.host_id IS NULL
"""
DIM_HOST_SQL = MODEL_CTE + "SELECT * FROM dim_host"
DIM_GROUP_SQL = MODEL_CTE + "SELECT * FROM dim_group"
DIM_NEIGHBOURHOOD_SQL = MODEL_CTE + "SELECT * FROM dim_neighbourhood"
DIM_ROOM_TYPE_SQL = MODEL_CTE + "SELECT * FROM dim_room_type"
FACT_LISTING_SQL = MODEL_CTE + "SELECT * FROM fact_listing"
LISTING_DENORMALIZE_SQL = MODEL_CTE + """
SELECT f.id, f.name, f.host_id, h.host_name, g.neighbourhood_group, n.neighbourhood, f.latitude, f.longitude, r.room_type,
       f.price, f.minimum_nights, f.number_of_reviews, f.last_review, f.reviews_per_month, f.calculated_host_listings_count,
       f.availability_365
FROM fact_listing f
JOIN dim_neighbourhood n USING (neighbourhood_id)
JOIN dim_group g USING (neighbourhood_group_id)
JOIN dim_room_type r USING (room_type_id)
LEFT JOIN dim_host h USING (host_id)
"""

PRIMARY_KEY_CHECK_SQL = """
WITH rows_per_id AS (SELECT id, count(*) AS n_rows FROM listings GROUP BY id HAVING count(*) > 1),
versions AS (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM listings) GROUP BY id)
SELECT r.id, r.n_rows, v.n_versions FROM rows_per_id r JOIN versions v USING (id)
"""

HOST_NAME_CONFLICTS_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT host_id, list_sort(list(DISTINCT host_name) FILTER (WHERE host_name IS NOT NULL)) AS names,
       count(*) AS n_listings, count(*) FILTER (WHERE host_name IS NULL) AS n_null_names
FROM accepted GROUP BY host_id HAVING count(DISTINCT host_name) >= 2
"""

NEIGHBOURHOOD_NAME_COLLISIONS_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, list_sort(list(DISTINCT neighbourhood_group)) AS groups, count(*) AS n_listings
FROM fact GROUP BY neighbourhood HAVING count(DISTINCT neighbourhood_group) >= 2
"""

LISTING_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM listings"
    for c in [
        "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude", "room_type", "price",
        "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365",
    ]
)

REVIEW_FIELD_CONSISTENCY_SQL = """
SELECT 'zero_reviews_with_date' AS rule, count(*) FILTER (WHERE number_of_reviews = 0 AND last_review IS NOT NULL) AS n_rows FROM listings
UNION ALL SELECT 'reviews_without_date', count(*) FILTER (WHERE number_of_reviews > 0 AND last_review IS NULL) FROM listings
UNION ALL SELECT 'zero_reviews_with_rate', count(*) FILTER (WHERE number_of_reviews = 0 AND reviews_per_month IS NOT NULL) FROM listings
UNION ALL SELECT 'reviews_without_rate', count(*) FILTER (WHERE number_of_reviews > 0 AND reviews_per_month IS NULL) FROM listings
"""

HOST_COUNT_MISMATCH_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT * FROM (
  SELECT host_id, count(*) AS n_rows,
         coalesce(list_sort(list(DISTINCT calculated_host_listings_count) FILTER (WHERE calculated_host_listings_count IS NOT NULL)), []) AS reported_counts
  FROM accepted GROUP BY host_id
) WHERE NOT (len(reported_counts) = 1 AND reported_counts[1] = n_rows)
"""

# DuckDB folds case by lower(), which is the same for these labels.
NEIGHBOURHOOD_REPAIR_SQL = ACCEPTED_LISTINGS_CTE + """,
ref AS (SELECT DISTINCT *, lower(nfc_normalize(trim(neighbourhood))) AS n, lower(nfc_normalize(trim(neighbourhood_group))) AS g FROM neighbourhood_ref),
labelled AS (
  SELECT id, latitude, longitude, lower(nfc_normalize(trim(neighbourhood))) AS n, lower(nfc_normalize(trim(neighbourhood_group))) AS g FROM accepted
),
asked AS (SELECT id, latitude, longitude, CASE WHEN n IN (SELECT n FROM ref) THEN n END AS n, CASE WHEN g IN (SELECT g FROM ref) THEN g END AS g FROM labelled),
options AS (
  SELECT a.id, r.neighbourhood, r.neighbourhood_group, count(*) OVER (PARTITION BY a.id) AS n_options,
         latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) AS has_place,
         row_number() OVER (PARTITION BY a.id ORDER BY
           pow(sin((radians(centre_latitude) - radians(latitude)) / 2), 2)
           + cos(radians(latitude)) * cos(radians(centre_latitude)) * pow(sin((radians(centre_longitude) - radians(longitude)) / 2), 2),
           r.neighbourhood, r.neighbourhood_group) AS rk
  FROM asked a JOIN ref r ON (a.n IS NULL OR a.n = r.n) AND (a.g IS NULL OR a.g = r.g)
)
SELECT a.id, o.neighbourhood, o.neighbourhood_group, CASE WHEN o.id IS NOT NULL THEN CASE WHEN n_options = 1 THEN 'labels' ELSE 'location' END END AS decided_by
FROM accepted a LEFT JOIN options o ON o.id = a.id AND rk = 1 AND (n_options = 1 OR has_place)
"""

LABEL_CONFORMANCE_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, neighbourhood_group, count(*) AS n_listings
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM neighbourhood_ref r WHERE r.neighbourhood = a.neighbourhood AND r.neighbourhood_group = a.neighbourhood_group)
GROUP BY neighbourhood, neighbourhood_group
"""

FOREIGN_KEY_CHECK_SQL = """
SELECT DISTINCT change_id, listing_id, op, changed_at FROM listing_changes
WHERE listing_id NOT IN (SELECT id FROM listings)
"""

AVG_PRICE_BY_NEIGHBOURHOOD_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, avg(price) AS average_price FROM fact GROUP BY neighbourhood
ORDER BY average_price ASC NULLS LAST, neighbourhood
"""

AVG_PRICE_BY_GROUP_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood_group, avg(price) AS average_price FROM fact GROUP BY neighbourhood_group
ORDER BY average_price ASC NULLS LAST, neighbourhood_group
"""

TOP_LISTINGS_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood_group, room_type, id, name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY neighbourhood_group, room_type ORDER BY price DESC, id) AS rk
  FROM fact WHERE price IS NOT NULL
) WHERE rk <= 3
ORDER BY neighbourhood_group, room_type, price DESC, id
"""

POPULARITY_CTE = ACCEPTED_LISTINGS_CTE + """,
scored AS (SELECT *, number_of_reviews + 10 * coalesce(reviews_per_month, 0) AS popularity_score FROM fact),
bounds AS (SELECT min(popularity_score) AS lo, max(popularity_score) AS hi FROM scored),
scaled AS (
  SELECT s.*, CASE WHEN s.popularity_score IS NULL THEN NULL WHEN b.hi = b.lo THEN 1.0
                   ELSE 1 + 9 * (s.popularity_score - b.lo) / (b.hi - b.lo) END AS scaled_popularity_score
  FROM scored s, bounds b
)
"""

POPULARITY_SCORES_SQL = POPULARITY_CTE + """
SELECT id, neighbourhood_group, CAST(popularity_score AS DOUBLE) AS popularity_score, scaled_popularity_score FROM scaled
"""

TOP_POPULAR_LISTINGS_SQL = POPULARITY_CTE + """
SELECT neighbourhood_group, id, name, price, number_of_reviews, reviews_per_month, CAST(popularity_score AS DOUBLE) AS popularity_score,
       scaled_popularity_score, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY neighbourhood_group ORDER BY popularity_score DESC, id) AS rk
      FROM scaled WHERE popularity_score IS NOT NULL)
WHERE rk <= 3 ORDER BY neighbourhood_group, rk
"""

HOST_PORTFOLIO_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT host_id, count(*) AS n_listings, count(DISTINCT (neighbourhood, neighbourhood_group)) AS n_neighbourhoods,
       avg(price) AS average_price, avg(CASE WHEN room_type = 'Entire home/apt' THEN 1.0 ELSE 0.0 END) AS entire_home_share,
       CAST(sum(availability_365) AS BIGINT) AS total_availability
FROM fact GROUP BY host_id
"""

ROOM_TYPE_MIX_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, room_type, count(*) AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood) AS share
FROM fact GROUP BY neighbourhood, room_type
"""

PRICE_QUANTILES_BY_NEIGHBOURHOOD_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, count(price) AS n_prices, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75
FROM fact GROUP BY neighbourhood
"""

REVIEW_RECENCY_BY_GROUP_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood_group, CAST(year(last_review) AS INTEGER) AS review_year, count(*) AS n_listings,
       avg(reviews_per_month) AS avg_reviews_per_month
FROM fact GROUP BY neighbourhood_group, year(last_review)
"""

PRICE_BAND_HISTOGRAM_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood_group, CAST(least(50 * floor(price / 50), 1000) AS INTEGER) AS band_start, count(*) AS n_listings
FROM fact WHERE price IS NOT NULL GROUP BY ALL
"""

GROUP_PRICE_ROLLUP_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT 'neighbourhood' AS level, neighbourhood_group, neighbourhood, avg(price) AS average_price, count(*) AS n_listings
FROM fact GROUP BY neighbourhood_group, neighbourhood
UNION ALL SELECT 'group', neighbourhood_group, NULL, avg(price), count(*) FROM fact GROUP BY neighbourhood_group
UNION ALL SELECT 'total', NULL, NULL, avg(price), count(*) FROM fact
"""

AVG_PRICE_CUBE_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT neighbourhood, room_type, avg(price) AS average_price, count(price) AS n_listings FROM fact GROUP BY neighbourhood, room_type
UNION ALL SELECT neighbourhood, NULL, avg(price), count(price) FROM fact GROUP BY neighbourhood
UNION ALL SELECT NULL, room_type, avg(price), count(price) FROM fact GROUP BY room_type
UNION ALL SELECT NULL, NULL, avg(price), count(price) FROM fact
"""

MEAN_PRICE_BY_POINT_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT latitude, longitude, avg(price) AS price, count(*) AS n_listings FROM fact
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL
GROUP BY latitude, longitude
"""

# Cell index of x: floored division from the exact remainder (7e-3 is a double).
HEATMAP_CELLS_CTE = ACCEPTED_LISTINGS_CTE + """,
points AS (
  SELECT latitude, longitude, avg(price) AS price FROM fact
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL GROUP BY latitude, longitude
),
indexed AS (
  SELECT CAST(round((latitude - latitude % 7e-3) / 7e-3) AS BIGINT) - CASE WHEN latitude % 7e-3 < 0 THEN 1 ELSE 0 END AS lat_idx,
         CAST(round((longitude - longitude % 7e-3) / 7e-3) AS BIGINT) - CASE WHEN longitude % 7e-3 < 0 THEN 1 ELSE 0 END AS lon_idx,
         price
  FROM points
),
cells AS (
  SELECT lat_idx, lon_idx, lat_idx * 7e-3 AS lat_bin, lon_idx * 7e-3 AS lon_bin, avg(price) AS price
  FROM indexed GROUP BY lat_idx, lon_idx
),
bounds AS (SELECT quantile_cont(price, 0.025) AS low, quantile_cont(price, 0.975) AS high FROM cells)
"""

HEATMAP_CELLS_SQL = HEATMAP_CELLS_CTE + "SELECT * FROM cells ORDER BY lat_idx, lon_idx"
HEATMAP_BOUNDS_SQL = HEATMAP_CELLS_CTE + "SELECT low, high FROM bounds"
HEATMAP_INTENSITY_SQL = HEATMAP_CELLS_CTE + """
SELECT lat_idx, lon_idx, price,
       CASE WHEN high = low THEN 0.0 ELSE greatest(0.0, least(1.0, (price - low) / (high - low))) END AS intensity
FROM cells, bounds
"""

GRID_BIN_SQL = ACCEPTED_LISTINGS_CTE + """
SELECT id,
       CAST(round((latitude - latitude % 7e-3) / 7e-3) AS BIGINT) - CASE WHEN latitude % 7e-3 < 0 THEN 1 ELSE 0 END AS lat_idx,
       CAST(round((longitude - longitude % 7e-3) / 7e-3) AS BIGINT) - CASE WHEN longitude % 7e-3 < 0 THEN 1 ELSE 0 END AS lon_idx
FROM fact WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

LOCAL_PRICE_PREMIUM_SQL = ACCEPTED_LISTINGS_CTE + """,
priced AS (SELECT id, latitude, longitude, price FROM fact WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL),
near AS (
  SELECT a.id, a.price, count(b.id) AS n_nearby, avg(b.price) AS nearby_average_price
  FROM priced a LEFT JOIN priced b
    ON b.id <> a.id
   AND b.latitude BETWEEN a.latitude - 0.01::DOUBLE AND a.latitude + 0.01::DOUBLE
   AND b.longitude BETWEEN a.longitude - 0.01::DOUBLE AND a.longitude + 0.01::DOUBLE
  GROUP BY a.id, a.price
)
SELECT id, price, n_nearby, nearby_average_price,
       CASE WHEN nearby_average_price IS NULL OR nearby_average_price = 0 THEN NULL ELSE price / nearby_average_price END AS premium
FROM near
"""

TITLE_WORD_PREMIUM_SQL = ACCEPTED_LISTINGS_CTE + r""",
relative AS (
  SELECT id, name, price, price / nullif(avg(price) OVER (PARTITION BY neighbourhood_group, neighbourhood, room_type), 0) AS ratio FROM fact
),
words AS (
  SELECT price, ratio, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(name)), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'))) AS word
  FROM relative WHERE ratio IS NOT NULL
)
SELECT word, count(*) AS n_listings, avg(price) AS average_price, avg(ratio) AS price_ratio FROM words GROUP BY word
"""
