"""Price and popularity reports over the labelled fact rows.

Every function takes labelled fact rows: accepted listings with all three
labels, as ``listing_fact_rows`` or ``denormalize`` give them. Aggregations are
keyed hash aggregations with partial (map-side) combining, so a hot group or
host costs one partial row per task before the shuffle. Top-k reports use
``row_number() <= k`` per partition, which Spark plans as a window group limit
that drops losers before the sort-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import popularity_score, scale_between
from staylens.functions.text import compose
from staylens.schema import LABEL_COLUMNS
from staylens.session import materialize


def avg_price_by(fact: DataFrame, label: str) -> DataFrame:
    """Mean price per value of ``label``, cheapest first, label as the tie-break.

    Zero prices count; missing prices are skipped; a label whose prices are all
    missing gets a null average, sorted last.
    """
    return (
        fact.groupBy(label)
        .agg(F.avg("price").alias("average_price"))
        .orderBy(F.col("average_price").asc_nulls_last(), F.col(label).asc())
    )


def avg_price_by_neighbourhood(fact: DataFrame) -> DataFrame:
    """Mean price per neighbourhood name; a name shared by two groups gives one row."""
    return avg_price_by(fact, "neighbourhood")


def avg_price_by_group(fact: DataFrame) -> DataFrame:
    """Mean price per group over its listings (not a mean of neighbourhood means)."""
    return avg_price_by(fact, "neighbourhood_group")


def top_k_within(df: DataFrame, partition_by: list[str], value: str, k: int, tiebreak: str = "id", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``value`` per partition; ties go to the lower ``tiebreak``.

    Rows with a null value never rank. Ranks are distinct integers 1..k.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )


def top_listings(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most expensive listings per (group, room type)."""
    top = top_k_within(fact, ["neighbourhood_group", "room_type"], "price", k)
    return top.select("neighbourhood_group", "room_type", "id", "name", "price").orderBy(
        "neighbourhood_group", "room_type", F.col("price").desc(), "id"
    )


def popularity_scores(fact: DataFrame) -> DataFrame:
    """Raw and 1-10 scaled popularity score of every fact row.

    The scale uses the global minimum and maximum of the non-null scores, taken
    as scalar subqueries: one small aggregation evaluated once, then used as a
    constant by every task.
    """
    scored = fact.withColumn("popularity_score", popularity_score())
    stats = scored.agg(F.min("popularity_score").alias("lo"), F.max("popularity_score").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    return scored.withColumn("scaled_popularity_score", scale_between("popularity_score", lo, hi))


def top_popular_listings(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most popular listings per group with raw and scaled scores and rank."""
    scored = popularity_scores(fact)
    top = top_k_within(scored, ["neighbourhood_group"], "popularity_score", k)
    return top.select(
        "neighbourhood_group",
        "id",
        "name",
        "price",
        "number_of_reviews",
        "reviews_per_month",
        "popularity_score",
        "scaled_popularity_score",
        "rank",
    ).orderBy("neighbourhood_group", "rank")


REPORTED = ["neighbourhood_group", "neighbourhood"]  # the smallest areas that reports tell apart


def price_sums(fact: DataFrame) -> DataFrame:
    """Sum and number of prices per area; sums of several areas give the averages of both reports."""
    return fact.groupBy(*REPORTED).agg(F.sum(F.col("price").cast("bigint")).alias("total"), F.count("price").alias("n_prices"))


def averages_of_sums(sums: DataFrame, label: str) -> DataFrame:
    """:func:`avg_price_by`, from :func:`price_sums`."""
    return (
        sums.groupBy(label)
        .agg((F.sum("total") / F.nullif(F.sum("n_prices"), F.lit(0))).alias("average_price"))
        .orderBy(F.col("average_price").asc_nulls_last(), F.col(label).asc())
    )


def leading_listings(fact: DataFrame, k: int = 3, slots: int = 64) -> DataFrame:
    """The rows of each area that top lists and the scale of popularity can depend on.

    The top lists over these rows equal those over all, whichever areas are put together.
    Listings are dealt by id into ``slots``. At least ``k`` listings reach the ``k``-th highest of the
    slots' maxima, so only those that do are ranked, and the rest is never sorted.
    """
    scored = fact.withColumn("_score", popularity_score())
    part = [*REPORTED, "room_type"]
    highest = scored.groupBy(*part, F.pmod("id", F.lit(slots)).alias("slot")).agg(
        F.max("price").alias("price"), F.max("_score").alias("score"), F.min("_score").alias("low"), F.min_by("id", "_score").alias("low_id")
    )

    def reached(column):
        return F.get(F.sort_array(F.collect_list(column), asc=False), F.lit(k - 1))

    bounds = highest.groupBy(*part).agg(reached("price").alias("_least_price"), reached("score").alias("_least_score"), F.min_by("low_id", "low").alias("_low_id"))
    bounds = materialize(bounds, "leading_bounds")
    dear = F.col("_least_price").isNull() | (F.col("price") >= F.col("_least_price"))
    popular = F.col("_least_score").isNull() | (F.col("_score") >= F.col("_least_score"))
    lowest = F.col("id") == F.col("_low_id")
    leading = scored.join(bounds, part).withColumns({"_dear": dear, "_popular": popular, "_lowest": lowest}).where("_dear OR _popular OR _lowest")
    leading = materialize(leading, "leading_candidates")
    parts = [top_k_within(leading.where("_dear"), part, "price", k), top_k_within(leading.where("_popular"), REPORTED, "_score", k), leading.where("_lowest")]
    return parts[0].select(*fact.columns).unionByName(parts[1].select(*fact.columns)).unionByName(parts[2].select(*fact.columns)).dropDuplicates(["id"])


def report_lines(named: dict[str, DataFrame]) -> DataFrame:
    """The four reports as one table: report, its labels, rank, id and value, null where a report has none."""
    by_price = Window.partitionBy("neighbourhood_group", "room_type").orderBy(F.desc("price"), "id")
    values = {
        "avg_price": {"value": "average_price"},
        "avg_price_group": {"value": "average_price"},
        "top_listings": {"value": "price", "rank": F.row_number().over(by_price)},
        "pop_listings": {"value": "scaled_popularity_score"},
    }
    columns = {"neighbourhood_group": "string", "neighbourhood": "string", "room_type": "string", "rank": "int", "id": "bigint", "value": "double"}
    lines = None
    for name, from_columns in values.items():
        df = named[name]
        chosen = {c: from_columns.get(c, c if c in df.columns else F.lit(None)) for c in columns}
        part = df.select(F.lit(name).alias("report"), *[(F.col(x) if isinstance(x, str) else x).cast(columns[c]).alias(c) for c, x in chosen.items()])
        lines = part if lines is None else lines.unionByName(part)
    return lines


def host_portfolio(fact: DataFrame) -> DataFrame:
    """Per host: listings, distinct places, mean price, entire-home share, total availability."""
    return fact.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("neighbourhood", "neighbourhood_group").alias("n_neighbourhoods"),
        F.avg("price").alias("average_price"),
        F.avg(F.when(F.col("room_type") == "Entire home/apt", 1.0).otherwise(0.0)).alias("entire_home_share"),
        F.sum(F.col("availability_365").cast("bigint")).alias("total_availability"),
    )


def room_type_mix(fact: DataFrame) -> DataFrame:
    """Share of each room type among the listings of each neighbourhood name."""
    pairs = fact.groupBy("neighbourhood", "room_type").agg(F.count(F.lit(1)).alias("n_listings"))
    totals = pairs.groupBy("neighbourhood").agg(F.sum("n_listings").alias("n_total"))
    return pairs.join(totals, "neighbourhood").select(
        "neighbourhood", "room_type", "n_listings", (F.col("n_listings") / F.col("n_total")).alias("share")
    )


def price_quantiles_by_neighbourhood(fact: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quartiles of price per neighbourhood name.

    ``percentile`` buffers a value-to-count map per group, and prices are whole
    numbers with few distinct values, so memory stays small however many rows
    a neighbourhood has; partial maps merge after the shuffle.
    """
    q = F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = fact.groupBy("neighbourhood").agg(F.count("price").alias("n_prices"), q.alias("q"))
    return agg.select(
        "neighbourhood",
        "n_prices",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def review_recency_by_group(fact: DataFrame) -> DataFrame:
    """Listings and mean review rate per group and calendar year of the last review."""
    return fact.groupBy("neighbourhood_group", F.year("last_review").alias("review_year")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("reviews_per_month").alias("avg_reviews_per_month")
    )


def price_band_histogram(fact: DataFrame, width: int = 50, cap: int = 1000) -> DataFrame:
    """Listings per group and price band of ``width``; prices of ``cap`` or more share one band."""
    band = F.least(F.floor(F.col("price") / width) * width, F.lit(cap)).cast("int")
    return (
        fact.where(F.col("price").isNotNull())
        .groupBy("neighbourhood_group", band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )


def group_price_rollup(fact: DataFrame) -> DataFrame:
    """Mean price and listings per (group, neighbourhood), per group and for the whole city."""
    r = fact.rollup("neighbourhood_group", "neighbourhood").agg(
        F.avg("price").alias("average_price"),
        F.count(F.lit(1)).alias("n_listings"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "neighbourhood").when(F.col("gid") == 1, "group").otherwise("total")
    return r.select(level.alias("level"), "neighbourhood_group", "neighbourhood", "average_price", "n_listings")


def avg_price_cube(fact: DataFrame) -> DataFrame:
    """Mean price for every neighbourhood, room type, observed pair and the total.

    A null label means 'all values'; fact labels are never null, so the cube's
    subtotal rows cannot be confused with data. ``n_listings`` counts priced
    listings.
    """
    return fact.cube("neighbourhood", "room_type").agg(
        F.avg("price").alias("average_price"), F.count("price").alias("n_listings")
    )


def approx_distinct_hosts_by_group(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per group from a HyperLogLog++ sketch (relative SD ``rsd``).

    Sketches merge across tasks, so the estimate costs a fixed few kilobytes per
    group however many hosts there are.
    """
    return fact.groupBy("neighbourhood_group").agg(
        F.approx_count_distinct("host_id", rsd).cast("double").alias("n_hosts_estimate")
    )


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per neighbourhood name.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return fact.groupBy("neighbourhood").agg(F.count("price").alias("n_prices"), q.alias("q")).select(
        "neighbourhood", "n_prices", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def title_word_premium(fact: DataFrame) -> DataFrame:
    """Per word of listing titles: listings that use it, their mean price and mean relative price.

    A relative price is a price divided by the mean price of the same neighbourhood and
    room type. Those means are stored first, so that Spark knows how small they are and
    leaves listings in place when it joins them.
    """
    rows = materialize(fact.select("name", *LABEL_COLUMNS, "price"), "titles")
    usual = materialize(rows.groupBy(*LABEL_COLUMNS).agg(F.avg("price").alias("usual_price")), "usual_prices")
    comparable = rows.where("name IS NOT NULL AND price IS NOT NULL").join(usual.where("usual_price <> 0"), LABEL_COLUMNS)
    words = F.array_distinct(F.regexp_extract_all(compose(F.lower("name")), F.lit(WORD), F.lit(0)))
    return (
        comparable.select("price", (F.col("price") / F.col("usual_price")).alias("ratio"), F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.avg("price").alias("average_price"), F.avg("ratio").alias("price_ratio"))
    )
