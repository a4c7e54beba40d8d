"""Data-quality checks on the listing export and its companions.

Each check is a keyed aggregation or a join that reports offending keys, so it
runs distributed and returns only the (usually few) violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import haversine_km
from staylens.functions.text import fold_label
from staylens.session import materialize


def listing_quality_profile(listings: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column, in one pass.

    Distinct counts are exact; Spark shares one expand-based aggregation for all
    sixteen of them.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in listings.columns:
        aggs.append(F.count(c).alias(f"nn__{c}"))
        aggs.append(F.count_distinct(c).alias(f"nd__{c}"))
    wide = listings.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("n_rows") - F.col(f"nn__{c}")).alias("n_null"),
                    F.col(f"nd__{c}").alias("n_distinct"),
                )
                for c in listings.columns
            ]
        )
    ).alias("s")
    return wide.select("n_rows", stack).select("s.column_name", "n_rows", "s.n_null", "s.n_distinct")


def review_rules() -> list[tuple[str, Column]]:
    """The four rules linking review count, last review date and review rate."""
    n = F.col("number_of_reviews")
    return [
        ("zero_reviews_with_date", (n == 0) & F.col("last_review").isNotNull()),
        ("reviews_without_date", (n > 0) & F.col("last_review").isNull()),
        ("zero_reviews_with_rate", (n == 0) & F.col("reviews_per_month").isNotNull()),
        ("reviews_without_rate", (n > 0) & F.col("reviews_per_month").isNull()),
    ]


def review_field_consistency(listings: DataFrame) -> DataFrame:
    """Rows breaking each rule that links review count, last review date and rate."""
    rules = review_rules()
    wide = listings.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name) for name, cond in rules])
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias("n_rows")) for name, _ in rules])
    ).alias("s")
    return wide.select(stack).select("s.rule", "s.n_rows")


def host_count_mismatch(accepted: DataFrame) -> DataFrame:
    """Hosts whose reported listing counts are not exactly their accepted row count."""
    per_host = accepted.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("calculated_host_listings_count")).alias("reported_counts"),
    )
    ok = (F.size("reported_counts") == 1) & (F.col("reported_counts")[0].cast("bigint") == F.col("n_rows"))
    return per_host.where(~ok)


def host_name_conflicts(accepted: DataFrame) -> DataFrame:
    """Hosts shown under two or more distinct names."""
    return (
        accepted.groupBy("host_id")
        .agg(
            F.array_sort(F.collect_set("host_name")).alias("names"),
            F.count(F.lit(1)).alias("n_listings"),
            F.sum(F.when(F.col("host_name").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_names"),
        )
        .where(F.size("names") >= 2)
    )


def neighbourhood_name_collisions(fact: DataFrame) -> DataFrame:
    """Neighbourhood names used in two or more groups."""
    return (
        fact.groupBy("neighbourhood")
        .agg(F.array_sort(F.collect_set("neighbourhood_group")).alias("groups"), F.count(F.lit(1)).alias("n_listings"))
        .where(F.size("groups") >= 2)
    )


def label_conformance(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """Label pairs of accepted listings missing from the published list, with their listings."""
    pairs = accepted.groupBy("neighbourhood", "neighbourhood_group").agg(F.count(F.lit(1)).alias("n_listings"))
    ref = published.select("neighbourhood", "neighbourhood_group").distinct()
    # Plain equality: a null label matches nothing.
    return pairs.join(
        ref,
        (pairs["neighbourhood"] == ref["neighbourhood"]) & (pairs["neighbourhood_group"] == ref["neighbourhood_group"]),
        "left_anti",
    )


def label_canonicalise(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """Map raw label pairs to the published spelling, ignoring case, outer blanks and Unicode form.

    The folding UDF runs on distinct pairs and on the small published list only.
    """
    pairs = (
        accepted.where(F.col("neighbourhood").isNotNull() & F.col("neighbourhood_group").isNotNull())
        .groupBy("neighbourhood", "neighbourhood_group")
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .withColumn("_kn", fold_label("neighbourhood"))
        .withColumn("_kg", fold_label("neighbourhood_group"))
    )
    ref = (
        published.select(
            F.col("neighbourhood").alias("canonical_neighbourhood"),
            F.col("neighbourhood_group").alias("canonical_group"),
        )
        .distinct()
        .withColumn("_kn", fold_label("canonical_neighbourhood"))
        .withColumn("_kg", fold_label("canonical_group"))
    )
    return pairs.join(ref, ["_kn", "_kg"], "left").select(
        "neighbourhood", "neighbourhood_group", "canonical_neighbourhood", "canonical_group", "n_listings"
    )


def foreign_key_check(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct changes whose listing id matches no id of the export."""
    ids = listings.select(F.col("id").alias("listing_id")).distinct()
    return (
        changes.dropDuplicates(["change_id"])
        .join(ids, "listing_id", "left_anti")
        .select("change_id", "listing_id", "op", "changed_at")
    )


def neighbourhood_repair(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """The published neighbourhood of every accepted listing: id, neighbourhood, neighbourhood_group, decided_by.

    ``published`` has the list of neighbourhoods with their centres. Labels match whatever
    their case, outer blanks and Unicode form; one that is missing, or that the list doesn't
    know, rules nothing out. A single neighbourhood that fits is taken (decided by
    ``labels``), of several the one with the nearest centre (``location``). Where none fits,
    or several and the listing has no place, all three are null.
    """
    names = ["neighbourhood", "neighbourhood_group"]
    folded = {f"_{c}": fold_label(c) for c in names}
    ref = published.distinct().withColumns(folded)
    # The list under each way to ask it: by both labels, by one, or by none.
    ways = F.array(*[F.struct(*[F.when(F.lit(c in asked), F.col(f"_{c}")).alias(f"_{c}") for c in names]) for asked in (names, names[:1], names[1:], [])])
    place = F.struct("centre_latitude", "centre_longitude", *names)
    options = ref.select(place.alias("place"), F.explode(ways).alias("way")).select("place", "way.*").groupBy(*folded).agg(F.collect_set("place").alias("options"))

    pairs = accepted.select(*names).distinct().withColumns(folded)
    for c in names:
        pairs = pairs.join(ref.select(F.col(f"_{c}").alias("known")).distinct(), F.col(f"_{c}") == F.col("known"), "left").withColumn(f"_{c}", F.col("known")).drop("known")
    asked = pairs.alias("p").join(options.alias("o"), reduce(Column.__and__, [F.col(f"p._{c}").eqNullSafe(F.col(f"o._{c}")) for c in names]), "left")
    asked = materialize(asked.select(*[F.col(f"p.{c}").alias(f"_{c}") for c in names], "options"), "neighbourhood_options")

    located = accepted.join(asked, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]))
    distance = F.transform("options", lambda o: F.struct(haversine_km("latitude", "longitude", o["centre_latitude"], o["centre_longitude"]).alias("km"), *[o[c].alias(c) for c in names]))
    has_place = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    taken = F.when(F.size("options") == 1, F.struct(*[F.get("options", F.lit(0))[c].alias(c) for c in names], F.lit("labels").alias("decided_by")))
    nearest = F.array_min(distance)
    taken = taken.when((F.size("options") > 1) & has_place, F.struct(*[nearest[c].alias(c) for c in names], F.lit("location").alias("decided_by")))
    return located.select("id", taken.alias("taken")).select("id", "taken.*")
