"""The listing change feed: current state, state as of a time, and feed statistics.

The order of changes to one listing is (changed_at, change_id). The last change
of each listing is found with one keyed aggregation: the maximum of a struct
that leads with that order. Repeated deliveries of a change are identical rows,
so they cannot alter a maximum, and late arrivals land in the right place
whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import utc_date
from staylens.schema import CHANGE_VALUE_COLUMNS, LISTING_COLUMNS


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change id once (redeliveries are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of every listing: listing_id, changed_at, change_id, op and the new values."""
    last = F.max(F.struct("changed_at", "change_id", "op", *CHANGE_VALUE_COLUMNS)).alias("c")
    return changes.groupBy("listing_id").agg(last).select("listing_id", "c.*")


def apply_last_changes(accepted: DataFrame, last: DataFrame) -> DataFrame:
    """Merge last changes into listings by id.

    A last delete removes the listing; a last upsert sets the seven changed
    columns (nulls included) and keeps the export's other columns; an id new to
    the export gets a row with only the id and the changed columns.
    """
    lc = last.select(
        F.col("listing_id").alias("id"),
        F.col("op").alias("_op"),
        *[F.col(c).alias(f"_new_{c}") for c in CHANGE_VALUE_COLUMNS],
    )
    merged = accepted.join(lc, "id", "full_outer").where(F.col("_op").isNull() | (F.col("_op") != "delete"))
    cols = []
    for c in LISTING_COLUMNS:
        if c in CHANGE_VALUE_COLUMNS:
            cols.append(F.when(F.col("_op") == "upsert", F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def current_listings(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every listing after the whole change feed."""
    return apply_last_changes(accepted, last_changes(changes))


def listings_as_of(accepted: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """State of every listing using only changes with changed_at <= as_of, a UTC time."""
    kind = changes.schema["changed_at"].dataType
    # As text, so that no time zone of this machine or session moves it.
    bound = F.lit(str(as_of) + ("" if isinstance(kind, T.TimestampNTZType) else "Z")).cast(kind)
    return apply_last_changes(accepted, last_changes(changes.where(F.col("changed_at") <= bound)))


def price_change_stats(changes: DataFrame) -> DataFrame:
    """Per listing with upserts: count, first/last/min/max price and price moves."""
    ups = distinct_changes(changes).where(F.col("op") == "upsert")
    w = Window.partitionBy("listing_id").orderBy("changed_at", "change_id")
    moved = ups.withColumn("_prev", F.lag("price").over(w)).withColumn("_first", F.row_number().over(w) == 1).withColumn(
        "_moved", (~F.col("_first")) & ~F.col("price").eqNullSafe(F.col("_prev"))
    )
    order = F.struct("changed_at", "change_id")
    return moved.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_upserts"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.when(F.col("_moved"), 1).otherwise(0)).cast("bigint").alias("n_price_changes"),
    )


def late_changes(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of changed_at: changes, late changes and the largest delay in whole seconds."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    return (
        distinct_changes(changes)
        .withColumn("_delay", delay_us)
        .groupBy(utc_date(changes, "changed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.sum(F.when(F.col("_delay") > late_after_seconds * 1_000_000, 1).otherwise(0)).cast("bigint").alias("n_late"),
            F.max(F.expr("_delay div 1000000")).alias("max_delay_seconds"),
        )
    )


def hot_listing_changes(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` listings with the most changes, ties to the lower id, ranked 1..k."""
    counts = distinct_changes(changes).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("bigint").alias("n_deletes"),
    )
    top = counts.orderBy(F.col("n_changes").desc(), F.col("listing_id")).limit(k)
    w = Window.orderBy(F.col("n_changes").desc(), F.col("listing_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "listing_id", "n_changes", "n_deletes")


def deleted_listings(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Export ids whose last change is a delete, with the time of that delete."""
    ids = listings.select(F.col("id").alias("listing_id")).distinct()
    last = last_changes(changes).where(F.col("op") == "delete")
    return last.join(ids, "listing_id", "left_semi").select(F.col("listing_id").alias("id"), F.col("changed_at").alias("deleted_at"))


def supply_by_month(accepted: DataFrame, openings: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings that came to market per month and group, how many left since, and the sum so far.

    A listing counts in the UTC month of its earliest opening; null and the start of
    1970 stand for an unknown time. Listings without a known opening share a row per
    group with a null month, which enters no sum.
    """
    day = utc_date(openings, "opened_at")
    known = openings.where(F.col("opened_at").isNotNull()).select("listing_id", "opened_at", day.alias("day"))
    kind = openings.schema["opened_at"].dataType
    unknown = F.lit("1970-01-01 00:00:00" + ("" if isinstance(kind, T.TimestampNTZType) else "Z")).cast(kind)
    first = known.where(F.col("opened_at") != unknown).groupBy("listing_id").agg(F.trunc(F.min("day"), "month").alias("opened_month"))
    removed = last_changes(changes).where(F.col("op") == "delete").select("listing_id", F.lit(1).alias("removed"))
    listed = accepted.select(F.col("id").alias("listing_id"), "neighbourhood_group").join(first, "listing_id", "left").join(removed, "listing_id", "left")
    months = listed.groupBy("opened_month", "neighbourhood_group").agg(F.count(F.lit(1)).alias("n_listings"), F.count("removed").alias("n_removed"))
    so_far = F.sum(F.when(F.col("opened_month").isNotNull(), F.col("n_listings"))).over(Window.partitionBy("neighbourhood_group").orderBy("opened_month"))
    return months.withColumn("total_listings", F.when(F.col("opened_month").isNotNull(), so_far))


def listing_history(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state a listing has been in: the export columns with ``valid_from`` and ``valid_to``.

    The export's row begins a listing's history (``valid_from`` null) and each change
    continues it; of changes at the same time only the one with the greatest id counts.
    Changes that alter nothing begin no new period. ``valid_to`` is null while a state lasts.
    All rows of a listing meet in one window, after a single shuffle by listing.
    """
    kept = [c for c in LISTING_COLUMNS if c != "id" and c not in CHANGE_VALUE_COLUMNS]
    values = F.struct(*CHANGE_VALUE_COLUMNS).alias("values")
    exported = accepted.select(
        "id", F.lit(None).cast(changes.schema["changed_at"].dataType).alias("at"), F.lit(True).alias("listed"), values, F.struct(*kept).alias("kept")
    )
    last = F.max_by(F.struct("op", *CHANGE_VALUE_COLUMNS), "change_id").alias("c")
    changed = changes.groupBy("listing_id", "changed_at").agg(last).select("listing_id", "changed_at", "c.*").select(
        F.col("listing_id").alias("id"), F.col("changed_at").alias("at"), (F.col("op") != "delete").alias("listed"), values,
        F.lit(None).cast(exported.schema["kept"].dataType).alias("kept"),
    )
    by_time = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    was_listed = F.coalesce(F.lag("listed").over(by_time), F.lit(False))
    steps = exported.unionByName(changed).select(
        "id", "at", "listed", "values", F.first("kept", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("kept"),
        was_listed.alias("was_listed"), F.lag("values").over(by_time).alias("old_values"),
    )
    altered = (F.col("listed") != F.col("was_listed")) | (F.col("listed") & ~F.col("values").eqNullSafe(F.col("old_values")))
    periods = steps.where(altered).withColumn("valid_to", F.lead("at").over(by_time)).where("listed")
    columns = [F.col("id") if c == "id" else F.col(f"values.{c}" if c in CHANGE_VALUE_COLUMNS else f"kept.{c}") for c in LISTING_COLUMNS]
    return periods.select(*columns, F.col("at").alias("valid_from"), "valid_to")


def host_price_trend(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Per host and UTC month of the feed: listings at the month's end and their mean price.

    Each period of :func:`listing_history` adds its price in the month it begins and takes
    it away in the month it ends. Summed per host and month, these steps add up to the
    state at every month's end, so no listing is repeated for months in which it rests.
    """
    months = changes.select(F.trunc(utc_date(changes, "changed_at"), "month").alias("m")).agg(F.sort_array(F.collect_set("m"))).scalar()
    history = listing_history(accepted, changes).where(F.col("host_id").isNotNull())
    begun = F.coalesce(F.trunc(utc_date(history, "valid_from"), "month"), F.lit("0001-01-01").cast("date"))
    ended = F.trunc(utc_date(history, "valid_to"), "month")
    price = F.coalesce(F.col("price").cast("bigint"), F.lit(0).cast("bigint"))
    priced = F.col("price").isNotNull().cast("bigint")

    def step(month, sign):
        return F.struct(month.alias("m"), F.lit(sign).cast("bigint").alias("n"), (priced * sign).alias("priced"), (price * sign).alias("total"))

    steps = history.select("host_id", F.explode(F.array(step(begun, 1), step(ended, -1))).alias("s")).select("host_id", "s.*").where("m IS NOT NULL")
    by_month = Window.partitionBy("host_id").orderBy("m")
    sums = steps.groupBy("host_id", "m").agg(*[F.sum(c).alias(c) for c in ("n", "priced", "total")])
    states = sums.select("host_id", "m", F.lead("m").over(by_month).alias("until"), *[F.sum(c).over(by_month).alias(c) for c in ("n", "priced", "total")])
    lasting = F.filter("months", lambda m: (m >= F.col("m")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (
        states.where("n > 0")
        .withColumn("months", months)
        .select("host_id", F.explode(lasting).alias("month"), F.col("n").alias("n_listings"), F.when(F.col("priced") > 0, F.col("total") / F.col("priced")).alias("average_price"))
    )


def price_move_breakdown(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Why the mean price of each group moved in each UTC month of the feed.

    Compares the listings at a month's beginning with those at its end: n_stayed, n_left
    and n_joined, the mean price of all at either end, and that of those that stayed.
    Only listings with all labels and a price count at an end.

    Months are numbered. Each period of :func:`listing_history` covers the month beginnings
    from ``first`` to ``last``. In the months between it adds the same to every sum, so it
    is entered once where that begins and once where it ends, and sums over months do the rest.
    """
    def number(day):
        return F.year(day) * 12 + F.month(day) - 1

    months = changes.select(number(utc_date(changes, "changed_at")).alias("m")).agg(F.sort_array(F.collect_set("m"))).scalar()
    history = listing_history(accepted, changes)
    began, ended = utc_date(history, "valid_from"), utc_date(history, "valid_to")
    lowest, highest = F.array_min("months"), F.array_max("months") + 1
    covered = (
        history.where("neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price IS NOT NULL")
        .withColumn("months", months)
        .select(
            "id", "neighbourhood_group", F.col("price").cast("bigint").alias("price"), lowest.alias("lowest"), highest.alias("highest"),
            F.greatest(F.coalesce(number(began) + 1, lowest), lowest).alias("first"), F.least(F.coalesce(number(ended), highest), highest).alias("last"),
        )
        .where("first <= last")
    )
    by_time = Window.partitionBy("id").orderBy("first")
    beside = covered.withColumns({"next": F.lead("first").over(by_time), "next_price": F.lead("price").over(by_time), "before": F.lag("last").over(by_time)})
    measures = ["n_stayed", "n_left", "n_joined", "stayed_opening", "stayed_closing", "left_opening", "joined_closing"]

    def entry(when, month, until, **adds):
        """Add to the measures from one month up to another."""
        def at(m, sign):
            values = [(F.coalesce(adds.get(c, F.lit(0)), F.lit(0)) * sign).cast("bigint").alias(c) for c in measures]
            return F.when(when, F.struct(m.cast("int").alias("m"), *values))

        return [at(month, 1), at(until, -1)]

    first, last, price, one = F.col("first"), F.col("last"), F.col("price"), F.lit(1)
    goes_on = F.coalesce(F.col("next") == last + 1, F.lit(False))
    came = ~F.coalesce(F.col("before") == first - 1, F.lit(False))
    entries = F.array_compact(F.array(
        *entry(last > first, first, last, n_stayed=one, stayed_opening=price, stayed_closing=price),
        *entry((last < F.col("highest")) & goes_on, last, last + 1, n_stayed=one, stayed_opening=price, stayed_closing=F.col("next_price")),
        *entry((last < F.col("highest")) & ~goes_on, last, last + 1, n_left=one, left_opening=price),
        *entry((first > F.col("lowest")) & came, first - 1, first, n_joined=one, joined_closing=price),
    ))
    steps = beside.select("neighbourhood_group", F.explode(entries).alias("e")).select("neighbourhood_group", "e.*")
    sums = steps.groupBy("neighbourhood_group", "m").agg(*[F.sum(c).alias(c) for c in measures])
    by_month = Window.partitionBy("neighbourhood_group").orderBy("m")
    states = sums.select("neighbourhood_group", "m", F.lead("m").over(by_month).alias("until"), *[F.sum(c).over(by_month).alias(c) for c in measures])
    lasting = F.filter("months", lambda m: (m >= F.col("m")) & (F.col("until").isNull() | (m < F.col("until"))))
    listed = states.where("n_stayed + n_left + n_joined > 0").withColumn("months", months).withColumn("month", F.explode(lasting))

    def mean(total, n):
        return F.expr(f"({total}) / nullif({n}, 0)")

    return listed.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "neighbourhood_group", "n_stayed", "n_left", "n_joined",
        mean("stayed_opening + left_opening", "n_stayed + n_left").alias("opening_average"),
        mean("stayed_opening", "n_stayed").alias("stayed_opening_average"),
        mean("stayed_closing", "n_stayed").alias("stayed_closing_average"),
        mean("stayed_closing + joined_closing", "n_stayed + n_joined").alias("closing_average"),
    )
