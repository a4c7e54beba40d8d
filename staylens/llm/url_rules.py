"""Allow and block rules for URLs, by host and path prefix.

A rule's canonical key is its host with the labels reversed, then its path. Below
one host, the keys of all URLs that a rule fits form an interval, and intervals
nest or lie apart. So one sweep over rules and URLs in key order always knows the
innermost rule that is open: a rule sets it at its beginning, and the rule around it
takes over at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.settings import small_table
from staylens.session import materialize
from staylens.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GROUP_ROWS = 100_000  # URLs of one host that are swept together

# (verdict, host, path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """From the host's end up to a question mark, hash or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _key(site: Column, path: Column) -> Column:
    """Bytes that sort URLs of one host by path; a question mark is in neither part."""
    return F.encode(F.concat(site, F.lit("?"), path), "utf-8")


def prepared(rules: DataFrame) -> DataFrame:
    """Rules as (site, path, state) with the state that holds again after each, ``around``.

    Of rules with the same host and path a blocking one counts. Rules without a host or
    verdict are left out; a null path is empty.
    """
    rules = rules.where("host <> '' and verdict is not null").select(F.translate("host", CAPITALS, SMALL).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    state = F.struct(F.char_length(F.concat("host", "path")).alias("size"), F.char_length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict")
    rules = rules.select(_reversed(F.split("host", r"\.")).alias("site"), "path", state.alias("state"))
    shorter = rules.where("path <> ''").select("site", "path", F.explode(F.sequence(F.lit(0), F.char_length("path") - 1)).alias("n"))
    outer = rules.select("site", F.col("path").alias("start"), F.col("state").alias("around"))
    around = shorter.withColumn("start", F.expr("left(path, n)")).join(outer, ["site", "start"]).groupBy("site", "path").agg(F.max_by("around", "n").alias("around"))
    return rules.join(around, ["site", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host and path of every page's ``url``, the rule that decides on it and its verdict.

    ``rules`` has verdict (allow or block), host and path. A rule fits its host and all
    hosts below it, if the URL's path starts with the rule's. The longest one decides, of
    equally long ones that with the longer host; where none fits, ``rule`` is null and
    the verdict ``default``. A null URL, or one without ``://``, has an empty host and
    path. Repeated rows each give a row.
    """
    rules = materialize(prepared(rules), "url-rules")
    depth = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 0
    # Stored with the part of the table that each row came in, which tells apart copies of a busy row.
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.spark_partition_id().alias("part"))
    parsed = materialize(parsed, "urls")

    # A URL asks once for each host above it that is not too deep to have a rule.
    labels = F.split("host", r"\.")
    levels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))) if depth else F.array().cast("array<int>")
    asked = parsed.withColumn("level", F.explode(levels)).withColumn("site", F.array_join(F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), F.col("level")), "."))
    sites = rules.select("site").distinct()
    # Busy hosts are swept in several groups, each with all rules of the host.
    groups = asked.groupBy("site").count().join(sites, "site").select("site", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("groups"))
    groups = materialize(groups, "url-groups")

    nobody = F.lit(None).cast(rules.schema["state"].dataType)
    urls = asked.join(groups, "site").select(
        "site", F.pmod(F.xxhash64("page_id", "path"), F.col("groups")).cast("int").alias("group"), _key(F.col("site"), F.col("path")).alias("key"),
        F.lit(False).alias("sets"), nobody.alias("state"), "page_id", "host", "path", "part",
    )
    spread = rules.join(groups, "site").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    begins = spread.select("site", "group", _key(F.col("site"), F.col("path")).alias("key"), F.lit(True).alias("sets"), "state")
    # No text holds the byte FF, so this key comes after all that begin with the rule's.
    ends = spread.select("site", "group", F.concat(_key(F.col("site"), F.col("path")), F.lit(b"\xff")).alias("key"), F.lit(True).alias("sets"), F.col("around").alias("state"))
    events = urls.unionByName(begins.unionByName(ends), allowMissingColumns=True)
    sweep = Window.partitionBy("site", "group").orderBy("key", F.desc("sets")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Wrapped, so that "no rule is open" is a value too and not skipped as null.
    open_rule = F.last(F.when(F.col("sets"), F.struct("state")), ignorenulls=True).over(sweep)
    found = events.withColumn("open", open_rule["state"]).where("not sets and open is not null").select("page_id", "host", "path", "part", "open", F.lit(0).alias("rows"))

    every = parsed.select("*", nobody.alias("open"), F.lit(1).alias("rows")).unionByName(found)
    decided = every.groupBy("page_id", "host", "path", "part").agg(F.max("open").alias("open"), F.sum("rows").cast("int").alias("rows"))
    copies = decided.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return copies.select("page_id", "host", "path", F.col("open.rule").alias("rule"), F.coalesce("open.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page by the standing URL rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), small_table(spark, ["verdict", "host", "path"], RULES))
