"""Mixing a corpus to target weights, under a budget of tokens.

Weights hold within a tree of domains, languages and sources. Every node shares its
tokens among its children by weight. A child that can't use its share, even if its
texts are read several times, leaves the rest to its siblings; only what all of them
together can't use goes back up. Each source then gives whole epochs and the first
texts of one more, in an order drawn anew for each epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import materialize
from staylens.sources.tables import read_table

LONG = 8000  # characters from which a text counts as long
EPOCHS = 4  # how often a text may be read
SEED = 20
DEPTH = 3  # levels of the tree: domain, language, source

# Weights of nodes that don't count 1. The domain of a text without one is its form: long or short.
WEIGHTS = {("short",): 2.0, ("short", "en"): 3.0, ("long", "en"): 3.0}


def text_form() -> Column:
    return F.when(F.char_length("text") >= LONG, "long").otherwise("short")


def word_count() -> Column:
    """Words stand for tokens: near enough for shares, and counted without a tokenizer."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(epoch: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch, F.col("doc_id"))


def share_out(nodes: DataFrame, level: int) -> DataFrame:
    """Divide ``given`` of each parent among its children at ``level`` by ``weight``, none beyond its ``room``.

    With the children in order of room by weight, the price of a unit of weight is
    highest at the first child that isn't filled.
    """
    siblings = Window.partitionBy(F.slice("path", 1, level - 1))
    before = siblings.orderBy(F.col("room") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
    room_before, weight_before = F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Sums of weights taken away leave rounding errors: no child's price has less than its own weight below it.
    below = F.greatest(F.sum("weight").over(siblings) - weight_before, F.col("weight"))
    priced = nodes.withColumn("price", (F.col("given") - room_before) / below)
    return priced.withColumn("given", F.least("room", F.col("weight") * F.max("price").over(siblings))).drop("price")


def budgets(leaves: DataFrame, weights: dict[tuple[str, ...], float], budget: float | None, epochs: int) -> DataFrame:
    """Add ``given`` to leaves (path, tokens): how many tokens each is to give.

    Leaves of weight 0 or without tokens are left out.
    """
    leaves = leaves.where("tokens > 0").withColumn("room", F.col("tokens") * float(epochs))
    for level in range(1, DEPTH + 1):
        named = F.lit(1.0)
        for node, weight in weights.items():
            if len(node) == level:
                same = [F.get("path", F.lit(i)).eqNullSafe(F.lit(name)) for i, name in enumerate(node)]
                named = F.when(reduce(Column.__and__, same), float(weight)).otherwise(named)
        leaves = leaves.withColumn(f"weight{level}", named)
    leaves = materialize(leaves.where(" and ".join(f"weight{level} > 0" for level in range(1, DEPTH + 1))), "mix-leaves")
    room, tokens = leaves.agg(F.sum("room"), F.sum("tokens").cast("double")).first()
    given = leaves.select(F.slice("path", 1, 0).alias("path"), F.lit(min(room or 0.0, tokens or 0.0 if budget is None else float(budget))).alias("given")).distinct()
    for level in range(1, DEPTH + 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(F.sum("room").alias("room"), F.max(f"weight{level}").alias("weight"))
        above = given.select(F.col("path").alias("parent"), "given")
        given = share_out(nodes.join(above, F.slice("path", 1, level - 1) == F.col("parent")).drop("parent"), level)
    return leaves.select("path", "tokens").join(given.select("path", "given"), "path")


def cuts(texts: DataFrame, given: DataFrame) -> DataFrame:
    """How far each leaf is read: whole epochs ``full``, and where the next one ends.

    Of the next epoch come the texts whose order is below ``edge``, or up to ``last``.
    ``texts`` has path, doc_id and tokens. The end is looked for among 4096 ranges of the
    order first, then in one of them, so no task sees a whole leaf.
    """
    full = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    plan = materialize(given.withColumn("full", full.cast("int")).withColumn("rest", F.col("given") - F.col("full") * F.col("tokens")).drop("tokens"), "mix-plan")
    ordered = texts.join(plan, "path").withColumn("order", _order(F.col("full") + 1)).withColumn("range", F.shiftright("order", 52))
    sums = ordered.groupBy("path", "range", "rest").agg(F.sum("tokens").alias("sum"))
    sums = sums.withColumn("before", F.sum("sum").over(Window.partitionBy("path").orderBy("range")) - F.col("sum"))
    ends = materialize(sums.where("before <= rest and rest < before + sum").select("path", "range", "before"), "mix-ranges")
    running = F.sum("tokens").over(Window.partitionBy("path").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = ordered.join(ends, ["path", "range"]).withColumn("read", F.col("before") + running).where("read <= rest")
    last = within.groupBy("path").agg(F.max("order").alias("last"))
    return plan.select("path", "full").join(ends.select("path", F.shiftleft("range", 52).alias("edge")), "path", "left").join(last, "path", "left")


def mix_to_weights(documents: DataFrame, weights: dict[tuple[str, ...], float] = WEIGHTS, budget: float | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Choose documents so that their tokens follow the target weights; adds ``epoch``, from 1.

    A document appears once for each epoch that reads it, ``epochs`` times at most. The
    tree is ``domain`` (the text's form, where there is no such column), ``lang`` and
    ``source``; null is a node like any other. ``weights`` names nodes by their path, with
    None for null; the rest weigh 1, and 0 leaves a node out. ``budget`` is in words (default: as many as the
    corpus has); no leaf exceeds its share of it. Texts without words are never chosen.
    Rows of equal ids stand or fall together.
    """
    domain = F.col("domain") if "domain" in documents.columns else text_form()
    path = F.array(*[c.cast("string") for c in (domain, F.col("lang"), F.col("source"))])
    texts = materialize(documents.select(path.alias("path"), "doc_id", word_count().alias("tokens")), "mix-texts")
    leaves = materialize(texts.groupBy("path").agg(F.sum("tokens").alias("tokens")), "mix-tokens")
    ends = materialize(cuts(texts, budgets(leaves, weights, budget, epochs)), "mix-cuts")

    whole = F.when(F.col("full") > 0, F.sequence(F.lit(1), F.col("full"))).otherwise(F.array().cast("array<int>"))
    order = _order(F.col("full") + 1)
    in_next = F.coalesce((order < F.col("edge")) | (order <= F.col("last")), order < F.col("edge"), F.lit(False))
    read = F.concat(whole, F.when(in_next, F.array(F.col("full") + 1)).otherwise(F.array().cast("array<int>")))
    # The document travels as one value, so that its columns can't clash with those of the plan.
    held = documents.drop("epoch").select(F.struct("*").alias("document"), path.alias("path"), "doc_id", (word_count() > 0).alias("filled")).where("filled")
    return held.join(ends, "path").select("document", F.explode(read).alias("epoch")).select("document.*", "epoch")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read in which epoch so that forms, languages and sources follow their weights."""
    mixed = mix_to_weights(read_table(spark, data_dir, "documents").withColumn("domain", text_form()).withColumn("n_words", word_count()))
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_words")
