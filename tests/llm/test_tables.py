"""URL rules, source mixing, near copies and the whole pipeline against brute force on small rows."""

from __future__ import annotations

import random
from collections import defaultdict
from importlib import import_module

from pyspark.sql import functions as F

from staylens.llm import mixing, similarity_join, url_rules
from staylens.sources.tables import read_table
from tests.llm.rows import no_documents, odd_documents, words


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        at = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:at], rest[at:]
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fitting, default=(0, 0, None, "allow"))[2:])


def test_url_rules_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "GROUP_ROWS", 100)  # so that busy hosts are swept in several groups
    rng = random.Random(2)
    hosts, paths = ["com", "a.com", "b.a.com", "x.org", "org", "é.org"], ["", "/", "/a", "/a/b", "/a/b/", "/ab", "/é"]
    rules = list({(h, p): (v, h, p) for v, h, p in ((rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths)) for _ in range(25))}.values())
    urls = [(i, rng.choice(["http://", "X://", "://", ""]) + rng.choice(["", "w.", "A."]) + rng.choice([*hosts, ""]) + rng.choice(paths) + rng.choice(["", "?x", "#y", "/c"])) for i in range(1500)]
    urls += [(7, None), (7, None), (None, "http://a.com/a")]
    got = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(str((i, *plain_verdict(u, rules))) for i, u in urls)


def test_url_rules_do_not_depend_on_partitions(spark):
    """Shuffled pages with repeated rows, a third of them one page, each get one verdict."""
    hosts, paths = ["net", "example.net", "a.example.com", "w.org", "com"], ["/en/x", "/de/x", "/fr/", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    row = F.when(F.col("id") % 3 == 0, 0).otherwise(F.floor(F.col("id") / 2))
    pages = spark.range(200_000).select(row.alias("page_id")).withColumn("url", F.get(F.array(*[F.lit(u) for u in urls]), (F.col("page_id") % len(urls)).cast("int")))
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    counted = url_rules.judge_urls(pages.repartition("page_id"), rules).groupBy("host", "path", "rule", "verdict").count().collect()
    want = defaultdict(int)
    for r in pages.groupBy("url").count().collect():
        want[plain_verdict(r.url, url_rules.RULES)] += r["count"]
    assert {tuple(r)[:4]: r["count"] for r in counted} == want


def test_url_rules_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.com/b")], "page_id long, url string")
    assert url_rules.judge_urls(pages, rules).collect() == [(1, "a.com", "/b", None, "allow")]
    assert url_rules.judge_urls(pages.where("page_id > 1"), rules).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    text = "one two three four five"
    rows = [(i, text, d, lang, s) for i, (d, lang, s) in enumerate([("x", "en", "small")] * 2 + [("x", "en", "large")] * 100 + [("y", "en", "other")] * 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    mixed = mixing.mix_to_weights(documents, weights={}, budget=400, epochs=2)
    words_of = {r.source: 5 * r["count"] for r in mixed.groupBy("source").count().collect()}
    # Half of 400 for each domain; "small" gives two epochs of 10 words, its sibling the rest of that half.
    assert words_of == {"small": 20, "large": 180, "other": 200}
    assert {(r.doc_id, r.epoch) for r in mixed.where("source = 'small'").collect()} == {(0, 1), (0, 2), (1, 1), (1, 2)}


def plain_shares(given, children):
    """Divide an amount among children (name: (weight, room)); what some can't use, the others share."""
    shares, left = {}, dict(children)
    while left:
        unit = given / sum(w for w, _ in left.values())
        full = {name: room for name, (w, room) in left.items() if room <= w * unit}
        if not full:
            return shares | {name: w * unit for name, (w, _) in left.items()}
        shares |= full
        given -= sum(full.values())
        left = {name: c for name, c in left.items() if name not in full}
    return shares


def plain_mix(rows, order, weights, budget, epochs):
    """(doc_id, epoch) of all documents to read, from (doc_id, words, path)."""
    tokens = defaultdict(int)
    for _, n, path in rows:
        for level in range(4):
            tokens[path[:level]] += n
    given = {(): min(budget, epochs * tokens[()])}
    for level in range(3):
        for node in [n for n in given if len(n) == level]:
            below = [n for n in tokens if len(n) == level + 1 and n[:level] == node]
            given |= plain_shares(given[node], {n: (weights.get(n, 1.0), epochs * tokens[n]) for n in below})
    chosen = set()
    for leaf in [n for n in given if len(n) == 3]:
        full = int(given[leaf] / tokens[leaf] + 1e-9)
        mine = [(doc_id, n) for doc_id, n, path in rows if path == leaf]
        chosen |= {(doc_id, epoch) for doc_id, _ in mine for epoch in range(1, full + 1)}
        read = full * tokens[leaf]
        for doc_id, n in sorted(mine, key=lambda r: order[r[0], full + 1]):
            read += n
            if read > given[leaf]:
                break
            chosen.add((doc_id, full + 1))
    return chosen


def test_mix_equals_plain_shares(spark):
    """Weights stay on their own nodes: names hold slashes, and null lies beside the text null."""
    rng = random.Random(4)
    leaves = [("a", "en", "s"), ("a", "en", "t"), ("a", None, "s"), ("a", "null", "s"), ("a/en", "s", "s"), ("b", "de", None), (None, "de", "u")]
    rows = [(i, rng.randint(1, 30), rng.choice(leaves)) for i in range(400)]
    weights = {("a", "en"): 3.0, ("a", None): 0.5, ("a", "en", "t"): 2.0, ("b",): 0.2, (None,): 4.0}
    documents = spark.createDataFrame([(i, " ".join("w" * n), *path) for i, n, path in rows], "doc_id long, text string, domain string, lang string, source string")
    epochs = documents.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("epoch"))
    order = {(r.doc_id, r.epoch): r.turn for r in epochs.withColumn("turn", F.xxhash64(F.lit(mixing.SEED), "epoch", "doc_id")).collect()}
    for budget in (900, 5000, 50_000):
        got = [(r.doc_id, r.epoch) for r in mixing.mix_to_weights(documents, weights, budget, epochs=4).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_mix(rows, order, weights, budget, 4)


def test_mixing_odd_rows(spark):
    mixed = mixing.mix_to_weights(odd_documents(spark))
    assert mixed.columns == [*odd_documents(spark).columns, "epoch"]
    assert mixed.where("text is null or trim(text) = ''").count() == 0
    assert mixing.mix_to_weights(no_documents(spark)).count() == 0


def plain_classes(rows):
    """Class and links of every document, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = (text or "").split()
        sets[doc_id] = frozenset(tuple(found[k : k + 5]) for k in range(len(found) - 4)) or frozenset([tuple(found)] if found else [])
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a < b and (sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                links[a].add(b)
                links[b].add(a)
    classes = {}
    for start in sorted(sets):
        reached, edge = set(), {start}
        while edge and start not in classes:
            reached |= edge
            edge = {b for a in edge for b in links[a]} - reached
        classes |= dict.fromkeys(reached, start)
    return {(i, classes[i], len(links[i])) for i in sets}


def near_rows() -> list[tuple[int, str | None]]:
    """Texts with copies, chains of near copies, shared passages, short and empty ones."""
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "a b", "a b", "a b c d e", " ".join(words(99, 5000))]
    for k in range(12):
        base = words(k, rng.randint(20, 200))
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
        texts.append(" ".join(words(500, 40) + words(k + 100, 60)))
    return list(enumerate(texts))


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SMALL", 8)  # so that places split and groups are cut into blocks
    table = spark.createDataFrame(near_rows(), "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in similarity_join.near_copies(table).collect()} == plain_classes(near_rows())


def test_near_copies_without_an_id_are_linked(spark):
    first, other = words(1, 100), words(2, 100)
    rows = [(1, first), (None, [*first, "more"]), (None, other), (None, [*other, "more"]), (2, words(3, 100))]
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = sorted(map(tuple, similarity_join.near_copies(table).collect()), key=str)
    assert found == sorted([(1, 1, 1), (None, 1, 1), (None, None, 1), (None, None, 1), (2, 2, 0)], key=str)


def test_classes_without_links_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "LARGE", 8)  # so that places and groups are cut into blocks
    table = spark.createDataFrame(near_rows(), "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in similarity_join.near_copies(table, with_links=False).collect()} == {c[:2] for c in plain_classes(near_rows())}


def test_one_of_each(spark):
    odd = odd_documents(spark)
    kept = similarity_join.one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 7]
    assert similarity_join.one_of_each(no_documents(spark)).count() == 0


def test_pipeline_keeps_columns_that_stages_use_themselves(spark, sf001):
    pipeline = import_module("corpus_pipeline")
    documents = read_table(spark, sf001, "documents").where("doc_id < 300").selectExpr("*", "doc_id AS score", "-doc_id AS predicted", "doc_id + 1 AS epoch", "doc_id + 2 AS secrets")
    odd = odd_documents(spark)
    for left in (documents, odd, no_documents(spark)):
        columns = left.columns
        for _, stage in pipeline.STAGES[:-1]:
            left = pipeline.materialize(stage(spark, left, sf001), "stage")
            assert left.columns == columns
        if "epoch" in columns:
            assert left.count() > 0
            assert left.where("score <> doc_id OR predicted <> -doc_id OR epoch <> doc_id + 1 OR secrets <> doc_id + 2").count() == 0
        pipeline.STAGES[-1][1](spark, left, sf001).count()


def test_pipeline_stages(spark, sf001):
    pipeline = import_module("corpus_pipeline")
    documents = read_table(spark, sf001, "documents")
    left = documents
    for _, stage in pipeline.STAGES[:-1]:
        before, left = left.count(), pipeline.materialize(stage(spark, left, sf001), "stage")
        assert left.columns == documents.columns
        assert 0 < left.count() <= 1.2 * before
    packed = pipeline.STAGES[-1][1](spark, left, sf001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
