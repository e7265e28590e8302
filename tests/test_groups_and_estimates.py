"""Connected restaurant groups, approximate counts, samples and word pairs."""

import itertools
import math
from collections import defaultdict

from pyspark.sql import functions as F

from datadirs import data_dir
from platebook.operators import approx, graph, restaurants, sampling, vocabulary
from platebook.operators.delivery import completed_trips
from platebook.operators.joins import rows_of_latest_exports
from platebook.sources import tables as T
from tables import NAMES_SCHEMA


def union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for node, key in pairs:
        by_key[key].append(node)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_groups_match_union_find(spark):
    # Made-up names: a chain across ids, a bridge id shown under two names,
    # case and spacing variants, an id without a usable name.
    rows = [
        ("a", "Pizza Nord"), ("b", "pizza  nord "), ("c", "Sushi Est"), ("b", "Sushi Est"),
        ("d", "Burger Sud"), ("e", None), ("f", "   "), ("g", "Crème"), ("h", "Crème"),
    ]
    names = spark.createDataFrame([(1, 1, r, n) for r, n in rows], NAMES_SCHEMA)
    got = {r.restaurant_id: (r.group_id, r.group_size) for r in graph.restaurant_entity_groups(names).collect()}
    keyed = restaurants.keyed_name_counts(names, ["restaurant_id"]).collect()
    want = union_find_groups([(r.restaurant_id, r.name_key) for r in keyed], sorted({r for r, _ in rows}))
    assert got == want
    assert got["c"] == ("a", 3) and got["g"] == ("g", 2) and got["e"] == ("e", 1)


def test_entity_groups_on_tables(spark):
    names = T.restaurant_names(spark, data_dir("sf0.01"))
    got = {r.restaurant_id: (r.group_id, r.group_size) for r in graph.restaurant_entity_groups(names).collect()}
    keyed = restaurants.keyed_name_counts(names, ["restaurant_id"]).collect()
    nodes = sorted({r.restaurant_id for r in names.select("restaurant_id").distinct().collect()})
    assert got == union_find_groups([(r.restaurant_id, r.name_key) for r in keyed], nodes)


def test_name_cleanup_laws(spark):
    names = spark.createDataFrame(
        [(1, 1, "r", n) for n in ["Café Nord ", "Café Nord", "  A   B ", "", "   "]], NAMES_SCHEMA
    )
    got = {r.restaurant_name: (r.clean, r.name_key) for r in restaurants.restaurant_name_cleanup(names).collect()}
    assert got["Café Nord "] == got["Café Nord"] == ("Café Nord", "café nord")
    assert got["  A   B "] == ("A B", "a b")
    assert got[""] == (None, None) and got["   "] == (None, None)


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    trips = rows_of_latest_exports(T.trips(spark, folder), T.exports(spark, folder))
    minutes = defaultdict(list)
    for r in completed_trips(trips).select("product_type", "minutes").collect():
        minutes[r.product_type].append(r.minutes)
    for r in approx.approx_delivery_quantiles(trips).collect():
        values = sorted(minutes[r.product_type])
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, m in enumerate(values) if m == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sample_is_exact_in_size_and_reproducible(spark):
    lines = T.order_lines(spark, data_dir("sf0.01"))
    latest = rows_of_latest_exports(lines)
    orders = latest.groupBy("account_id", "export_id").agg(F.count_distinct("order_id").alias("n"))
    a = sampling.sampled_orders_per_account(lines, seed=3)
    b = sampling.sampled_orders_per_account(lines, seed=3)
    assert a.exceptAll(b).count() == 0
    sizes = a.groupBy("account_id", "export_id").agg(F.count("*").alias("k"), F.count_distinct("order_id").alias("d"))
    checked = orders.join(sizes, ["account_id", "export_id"], "left").collect()
    for r in checked:
        assert r.k == r.d == min(10, r.n)
    real = latest.select("account_id", "export_id", "order_id").distinct()
    assert a.join(real, ["account_id", "export_id", "order_id"], "left_anti").count() == 0
    assert sampling.sampled_orders_per_account(lines, seed=4).exceptAll(a).count() > 0


def test_token_pairs_match_brute_force(spark):
    folder = data_dir("sf0.01")
    lines = rows_of_latest_exports(T.order_lines(spark, folder))
    stops = T.stop_words(spark, folder)
    french = {r.word for r in stops.where("lang = 'fr'").collect()}
    import re

    want_lines, want_accounts = defaultdict(int), defaultdict(set)
    for r in lines.select("account_id", "item_name").collect():
        words = {
            t for t in re.findall("[a-z0-9_]+", (r.item_name or "").lower())
            if t not in french and re.match("[a-z]", t) and len(t) > 3
        }
        for a, b in itertools.combinations(sorted(words), 2):
            want_lines[(a, b)] += 1
            want_accounts[(a, b)].add(r.account_id)
    got = {(r.token_a, r.token_b): (r.lines, r.accounts) for r in vocabulary.token_pairs(lines, stops).collect()}
    assert got == {k: (v, len(want_accounts[k])) for k, v in want_lines.items()}


def test_top_tokens_are_exact_counts(spark):
    folder = data_dir("sf0.01")
    lines = rows_of_latest_exports(T.order_lines(spark, folder))
    stops = T.stop_words(spark, folder)
    top = vocabulary.approx_top_tokens(lines, stops).collect()
    exact = vocabulary.kept_token_counts(lines.withColumn("_all", F.lit(0)), stops, ["_all"], cloud_only=True)
    counts = {r.token: r.occurrences for r in exact.collect()}
    assert len(top) == min(100, len(counts))
    assert all(counts[r.token] == r.occurrences_estimate for r in top)
    cutoff = sorted(counts.values(), reverse=True)[len(top) - 1]
    assert all(counts[r.token] >= cutoff for r in top)


def test_running_totals_match_a_brute_force_sum(spark):
    from platebook.operators.ranking import running_totals

    # Skewed weights and tied first keys, broken by the id.
    rows = [(i, i % 7, 1000 if i == 13 else (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, w long").repartition(9)
    got = {
        r.id: r.before
        for r in running_totals(df, [F.col("k"), F.col("id")], "w").collect()
    }
    acc, want = 0, {}
    for i, _, w in sorted(rows, key=lambda r: (r[1], r[0])):
        want[i] = acc
        acc += w
    assert got == want


def test_long_chain_converges_in_few_rounds(spark):
    # Made-up ids linked in one chain: id i and id i + 1 share name key i.
    n = 300
    edges = spark.createDataFrame(
        [(f"r{i:03d}", f"k{i:03d}") for i in range(n - 1)] + [(f"r{i + 1:03d}", f"k{i:03d}") for i in range(n - 1)],
        "node string, key string",
    )
    nodes = spark.createDataFrame([(f"r{i:03d}",) for i in range(n)], "node string")
    labels = graph.connected_labels(edges, nodes)
    assert {r.label for r in labels.collect()} == {"r000"}
    assert labels.count() == n
