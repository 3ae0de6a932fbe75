"""Tests for generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarnflow.operators import columns, graphs, joins, keyed, sequences, sets, sizing
from tarnflow.operators.percentiles import exact_percentiles
from tarnflow.operators.sessions import merge_sessions
from tarnflow.session import create_local_dataframe, scoped_settings
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import assert_same_rows, rows


def timestamp_at_minute(minute):
    return DST_GAP_TIMESTAMP + timedelta(minutes=minute)


def test_dropping_a_missing_column_fails(spark):
    df = create_local_dataframe(spark, [], "a int, b int")
    assert columns.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(columns.MissingColumnsError, match="B, c"):
        columns.drop_columns(df, ["c", "B"])


def test_mapping_selects_renames_and_casts(spark):
    df = create_local_dataframe(spark, [("1", 2)], "`a.b` string, c int")
    mapped = columns.apply_mapping(df, [("a.b", "n", "bigint")])
    assert (mapped.dtypes, rows(mapped)) == ([("n", "bigint")], [(1,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = [1] * 60 + [9] * 30 + [None] * 30 + [2, 3, 4]
    facts = create_local_dataframe(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key int, n bigint"
    )
    lookup = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, v string"
    )
    salted = joins.join_skewed(facts, lookup, ["key"], how)
    assert rows(salted) == rows(facts.join(lookup, "key", how))


@pytest.mark.parametrize(
    "row_id", ["id", "IF(id % 3 = 0, 0, id)"], ids=["distinct", "copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcast, row_id):
    facts = spark.range(0, 30_000, 1, 64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{row_id} AS n"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_skewed(facts, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 0.2 * 30_000


def test_hot_keys_are_detected_across_merged_sketches(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_SKETCHES_PER_MERGE", 2)
    keys = spark.range(0, 90_000, 1, 9).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    total, (most_common, *_) = joins.find_frequent_values(keys, "key", 10, 1000).first()
    assert (total, most_common.item) == (90_000, -1)
    assert most_common["count"] == pytest.approx(30_000, rel=0.02)
    assert not joins.find_hot_keys(keys.limit(0), ["key"])


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, no_broadcast):
    filtered = joins.apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert filtered.where("id % 10 = 0").count() == 20_000 and filtered.count() < 20_050


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark):
    schema = "key string, version int, value string"
    current = create_local_dataframe(
        spark, [("a", None, "x"), ("b", 5, "y"), (None, 1, "z"), ("c", 1, "")], schema
    )
    changes = create_local_dataframe(
        spark, [("a", 1, None), ("b", 4, "n"), *[(None, 2, "w")] * 2], schema
    )
    expected = [("a", 1, None), ("b", 5, "y"), (None, 2, "w"), ("c", 1, "")]
    assert_same_rows(
        keyed.upsert(current, changes, ["key"], ["version"]).collect(), expected
    )


@pytest.fixture
def events(spark):
    rng = Random(1)
    records = [
        (
            rng.choice(["hot", "hot", "a", None]),
            timestamp_at_minute(rng.randrange(90)),
            n,
        )
        for n in range(200)
    ]
    return create_local_dataframe(
        spark, records, "key string, time timestamp_ntz, id int"
    )


def test_blockwise_lag_lead_and_row_number_match_window_functions(events):
    order_by = ["time", "id"]
    window = Window.partitionBy("key").orderBy("time", "id")
    lag_lead_df = sequences.with_lag_and_lead(events, ["key"], order_by, ["id"])
    actual = sequences.with_row_number(lag_lead_df, ["key"], order_by, "n")
    window_cols = (
        function.over(window)
        for function in (F.lag("id"), F.lead("id"), F.row_number())
    )
    expected = rows(events.select("id", *window_cols))
    assert rows(actual.select("id", "previous.id", "next.id", "n")) == expected


def test_hot_key_with_identical_timestamps_is_distributed_across_partitions(spark):
    skewed_exprs = (
        "IF(id % 3 = 0, NULL, id) AS key",
        "TIMESTAMP_NTZ'2025-01-01' AS time",
        "id",
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with scoped_settings(spark, settings):
        events = spark.range(60_000).selectExpr(*skewed_exprs)
        lag_lead_df = sequences.with_lag_and_lead(
            events, ["key"], ["time", "id"], ["id"]
        )
        asof_df = sequences.asof_join(events, events.where("id < 99"), ["key"], "time")
        for result in (lag_lead_df, asof_df):
            partition_sizes = result.groupBy(F.spark_partition_id()).agg(
                F.count(F.hash(*result.columns))
            )
            assert max(size for _, size in partition_sizes.collect()) < 0.15 * 60_000


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("allow_equal", [False, True])
def test_asof_join_matches_brute_force(events, forward, allow_equal):
    left = events.where("id >= 25")
    right = events.where("id < 25")
    right_rows = right.collect()

    def find_nearest_id(row):
        candidates = [
            (right_row.time, right_row.id)
            for right_row in right_rows
            if row.key is not None and right_row.key == row.key
            if (
                allow_equal
                if right_row.time == row.time
                else (right_row.time > row.time) == forward
            )
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined = sequences.asof_join(left, right, ["key"], "time", forward, allow_equal)
    expected = [(row.id, find_nearest_id(row)) for row in left.collect()]
    assert_same_rows(joined.select("id", "match.id").collect(), expected)


def test_sessions_merge_at_exact_gap_threshold_and_when_nested(spark):
    intervals = [(0, 0), (30, 30), (61, 200), (100, 100), (230, 230), (261, 261)]
    schema = "key int, session_start timestamp_ntz, session_end timestamp_ntz, n bigint"
    df = create_local_dataframe(
        spark,
        [(1, timestamp_at_minute(a), timestamp_at_minute(b), 1) for a, b in intervals],
        schema,
    )
    expected = [
        (1, timestamp_at_minute(a), timestamp_at_minute(b), n)
        for a, b, n in [(0, 30, 2), (61, 230, 3), (261, 261, 1)]
    ]
    assert_same_rows(merge_sessions(df, ["key"], 1800, ["n"]).collect(), expected)


def test_percentile_ranks_round_up(spark):
    values = [(size, value) for size in (1, 20, 21) for value in range(1, size + 1)]
    df = create_local_dataframe(spark, values, "size int, value int")
    result = exact_percentiles(df, ["size"], "value", {"median": 50, "p95": 95})
    assert rows(result) == [(1, 1, 1, 1), (20, 20, 10, 19), (21, 21, 11, 20)]


def test_resolve_roots_handles_deep_chains_and_cycles(spark):
    chain = {n: n - 1 for n in range(1, 301)}
    cycles = {
        500: 500,
        501: 502,
        502: 501,
        503: 502,
        **{n: 600 + (n + 1) % 8 for n in range(600, 608)},
    }
    nodes = create_local_dataframe(
        spark, [*(chain | cycles).items(), (700, None)], "node bigint, parent bigint"
    )
    expected = (
        [(n, 1, n - 1) for n in chain]
        + [(n, None, None) for n in cycles]
        + [(700, 700, 0)]
    )
    assert_same_rows(graphs.resolve_roots(nodes).collect(), expected)


def find_reachable_nodes(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def test_find_ancestors_handles_multiple_parents_cycles_and_missing_parents(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [
        (10, 14),
        (50, 50),
        (51, 20),
        (51, 50),
        (52, None),
    ]
    parents = {node: set() for node, _ in edges}
    for node, parent in edges:
        parents[node] |= {parent} & parents.keys()
    expected = [
        (node, ancestor)
        for node in parents
        for ancestor in find_reachable_nodes(node, parents)
    ]
    actual = graphs.find_ancestors(
        create_local_dataframe(spark, edges, "node bigint, parent bigint")
    )
    assert_same_rows(actual.collect(), expected)


def test_aggregate_subtrees_counts_members_once_with_cycles_and_multiple_parents(spark):
    rng = Random(6)
    edges = [
        (n, rng.choice([n - 1, n - 1, rng.randrange(-9, 200)])) for n in range(200)
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(12)]
    edges += [
        (300, 300),
        (301, None),
        *((400 + n, 400 + (n + 1) % 9) for n in range(12)),
    ]
    parents = {node: set() for node, _ in edges}
    for node, parent in edges:
        parents[node] |= {parent} & parents.keys()
    memberships = [
        (member, node)
        for member in range(90)
        for node in rng.sample(sorted(parents), 3)
    ]
    subtree_members = {
        (ancestor, member)
        for member, node in memberships
        for ancestor in find_reachable_nodes(node, parents)
    }
    expected = [
        (node, sum(m for ancestor, m in subtree_members if ancestor == node))
        for node in parents
    ]

    members_df = create_local_dataframe(
        spark, memberships, "member bigint, node bigint"
    ).selectExpr("*", "member n")
    edges_df = create_local_dataframe(spark, edges, "node bigint, parent bigint")
    assert_same_rows(
        graphs.aggregate_subtrees(edges_df, members_df, ["n"]).collect(), expected
    )


def test_aggregate_subtrees_scales_to_chain_with_five_billion_row_transitive_closure(
    spark,
):
    chain = spark.range(100_000).selectExpr(
        "id AS node", "id + 1 AS parent", "id member", "1 n"
    )
    totals = graphs.aggregate_subtrees(chain, chain.drop("parent"), ["n"])
    assert totals.where("n = node + 1").count() == 100_000


def test_connected_components_handles_shuffled_chain_hub_and_random_edges(spark):
    rng = Random(2)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (250, n) for n in range(200, 300)
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {
        node: min(find_reachable_nodes(node, neighbours)) for node in neighbours
    }
    actual = graphs.connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        actual.collect(), [item for item in component_ids.items() if item[0] != item[1]]
    )


def generate_skewed_sets(seed):
    """Generate sets with skewed item frequencies, including duplicate, dense and large sets."""
    rng = Random(seed)
    weights = [1 / rank for rank in range(1, 301)]
    item_sets = [
        set(rng.choices(range(300), weights, k=rng.randrange(1, 8))) for _ in range(400)
    ]
    item_sets += [{0, 1, 2}] * 30 + [{0, 1, 1000 + n} for n in range(20)]
    item_sets += [set(rng.sample(range(16), 12)) for _ in range(20)]
    item_sets += [set(range(290)), set(range(10, 300)), set(range(40)), {5000}]
    item_sets += [
        set(range(35)) | set(rng.sample(range(200, 212), 4)) for _ in range(12)
    ]
    rng.shuffle(item_sets)
    return dict(enumerate(item_sets))


def make_links_df(spark, items_by_owner):
    links = [(owner, item) for owner, items in items_by_owner.items() for item in items]
    return create_local_dataframe(spark, links, "owner bigint, item bigint")


def test_find_frequent_pairs_matches_brute_force(spark):
    items_by_owner = generate_skewed_sets(3)
    item_counts = Counter(item for items in items_by_owner.values() for item in items)
    pair_counts = Counter(
        pair
        for items in items_by_owner.values()
        for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        sets.find_frequent_pairs(make_links_df(spark, items_by_owner)).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("seed", "limit", "step"), [(4, 5, sets.ITEMS_PER_STEP), (5, 1, 3)]
)
def test_find_top_k_similar_matches_brute_force(spark, monkeypatch, seed, limit, step):
    monkeypatch.setattr(sets, "ITEMS_PER_STEP", step)
    items_by_owner = generate_skewed_sets(seed)
    expected = []
    for owner, items in items_by_owner.items():
        scored = sorted(
            (
                -len(items & other_items) / len(items | other_items),
                other,
                len(items & other_items),
            )
            for other, other_items in items_by_owner.items()
            if other != owner and items & other_items
        )
        for rank, (neg_jaccard, other, shared_count) in enumerate(
            scored[:limit], start=1
        ):
            expected.append((owner, rank, other, shared_count, -neg_jaccard))
    assert_same_rows(
        sets.find_top_k_similar(make_links_df(spark, items_by_owner), limit).collect(),
        expected,
    )


def test_find_top_k_similar_avoids_pair_explosion_on_common_item(spark):
    """All 40,000 sets are distinct and share an item, so a self-join would yield 1.6B pairs."""
    items_expr = "explode(array(-1, id % 200, 1000 + id div 200)) AS item"
    top_matches = sets.find_top_k_similar(
        spark.range(40_000).selectExpr("id AS owner", items_expr), 2
    )
    assert rows(top_matches.groupBy("shared", "similarity").count()) == [
        (2, 0.5, 80_000)
    ]


def test_find_top_k_similar_scores_each_pair_at_most_once_for_dense_sets(
    spark, monkeypatch
):
    rng = Random(7)
    scored = []
    compare = sets._compare_once
    monkeypatch.setattr(sets, "ITEMS_PER_TASK", 16)
    monkeypatch.setattr(
        sets, "_compare_once", lambda df: scored.append(compare(df)) or scored[0]
    )
    sets.find_top_k_similar(
        make_links_df(spark, {n: set(rng.sample(range(60), 20)) for n in range(150)}), 5
    )
    pairs = rows(scored[0].select("owner", "other"))
    assert len(pairs) == len(set(pairs)) < 150 * 150 / 2
