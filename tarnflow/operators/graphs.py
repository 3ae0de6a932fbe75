"""Graph algorithms implemented as iterative joins.

Each needs a number of passes that is at most logarithmic in the size of the graph. Every pass is
materialized to shared storage, so losing an executor costs at most one pass, and every join handles
skew from high-degree nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import (
    find_hot_keys,
    join_skewed,
    salted_join,
    with_exists_flag,
)
from tarnflow.operators.sizing import fits_broadcast
from tarnflow.workspace import materialize, materialize_with_metrics

STEPS_PER_PASS = 6


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each distinct ``node`` by following ``parent``.

    A node whose parent is not in ``nodes`` is a root. Both results are null for a node that is in
    a cycle or leads into one. Uses pointer jumping, which doubles the distance covered each pass.
    """
    flagged = with_exists_flag(
        nodes, nodes.select(F.col("node").alias("parent")), "climbing"
    )
    state = flagged.selectExpr(
        "node",
        "IF(climbing, parent, node) AS via",
        "INT(climbing) AS depth",
        "climbing",
    )
    prev_unresolved = None
    while True:
        state, metrics = materialize_with_metrics(
            state, climbing=F.count_if("climbing")
        )
        # Depths are contiguous, so if a pass resolves no nodes, all remaining ones lead to cycles.
        if metrics["climbing"] in (0, prev_unresolved):
            return state.selectExpr(
                "node",
                "IF(climbing, NULL, via) AS root",
                "IF(climbing, NULL, depth) AS depth",
            )
        next_hops = state.toDF("via", "beyond", "further", "still_climbing")
        updated = join_skewed(state.where("climbing"), next_hops, ["via"]).selectExpr(
            "node",
            "beyond AS via",
            "depth + further AS depth",
            "still_climbing AS climbing",
        )
        state = state.where("NOT climbing").unionByName(updated)
        prev_unresolved = metrics["climbing"]


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` edges as distinct ``(node, ancestor)`` pairs.

    Each node is also paired with itself. Multiple parents and cycles are supported. Parents that
    do not appear as a ``node`` are excluded. Each pass doubles the maximum path length covered.
    """
    nodes = edges.select("node").distinct()
    paths = nodes.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    parents = edges.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    new_paths = join_skewed(parents, nodes.toDF("ancestor"), ["ancestor"], "left_semi")
    max_distance = 1
    while True:
        shortest_paths = (
            union_all([paths, new_paths]).groupBy("node", "ancestor").min("distance")
        )
        paths, metrics = materialize_with_metrics(
            shortest_paths.toDF("node", "ancestor", "distance"),
            farthest=F.max("distance"),
        )
        if (metrics["farthest"] or 0) < max_distance:
            return paths.drop("distance")
        frontier = paths.where(F.col("distance") == max_distance).selectExpr(
            "node", "ancestor AS via"
        )
        new_paths = join_skewed(
            frontier, paths.withColumnRenamed("node", "via"), ["via"]
        ).select(
            "node", "ancestor", (F.col("distance") + max_distance).alias("distance")
        )
        max_distance *= 2


def _decompose_into_chains(edges: DataFrame) -> DataFrame:
    """Decompose a hierarchy into paths, assigning each ``node`` a ``chain`` and ``height`` in it.

    A node belongs to the chain of the minimum-hash node in its subtree, itself included. Along any
    upward path, that minimum changes only about log(n) times, regardless of the hierarchy's depth.
    A node with multiple parents ends its chain. Each pass doubles the subtree depth searched.
    """
    sole_parent = F.when(F.min("parent") == F.max("parent"), F.min("parent")).alias(
        "via"
    )
    state = materialize(
        edges.groupBy("node")
        .agg(sole_parent)
        .selectExpr("*", "node chain", "0L height")
    )
    agg_exprs = (
        F.min(F.struct(F.xxhash64("chain"), "chain", "height", "moved")).alias(
            "lowest"
        ),
        F.max("beyond").alias("via"),
        F.bool_or(~F.col("moved")).alias("is_node"),
    )
    stride = 1
    while True:
        active = state.dropna(subset="via")
        messages = active.selectExpr(
            "via node", "chain", f"height + {stride} height", "true moved"
        )
        next_hops = active.selectExpr("node AS via", "via AS beyond")
        current = join_skewed(state, next_hops, ["via"], "left").withColumn(
            "moved", F.lit(False)
        )
        nodes = (
            union_all([current, messages])
            .groupBy("node")
            .agg(*agg_exprs)
            .where("is_node")
        )
        state, metrics = materialize_with_metrics(
            nodes.select(
                "node", "via", "lowest.chain", "lowest.height", "lowest.moved"
            ),
            moved=F.count_if("moved"),
            climbing=F.count("via"),
        )
        if not (metrics["moved"] and metrics["climbing"]):
            return state.select("node", "chain", "height")
        stride *= 2


def _find_ancestor_chains(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each reachable ``upper`` chain and its minimum ``entry`` height, per ``chain``."""
    sources = join_skewed(edges.select("node", "parent"), positions, ["node"])
    chain_edges = join_skewed(
        sources, positions.toDF("parent", "upper", "entry"), ["parent"]
    )
    exit_edges = materialize(chain_edges.where("upper != chain OR entry < height"))
    chain_graph = union_all([exit_edges, positions]).selectExpr(
        "chain AS node", "upper AS parent"
    )
    reachable = join_skewed(
        find_ancestors(chain_graph).toDF("start", "chain"), exit_edges, ["chain"]
    )
    entry_heights = reachable.groupBy("start", "upper").min("entry")
    return materialize(entry_heights.toDF("chain", "upper", "entry"))


def aggregate_subtrees(
    edges: DataFrame, members: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the distinct members of each ``node`` and its descendants.

    ``edges`` is as for :func:`find_ancestors`. ``members`` has one row per ``(member, node)``
    pair, and all rows of a member must have the same ``sum_cols`` values. Members propagate by
    chain rather than by node. Each is counted once per chain, at its minimum height, and a
    cumulative sum rolls it up from there.
    """
    positions = _decompose_into_chains(edges)
    direct = materialize(join_skewed(members, positions, ["node"]))
    with_ancestors = join_skewed(
        direct, _find_ancestor_chains(edges, positions), ["chain"]
    )
    indirect = with_ancestors.selectExpr(
        "member", *sum_cols, "upper AS chain", "entry AS height"
    )
    memberships = union_all([direct, indirect])
    deduped = memberships.groupBy("member", *sum_cols, "chain").agg(
        F.min("height").alias("height")
    )
    agg_exprs = F.max("node").alias("node"), *(
        F.sum(name).alias(name) for name in sum_cols
    )
    totals = union_all([deduped, positions]).groupBy("chain", "height").agg(*agg_exprs)
    window = Window.partitionBy("chain").orderBy("height")
    return totals.select(
        "node", *(F.zeroifnull(F.sum(c).over(window)).alias(c) for c in sum_cols)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    The minimum node itself is omitted. ``edges`` has two columns of node ids. Edges are rewired by
    alternating large-star and small-star steps until each component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of edges never grows.
    """
    endpoints = edges.columns
    pairs = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    current = materialize(pairs.where("high != low").distinct())
    steps_without_change, use_large_star = 0, True
    while steps_without_change < 2:
        rewired = _large_star(current) if use_large_star else _small_star(current)
        deduped = rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        materialized, metrics = materialize_with_metrics(
            deduped, moved=F.count_if("moved")
        )
        steps_without_change = 0 if metrics["moved"] else steps_without_change + 1
        current = materialized.drop("moved")
        use_large_star = not use_large_star
    return current.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).toDF("low", "lowest")
    return join_skewed(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return join_skewed(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def propagate_scores(
    edges: DataFrame, tolerance: float, max_passes: int = 200
) -> DataFrame:
    """Solve ``value(target) = 1 + sum(weight * value(source))`` for every ``target`` of an edge.

    Weights must be non-negative and must damp every cycle. Nodes without incoming edges have the
    value 1 and are not returned. Iteration stops when no residual exceeds ``tolerance``, which
    also bounds the relative error of each value.
    """
    edges = materialize(edges)
    state = edges.groupBy("target").agg(
        F.lit(1.0).alias("value"), F.sum("weight").alias("miss")
    )
    # Represent each equation's constant term as an edge with a null source.
    terms = materialize(
        union_all([edges, state.selectExpr("target", "value AS weight")])
    )
    hot_sources = {} if fits_broadcast(terms) else find_hot_keys(terms, ["source"])
    for _ in range(max_passes):
        for _ in range(STEPS_PER_PASS):
            sources = state.withColumnRenamed("target", "source").hint("merge")
            contributions = salted_join(
                terms, sources, ["source"], hot_sources, "left", "target"
            )
            state = contributions.groupBy("target").agg(
                F.expr("sum(weight * coalesce(value, 1)) AS value"),
                F.expr("sum(weight * coalesce(miss, 0)) AS miss"),
            )
        state, metrics = materialize_with_metrics(state, worst=F.max("miss"))
        if (metrics["worst"] or 0) <= tolerance:
            return state.selectExpr("target AS node", "value + miss AS value")
    raise ArithmeticError(f"The values did not settle in {max_passes} passes")
