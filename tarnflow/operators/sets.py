"""Exact co-occurrence and similarity for sets stored as distinct (``owner``, ``item``) rows.

A naive self-join is quadratic when an item has many owners or an owner has many items. These
operators return the same results without generating all of those pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.joins import join_skewed, with_exists_flag
from tarnflow.operators.keyed import get_top_n_per_key
from tarnflow.operators.sizing import repartition_if_small
from tarnflow.workspace import materialize, materialize_with_metrics

ITEMS_PER_TASK = 256
MAX_ARRAY_ITEMS = 32
ITEMS_PER_STEP = 11
TRIAL_ITEMS = 2


def find_frequent_pairs(owner_items: DataFrame) -> DataFrame:
    """Return the item pairs (``item_a < item_b``) shared by at least two owners.

    ``owners_both`` counts the owners of the pair; ``owners_a`` and ``owners_b`` those of each item.

    Every such pair has an owner other than its largest, so each item's largest owner is excluded
    from pair counting and added back with a lookup. An owner with many items therefore only pairs
    the items it shares with an even larger owner, and that work is salted across several tasks.
    """
    set_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("size"))
    with_sizes = materialize(join_skewed(owner_items, set_sizes, ["owner"]))
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("owners"),
        F.max_by("owner", F.struct("size", "owner")).alias("largest"),
    )
    without_largest = materialize(
        join_skewed(with_sizes, item_stats, ["item"])
        .where("owner != largest")
        .select(
            "owner",
            F.struct("item", "owners", "largest").alias("entry"),
            F.ceil(F.col("size") / ITEMS_PER_TASK).alias("parts"),
        )
    )
    salted = without_largest.selectExpr(
        "owner", "pmod(hash(entry.item), parts) AS part", "entry AS a"
    )
    replicated = without_largest.selectExpr(
        "owner", "explode(sequence(0, parts - 1)) AS part", "entry AS b"
    )
    pair_counts = materialize(
        salted.join(replicated, ["owner", "part"])
        .where("a.item < b.item")
        .selectExpr(
            *(
                f"{side}.{name} AS {name}_{side}"
                for side in "ab"
                for name in item_stats.columns
            )
        )
        .groupBy(*(f"{name}_{side}" for side in "ab" for name in item_stats.columns))
        .count()
    )
    # If both largest owners have the pair, they are the same owner, so the count is at most 1 low.
    flagged = with_exists_flag(
        pair_counts, owner_items.toDF("largest_a", "item_b"), "missed_a"
    )
    flagged = with_exists_flag(
        flagged, owner_items.toDF("largest_b", "item_a"), "missed_b"
    )
    support = F.expr("count + INT(missed_a OR missed_b)").alias("owners_both")
    pairs = flagged.select("item_a", "item_b", support, "owners_a", "owners_b")
    return pairs.where("owners_both >= 2")


def find_top_k_similar(owner_items: DataFrame, k: int) -> DataFrame:
    """Return each owner's exact top ``k`` neighbors by Jaccard similarity.

    The columns are ``owner``, ``rank``, ``other``, ``shared`` and ``similarity``. Ties are broken
    by ascending ``other``, and pairs with no shared items are excluded.

    For a given intersection, the smallest sets are the most similar. Each item combination
    therefore contributes only its few smallest owners as candidates, however many owners it has.
    A candidate may appear with both partial and exact ``shared`` counts, so deduplication keeps
    the maximum.
    """
    set_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("size"))
    item_counts = owner_items.groupBy("item").agg(F.count("*").alias("owners"))
    shared_items, metrics = materialize_with_metrics(
        join_skewed(
            join_skewed(owner_items, set_sizes, ["owner"]),
            item_counts.where("owners > 1"),
            ["item"],
        ),
        oversized=F.count_if(F.col("size") > MAX_ARRAY_ITEMS),
    )

    # Collect each owner's most frequent items into an array. Overflow items are counted row by row.
    top_items = get_top_n_per_key(
        shared_items, ["owner"], [F.desc("owners"), F.desc("item")], MAX_ARRAY_ITEMS
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("owners", "item")))
    item_sets = materialize(
        top_items.groupBy("owner", "size").agg(rarest_first.alias("items"))
    )

    # Equal sets form an equivalence class and share candidates. Only k + 1 members can be results.
    candidate_limit = k + 1
    class_members = get_top_n_per_key(
        item_sets, ["items", "size"], ["owner"], candidate_limit
    )
    classes = materialize(
        class_members.groupBy("items", "size").agg(
            F.min("owner").alias("owner"), F.collect_list("owner").alias("members")
        )
    )
    top_per_class = materialize(
        _select_top_candidates(
            _class_candidates(classes, candidate_limit), candidate_limit
        )
    )
    class_ids = classes.select("items", "size", F.col("owner").alias("class"))
    owner_candidates = join_skewed(
        join_skewed(item_sets, class_ids, ["items", "size"]).drop("items"),
        top_per_class.selectExpr("owner AS class", "other", "other_size", "shared"),
        ["class"],
    )
    candidates = owner_candidates.drop("class")
    if metrics["oversized"]:
        candidates = candidates.unionByName(
            _overflow_candidates(shared_items, item_sets)
        )
    top_k = _select_top_candidates(candidates.where("owner != other"), k)
    return top_k.select("owner", "rank", "other", "shared", "similarity")


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    pairs = candidates.groupBy("owner", "size", "other", "other_size").agg(
        F.max("shared").cast("bigint").alias("shared")
    )
    return _rank_by_similarity(pairs, ["owner"], limit)


def _rank_by_similarity(pairs: DataFrame, keys: list[str], limit: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", F.expr("shared / (size + other_size - shared)")
    )
    return get_top_n_per_key(scored, keys, [F.desc("similarity"), "other"], limit)


def _with_similarity_lower_bound(classes: DataFrame, limit: int) -> DataFrame:
    """Add ``floor``, a similarity lower bound met by at least ``limit`` owners, or 0 if unknown.

    The bound comes from a cheap probe against the smallest owners of each class's rarest items.
    """
    probe_item = F.explode(F.slice("items.item", 1, TRIAL_ITEMS)).alias("item")
    probes = classes.select(
        "owner", "size", F.col("items.item").alias("own"), probe_item
    )
    smallest_sets = get_top_n_per_key(probes, ["item"], ["size", "owner"], limit).drop(
        "rank"
    )
    candidates = materialize(
        smallest_sets.toDF("other", "other_size", "theirs", "item")
    )
    pairs = join_skewed(probes, candidates, ["item"])
    ranked = _select_top_candidates(
        pairs.withColumn("shared", F.size(F.array_intersect("own", "theirs"))), limit
    )
    lower_bounds = ranked.where(F.col("rank") == limit).selectExpr(
        "owner", "similarity AS floor"
    )
    return materialize(classes.join(lower_bounds, "owner", "left").fillna(0.0, "floor"))


def _class_candidates(classes: DataFrame, limit: int) -> DataFrame:
    """Generate candidates for each equivalence class of sets, including its own members.

    Two sets are joined on their rarest shared item, so only their more frequent (``later``) items
    matter. A set probes an item (``asks``) only if matching all of those would reach its lower
    bound. It then uses the cheaper strategy: enumerate combinations of its later items, or compare
    pairwise with the item's other owners. Frequent items have few later items, and rare items have
    few owners.
    """
    with_bounds = repartition_if_small(_with_similarity_lower_bound(classes, limit))
    entries = with_bounds.selectExpr(
        "*", "posexplode(items) AS (index, entry)"
    ).selectExpr(
        "owner",
        "size",
        "members",
        "floor",
        "entry.item",
        "slice(items.item, 1, index) AS earlier",
        "slice(items.item, index + 2, size(items)) AS later",
        "(size(items) - index) / size >= floor AS asks",
        f"entry.owners <= {limit} * pow(2, size(items) - index - 1) AS compares",
    )

    combinations = materialize(_explode_combinations(entries.where("NOT compares")))
    smallest_sets = get_top_n_per_key(
        combinations.selectExpr(
            "combination", "explode(members) AS other", "size AS other_size"
        ),
        ["combination"],
        ["other_size", "other"],
        limit,
    )
    probes = combinations.where("asks").drop("members")
    combination_matches = join_skewed(
        probes, smallest_sets, ["combination"]
    ).selectExpr("owner", "size", "other", "other_size", "size(combination) AS shared")
    pairwise_matches = _rank_by_similarity(_compare_once(entries), ["owner"], limit)
    return combination_matches.unionByName(
        pairwise_matches.select(*combination_matches.columns)
    )


def _compare_once(entries: DataFrame) -> DataFrame:
    """Score each pair where either entry has ``compares`` set, only on its rarest shared item.

    Pairs whose set sizes and item positions cannot reach either lower bound are pruned before
    scoring. Each item's ``compares`` entries are salted to limit how many one task handles.
    """
    join_keys = ["item", "lane"]
    left = entries.where("compares").selectExpr(
        "item", "asks AS lane", "struct(*) AS a"
    )
    # A left entry without `asks` only needs to join entries that have `asks` but not `compares`.
    lane_expr = (
        "explode(IF(asks AND NOT compares, array(true, false), array(true))) AS lane"
    )
    num_salts = F.ceil(F.count("*") / ITEMS_PER_TASK).alias("parts")
    salt_counts = materialize(left.groupBy(*join_keys).agg(num_salts))
    salt_expr = "pmod(hash(a.owner), parts) AS part"
    salted = join_skewed(left, salt_counts, join_keys).selectExpr(
        *join_keys, salt_expr, "a"
    )
    right = entries.selectExpr("item", lane_expr, "struct(*) AS b")
    replicated = join_skewed(right, salt_counts, join_keys).selectExpr(
        *join_keys, "explode(sequence(0, parts - 1)) AS part", "b"
    )
    max_overlap = "(1 + least(size(a.later), size(b.later)))"
    pairs = join_skewed(replicated, salted, [*join_keys, "part"]).where(
        f"""(a.owner <= b.owner OR NOT (b.compares AND b.asks))
            AND {max_overlap} / (a.size + b.size - {max_overlap}) >= least(a.floor, b.floor)
            AND NOT arrays_overlap(a.earlier, b.earlier)"""
    )
    scored = pairs.withColumn(
        "shared", F.expr("1 + size(array_intersect(a.later, b.later))")
    )
    symmetric_pairs = scored.selectExpr(
        "shared",
        """stack(2, a.owner, a.size, a.floor, b.members, b.size,
                    b.owner, b.size, b.floor, IF(a.owner = b.owner, NULL, a.members), a.size)
           AS (owner, size, floor, others, other_size)""",
    )
    candidates = symmetric_pairs.where("shared / (size + other_size - shared) >= floor")
    return candidates.withColumn("other", F.explode("others"))


def _explode_combinations(entries: DataFrame) -> DataFrame:
    """Return one row per ``combination`` of an entry's item with a subset of its ``later`` items.

    Items are added in small batches to bound the array size in any one row.
    """

    def extend_subsets(subsets: Column, item: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda subset: F.array_append(subset, item))
        )

    df = entries.withColumn("combination", F.array("item"))
    for start in range(1, MAX_ARRAY_ITEMS, ITEMS_PER_STEP):
        item_batch = F.slice("later", start, ITEMS_PER_STEP)
        combinations = F.aggregate(item_batch, F.array("combination"), extend_subsets)
        df = df.withColumn("combination", F.explode(combinations))
    return df.select("owner", "size", "members", "asks", "combination")


def _overflow_candidates(shared_items: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Compute exact overlaps for owners sharing an item that overflowed either owner's array.

    Overflow items are the rarer items of large sets, which avoids joining a large set to every
    owner of a very frequent item.
    """
    item_arrays = item_sets.selectExpr("owner", "size", "items.item AS kept")
    oversized = shared_items.where(F.col("size") > MAX_ARRAY_ITEMS).select(
        "owner", "item"
    )
    overflow_items = materialize(
        join_skewed(oversized, item_arrays, ["owner"])
        .where("NOT array_contains(kept, item)")
        .selectExpr("item", "owner AS other")
    )
    overflow_counts = materialize(
        join_skewed(shared_items.select("owner", "item"), overflow_items, ["item"])
        .selectExpr("item", "stack(2, owner, other, other, owner) AS (owner, other)")
        .groupBy("owner", "other")
        .agg(F.count_distinct("item").alias("beyond"))
    )
    other_arrays = item_arrays.toDF("other", "other_size", "other_kept")
    shared_count = F.expr("beyond + size(array_intersect(kept, other_kept)) AS shared")
    pairs = join_skewed(
        join_skewed(overflow_counts, item_arrays, ["owner"]), other_arrays, ["other"]
    )
    return pairs.select("owner", "size", "other", "other_size", shared_count)
