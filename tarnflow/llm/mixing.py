"""Weighted source mixing with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a hierarchy, such as domain, language and source. The budget is allocated
top-down in proportion to the weights. Budget exceeding a node's capacity is redistributed to its
siblings first, and to an ancestor's siblings only once those are exhausted. Each leaf then samples
its documents epoch by epoch, with a different seeded order per epoch, until its budget is reached.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import columns_except
from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import join_skewed
from tarnflow.schemas import quoted
from tarnflow.workspace import materialize

# Approximate documents per hash-range bucket (the ``stretch`` column). Tokens are summed per
# bucket, so only one bucket per leaf has to be sorted.
DOCS_PER_STRETCH = 256


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to siblings.

    Unlisted values and nulls get the ``default`` weight. A weight of 0 excludes the value.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, value: Column) -> Column:
        """Return an expression that maps ``value`` to its weight."""
        cases = (
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy levels (root first), token budget and maximum number of epochs per document.

    The budget is ``total_tokens`` if set, otherwise the fraction ``share`` of the corpus's tokens.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    # Replace each word with one byte to avoid building an array. A sentinel word absorbs leading
    # whitespace.
    markers = F.regexp_replace(F.concat(F.lit("x "), text), r"\S++\s*+", "x")
    return F.zeroifnull(F.octet_length(markers) - 1).cast("long")


def _leaf_path(config: MixtureConfig) -> Column:
    """Return a document's path from the root. Array equality is null-safe, so null levels match."""
    values = (F.col(quoted(level.column)).cast("string") for level in config.levels)
    return F.array(*values).alias("leaf")


def _allocate_sibling_budgets(nodes_df: DataFrame, parents: DataFrame) -> DataFrame:
    """Allocate each node an integer ``budget`` from its parent's ``available`` tokens.

    Uses water-filling, with siblings ordered by capacity-to-weight ratio. A node is ``full`` if its
    share of the remaining budget covers its capacity. The others split the remainder by weight.
    """
    sibling_window = Window.partitionBy("parent")
    # Union parents with their children so they share one shuffle; a join would add two more.
    combined_df = union_all([nodes_df, parents.toDF("parent", "available")])
    available_df = combined_df.withColumn(
        "available", F.max("available").over(sibling_window)
    )
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "node")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("node")
    )
    remaining = (
        F.col("available") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    fair_share = remaining * (F.col("weight") / F.sum("weight").over(reverse_window))
    flagged_df = available_df.where("node IS NOT NULL").withColumn(
        "full", F.col("capacity") <= fair_share
    )
    cumulative_df = flagged_df.withColumns(
        {
            "rest": F.col("available")
            - F.sum(F.expr("IF(full, capacity, 0)")).over(sibling_window),
            "claim": F.sum(F.expr("IF(full, 0, weight)")).over(running_window),
        }
    )
    # Round the running total rather than each share, so no tokens are lost to rounding.
    cumulative_fraction = F.zeroifnull(
        F.try_divide("claim", F.max("claim").over(sibling_window))
    )
    rounded_df = cumulative_df.withColumn(
        "upto", F.round(F.col("rest") * cumulative_fraction).cast("long")
    )
    allocation = F.col("upto") - F.lag("upto", 1, 0).over(ordered_window)
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(
        F.least(allocation, "capacity")
    )
    return rounded_df.select("node", budget.alias("budget"))


def _compute_leaf_budgets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    aggregations = F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
    leaves_df = materialize(sizes_df.groupBy("leaf").agg(*aggregations))
    weights = [level.weight(F.col("leaf")[i]) for i, level in enumerate(config.levels)]
    eligible_df = leaves_df.where(F.array_min(F.array(*weights)) > 0)
    total_budget = F.coalesce(
        F.lit(config.total_tokens), F.floor(F.sum("tokens") * config.share)
    )
    budgets_df = leaves_df.groupBy(F.slice("leaf", 1, 0)).agg(total_budget)
    for depth, weight in enumerate(weights):
        nodes_df = eligible_df.groupBy(
            F.slice("leaf", 1, depth).alias("parent"),
            F.slice("leaf", 1, depth + 1).alias("node"),
            weight.alias("weight"),
        ).agg((F.sum("tokens") * config.max_epochs).alias("capacity"))
        budgets_df = _allocate_sibling_budgets(nodes_df, budgets_df)
    return materialize(
        leaves_df.join(budgets_df.toDF("leaf", "budget"), "leaf", "left").fillna(0)
    )


def _get_document_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: Column, doc_id: str
) -> DataFrame:
    token_count = F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens")
    return docs.select(
        _leaf_path(config), F.col(quoted(doc_id)).alias("id"), token_count
    )


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column, doc_id: str = "doc_id"
) -> DataFrame:
    """Return each ``leaf`` path with its ``documents`` and ``tokens`` counts and its ``budget``.

    The budgets sum to the configured total, capped at the tokens available over ``max_epochs``.
    """
    return _compute_leaf_budgets(
        _get_document_sizes(docs, config, tokens, doc_id), config
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's seeded sort key for the final, partial epoch of its leaf."""
    return F.struct(F.xxhash64(F.lit(seed), "epochs", "id").alias("draw"), "id")


def _find_sampling_cutoffs(
    sizes_df: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling key at which each leaf's partial epoch reaches its remaining budget.

    Keys are uniformly distributed, so equal hash ranges form similarly sized buckets. Running
    totals over the buckets locate the one containing the cutoff. Per leaf, a task handles at most
    one bucket and the list of buckets, both O(sqrt(n)) for a large leaf of n documents.
    """
    partial_epochs_df = materialize(plan_df.where("rest > 0"))
    keyed_df = join_skewed(sizes_df, partial_epochs_df, ["leaf"]).withColumn(
        "turn", _sampling_key(seed)
    )
    n_buckets = F.ceil(
        F.least(F.col("documents") / DOCS_PER_STRETCH, F.sqrt("documents"))
    )
    keyed_df = keyed_df.withColumn(
        "stretch", F.floor((F.col("turn.draw") / 2.0**64 + 0.5) * n_buckets)
    )

    bucket_totals_df = keyed_df.groupBy("leaf", "rest", "stretch").agg(
        F.sum("tokens").alias("tokens")
    )
    leaf_running_total = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("stretch")
    )
    remaining_df = bucket_totals_df.withColumn(
        "needed", F.col("rest") - leaf_running_total + F.col("tokens")
    )
    cutoff_buckets_df = remaining_df.where("needed BETWEEN 1 AND tokens").select(
        "leaf", "stretch", "needed"
    )

    bucket_running_total = F.sum("tokens").over(
        Window.partitionBy("leaf", "stretch").orderBy("turn")
    )
    cumulative_df = keyed_df.join(
        materialize(cutoff_buckets_df), ["leaf", "stretch"]
    ).withColumn("reached", bucket_running_total)
    return (
        cumulative_df.where("reached >= needed")
        .groupBy("leaf")
        .agg(F.min("turn").alias("last_turn"))
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column, doc_id: str = "doc_id"
) -> DataFrame:
    """Sample documents, returning one row per document and zero-based ``epoch`` that uses it.

    Each leaf takes the shortest prefix of whole documents that reaches its budget, so it overshoots
    by less than one document, however long. Sampling is deterministic given the rows and config.
    Null or negative ``tokens`` count as 0; such documents use no budget and are included when they
    fall in the sampled part of an epoch, provided their leaf has a positive budget. Within a leaf,
    rows with the same id, including null, are sampled together. Empty input gives empty output, and
    an existing ``epoch`` column is overwritten. The texts are not shuffled as long as the leaf
    table is small enough to broadcast.
    """
    sizes_df = materialize(_get_document_sizes(docs, config, tokens, doc_id))
    plan_df = _compute_leaf_budgets(sizes_df, config).where("budget > 0")
    plan_df = plan_df.selectExpr(
        "leaf", "documents", "budget DIV tokens epochs", "budget % tokens rest"
    )
    limits_df = plan_df.join(
        _find_sampling_cutoffs(sizes_df, plan_df, config.seed), "leaf", "left"
    )

    doc_struct = F.struct(*columns_except(docs, ["epoch"])).alias("doc")
    packed_df = docs.select(
        doc_struct, _leaf_path(config), F.col(quoted(doc_id)).alias("id")
    )
    cutoffs_df = materialize(limits_df.select("leaf", "epochs", "last_turn"))
    joined_df = join_skewed(packed_df, cutoffs_df, ["leaf"])
    n_epochs = F.col("epochs") + F.zeroifnull(
        (_sampling_key(config.seed) <= F.col("last_turn")).cast("int")
    )
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))
    return joined_df.select("doc.*", F.explode(epochs).alias("epoch"))
