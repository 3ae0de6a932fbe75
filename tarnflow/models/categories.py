"""Predict a post's top-level category from the words in its title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.analytics.terms import CATEGORY, filings
from tarnflow.analytics.views import blog_posts
from tarnflow.models.splits import TRAIN, assign_split
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.sizing import materialize_for_size_stats
from tarnflow.workspace import materialize

SMOOTHING = 0.5
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def predict_categories(
    posts: DataFrame, taxonomy: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return a ``predicted`` top-level category per post, fitting on the ``train`` split only.

    A post's ``label`` is its assigned top-level category, if it has exactly one. The model is
    multinomial naive Bayes, stored as a table of word weights, so neither the vocabulary nor the
    set of categories has to fit on one machine. A title is scored against the categories whose
    training titles share a word with it, falling back to the majority class if there are none.
    """
    top_categories = taxonomy.where(
        (F.col("taxonomy") == CATEGORY) & (F.col("parent") == 0)
    )
    labels = (
        filings(relationships, top_categories.select("term_taxonomy_id"))
        .groupBy("post_id")
        .agg(F.when(F.count("*") == 1, F.min("term_taxonomy_id")).alias("label"))
    )
    words = F.regexp_extract_all(F.lower("post_title"), F.lit(_WORD_PATTERN), 0)
    titles = materialize(
        blog_posts(posts, "post_title")
        .join(labels, "post_id", "left")
        .select(
            "post_id",
            assign_split(F.col("label"), F.col("post_id"), "unlabelled").alias("split"),
            "label",
            F.array_distinct(words).alias("words"),
        )
    )
    train = titles.where(F.col("split") == TRAIN)
    totals = F.count("*").alias("posts"), F.sum(F.array_size("words")).alias("tokens")
    class_stats = materialize_for_size_stats(train.groupBy("label").agg(*totals))
    majority_class = class_stats.orderBy(F.desc("posts"), "label").first()
    fallback = F.lit(majority_class.label if majority_class else None).cast("bigint")
    return titles.join(
        _predict_classes(titles, train, class_stats), "post_id", "left"
    ).select(
        "post_id",
        "split",
        "label",
        F.coalesce("predicted", fallback).alias("predicted"),
    )


def _predict_classes(
    titles: DataFrame, train: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Predict by sparse scoring: add seen-word weights to each class's unseen-word baseline."""
    train_tokens = train.select("label", F.explode("words").alias("word"))
    vocab_size = train_tokens.select("word").distinct().count()
    # Decimal sums do not depend on addition order, which keeps tie-breaking deterministic.
    weight = F.log1p(F.count("*") / SMOOTHING).cast("decimal(8,6)")
    weights = materialize_for_size_stats(
        train_tokens.groupBy("word", "label").agg(weight.alias("gain"))
    )

    tokens = titles.selectExpr(
        "post_id", "array_size(words) AS length", "explode(words) AS word"
    )
    weight_sums = (
        join_skewed(tokens, weights, ["word"])
        .groupBy("post_id", "length", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    unseen_log_prob = F.log(SMOOTHING / (F.col("tokens") + SMOOTHING * vocab_size))
    score = F.log("posts") + F.col("length") * unseen_log_prob + F.col("gain")
    return (
        join_skewed(weight_sums, class_stats, ["label"])
        .groupBy("post_id")
        .agg(F.max_by("label", F.struct(score, "label")).alias("predicted"))
    )
