"""Test hierarchical token budget allocation and per-leaf sampling from seeded epoch shuffles."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarnflow.llm import mixing
from tarnflow.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    sample_mixture,
    plan_budgets,
    word_count,
)
from tests.llm.support import make_dataframe
from tests.support import sorted_rows, rows

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, domain string, lang string, source string, tokens long"
)
LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)
LEAVES = [
    ("web", "en", "a", 50),
    ("web", "en", "b", 400),
    ("web", "de", "a", 300),
    ("books", "en", "c", 5000),
    ("books", None, None, 5000),
    ("spam", "en", "a", 5000),
]


@pytest.mark.parametrize(
    "total, expected",
    [
        # An exhausted source's unused budget is reallocated only to its sibling.
        (600, [50, 250, 150, 100, 50, 0]),
        # An exhausted language's unused budget is reallocated within its domain.
        (960, [50, 400, 270, 160, 80, 0]),
        # Budget is reallocated across domains only when a whole domain is exhausted.
        (1651, [50, 400, 300, 601, 300, 0]),
        (10**15, [50, 400, 300, 5000, 5000, 0]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, total, expected):
    docs = make_dataframe(
        spark, [(n, *leaf) for n, leaf in enumerate(LEAVES)], TOKEN_COUNTS_SCHEMA
    )
    plan = plan_budgets(docs, MixtureConfig(LEVELS, total), F.col("tokens"))
    budgets = {tuple(row.leaf): row.budget for row in plan.collect()}
    assert [budgets[leaf[:3]] for leaf in LEAVES] == expected


def test_samples_shortest_prefix_that_meets_each_leaf_budget(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(mixing, "DOCS_PER_STRETCH", 8)
    rng = random.Random(0)
    leaves = rng.choices(LEAVES, [2, 3, 1, 20, 2, 2], k=1500)
    records = [
        (n, *leaf[:3], rng.choice([0, 1, 7, 30])) for n, leaf in enumerate(leaves)
    ]
    docs = make_dataframe(spark, records, TOKEN_COUNTS_SCHEMA)
    config = MixtureConfig(LEVELS, share=0.8, max_epochs=3, seed=5)

    doc_epochs = docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    remaining_budgets = defaultdict(int)
    for row in plan_budgets(docs, config, F.col("tokens")).collect():
        remaining_budgets[tuple(row.leaf)] = row.budget
    assert sum(remaining_budgets.values()) == int(
        0.8 * sum(record[-1] for record in records)
    )
    expected = []
    for row in doc_epochs.orderBy(
        "epoch", F.xxhash64(F.lit(5), "epoch", "doc_id")
    ).collect():
        if remaining_budgets[row[1:4]] > 0:
            remaining_budgets[row[1:4]] -= row.tokens
            expected.append(row)

    sampled_df = sample_mixture(docs.repartition(5), config, F.col("tokens"))
    assert rows(sampled_df.where("tokens > 0")) == sorted_rows(
        row for row in expected if row.tokens
    )
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()


def test_retains_edge_case_rows_when_budget_allows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "word\n" * 200_000),
    ]
    schema = "doc_id long, text string, source string, leaf string, epoch string"
    docs = make_dataframe(spark, [(*row, None, "x", "old") for row in texts], schema)
    config = MixtureConfig([MixtureLevel("source")])
    n_words = word_count(F.col("text"))
    assert [row[0] for row in docs.select(n_words).collect()] == [
        0,
        0,
        2,
        2,
        1,
        200_000,
    ]
    assert rows(sample_mixture(docs, config, n_words)) == sorted_rows(
        (*row, None, "x", 0) for row in texts
    )
    assert sample_mixture(docs.limit(0), config, n_words).collect() == []


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [
        " ",
        "\n a",
        "a \t",
        "x x",
        "a\tb\nc\vd\fe\rf",
        "é\xa0中\u2028😀 \x1c \x00",
    ]
    counts_df = make_dataframe(spark, enumerate(texts)).select(
        "text", word_count(F.col("text"))
    )
    assert rows(counts_df) == sorted_rows(
        (text, len(text.encode().split())) for text in texts
    )


def test_rejects_invalid_mixture_config():
    with pytest.raises(ValueError, match="Weights"):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="epoch"):
        MixtureConfig(LEVELS, max_epochs=0)
