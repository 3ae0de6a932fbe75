"""Test line deduplication and the n-gram similarity join against brute-force comparison."""

from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pytest

from tarnflow.llm import prefixes, rarity, set_join
from tarnflow.llm.arrays import RaggedArray
from tarnflow.llm.jaccard_join import (
    drop_near_duplicates,
    link_documents,
    find_similar_pairs,
)
from tarnflow.llm.line_dedup import remove_repeated_lines
from tarnflow.llm.set_matching import JaccardThreshold, find_matching_pairs
from tarnflow.llm.shingles import Shingler
from tests.llm.support import (
    generate_near_duplicate_texts,
    make_dataframe,
    degrees_and_components,
    shingles,
    is_similar,
)
from tests.support import sorted_rows, rows

LONG_TEXT = " ".join(f"extraordinarily{i}" for i in range(80_000))


def all_similar_pairs(
    texts: list[str | None], ngram_size: int, threshold: float
) -> list[tuple]:
    sets = [shingles(text, ngram_size) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    return [(i, j) for i, j in pairs if is_similar(sets[i], sets[j], threshold)]


def candidate_groups(sets: RaggedArray, threshold: JaccardThreshold) -> list[set[int]]:
    """Return the candidate group IDs for each set, with all postings in a single bucket."""
    postings = np.concatenate(
        [chunk for _, chunk in prefixes.generate_postings(sets, threshold, 1)]
    )
    members = prefixes.shared_pairs(
        pa.table({"postings": [postings.tobytes()]})
    ).to_pandas()
    return [set(members.group[members.key == key]) for key in prefixes.hash_sets(sets)]


@pytest.fixture
def crowded(monkeypatch, no_broadcast):
    """Lower the size limits so small inputs trigger skew handling for large groups and hot tokens."""
    monkeypatch.setattr(set_join, "SETS_PER_BLOCK", 4)
    monkeypatch.setattr(rarity, "CROWDED_SETS", 6)


@pytest.mark.parametrize("similarity", [0.51, 0.7, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("width", [1, 3])
def test_candidate_filters_yield_each_match_exactly_once(similarity, width):
    synthetic_texts = generate_near_duplicate_texts(width, 400, 150, 500)
    text_by_shingles = {
        frozenset(shingles(text, width)): text for text in synthetic_texts
    }
    texts = [text for text in text_by_shingles.values() if text]
    threshold = JaccardThreshold(similarity)
    levels = np.random.default_rng(0).integers(0, 4, rarity.COUNTERS, np.uint8)
    sets = rarity.sort_by_rarity(Shingler(width).tokens(pa.array(texts))[0], levels)
    expected = all_similar_pairs(texts, width, similarity)
    zeros = np.zeros(len(texts) + 1, int)

    matches = find_matching_pairs(
        sets, zeros[1:], zeros[1:], RaggedArray(zeros[:0], zeros), threshold
    )
    pairs = [
        pair for *indices, _ in matches for pair in np.sort(indices, axis=0).T.tolist()
    ]
    assert sorted(map(tuple, pairs)) == expected

    groups = candidate_groups(sets, threshold)
    assert all(groups[i] & groups[j] for i, j in expected)


@pytest.mark.parametrize("similarity", [0.51, 0.8, 0.9])
def test_prefix_filter_retains_worst_case_pairs(similarity):
    """Use pairs that barely match, differ in their rarest tokens, and repeat a class as late as possible."""
    rng = np.random.default_rng(1)
    threshold = JaccardThreshold(similarity)
    token_sets = []

    def make_tokens(count, level):
        hashes = np.sort(rng.integers(0, 2**40, count)) << 12 | np.arange(count)
        return (hashes | level << 56).astype(np.uint64)

    for size in range(12, 200):
        for smaller_size in {threshold.least_size(size), size - 1}:
            common = make_tokens(threshold.least_overlap(size, smaller_size), level=2)
            token_sets += [
                np.append(make_tokens(n - len(common), level=1), common)
                for n in (size, smaller_size)
            ]
    groups = candidate_groups(RaggedArray.from_lists(pa.array(token_sets)), threshold)
    assert all(left & right for left, right in batched(groups, 2))


def test_set_hashes_differ_when_long_words_swap_suffixes():
    texts = pa.array(["beginning-one following-two", "beginning-two following-one"])
    first_hash, second_hash = prefixes.hash_sets(Shingler(1).tokens(texts)[0]).tolist()
    assert abs(first_hash - second_hash) > 2**20


def test_links_match_brute_force_when_groups_are_split(spark, crowded):
    edge_cases = [None, "", " \t\n", "One", "one\x0b", "É", "é", "a\xa0b", "a b"]
    edge_cases += [LONG_TEXT, LONG_TEXT + " x"]
    texts = [*generate_near_duplicate_texts(5, 300, 120, 300), *edge_cases]
    ids = range(len(texts))
    node_stats = degrees_and_components(ids, all_similar_pairs(texts, 3, 0.9))
    expected = [
        (n, len(shingles(texts[n], 3)), node_stats[n][1], node_stats[n][0]) for n in ids
    ]
    assert max(degree for degree, _ in node_stats.values()) > 8
    assert rows(
        link_documents(make_dataframe(spark, enumerate(texts)), 3, 0.9)
    ) == sorted_rows(expected)


def test_similar_pairs_are_reported_between_exact_duplicate_groups(spark):
    docs = [
        (7, "a b c d e"),
        (7, "a b c d e"),
        (3, "e d c b a"),
        (5, "a b c d"),
        (None, "a b c d"),
    ]
    pairs, members = find_similar_pairs(
        make_dataframe(spark, [*docs, (9, "a b c"), (1, None)]), words=1
    )
    assert rows(pairs) == [(3, 5, 0.8)]
    assert rows(members) == [
        (1, 1),
        (3, 3),
        (5, 5),
        (7, 3),
        (7, 3),
        (9, 9),
        (None, None),
    ]


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    texts = {
        4: "a b c d",
        2: "a b c d e",
        1: "a b c d e f",
        3: "other",
        5: None,
        None: "other",
    }
    records = [(*item, "x", "y") for item in texts.items()]
    docs = make_dataframe(
        spark, records, "doc_id long, text string, component_id string, id string"
    )
    deduplicated_df = drop_near_duplicates(docs, words=1)
    assert deduplicated_df.columns == docs.columns and rows(
        deduplicated_df
    ) == sorted_rows(records[2:])


def test_document_dedup_matches_brute_force_when_groups_are_split(spark, crowded):
    texts = generate_near_duplicate_texts(8, 300, 60, 30)
    node_stats = degrees_and_components(range(300), all_similar_pairs(texts, 1, 0.8))
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, enumerate(texts)), words=1
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        min_id for _, min_id in node_stats.values()
    }


def test_line_dedup_matches_brute_force_when_groups_are_split(spark, crowded):
    lines = [
        *generate_near_duplicate_texts(6, 400, 60, 200),
        LONG_TEXT,
        "",
        " ",
        "",
        f"{LONG_TEXT} more",
    ]
    duplicate_indices = {j for _, j in all_similar_pairs(lines, 1, 0.8)}
    docs, expected = [], []
    for doc_id, indices in enumerate(batched(range(len(lines)), 3), -5):
        retained_lines = [lines[i] for i in indices if i not in duplicate_indices]
        docs.append((doc_id, "\n".join(lines[i] for i in indices)))
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(indices),
                len(indices) - len(retained_lines),
            )
        )
    assert rows(
        remove_repeated_lines(make_dataframe(spark, reversed(docs)))
    ) == sorted_rows(expected)


def test_line_dedup_avoids_all_pairs_comparison_of_near_duplicates(spark):
    """All 100,000 lines match each other, so an all-pairs join would produce five billion pairs."""
    text_expr = "concat('this page was made on day ', id, ' by a tool for you') AS text"
    cleaned_df = remove_repeated_lines(
        spark.range(100_000).selectExpr("id AS doc_id", text_expr)
    )
    assert rows(cleaned_df.where("n_removed = 0").select("doc_id")) == [(0,)]


def test_line_dedup_handles_edge_cases(spark):
    cases = [
        ((1, "a b\r\n\nB A\n"), ("a b\r\n\n", 4, 1)),
        ((1, "a b\r\n\nB A\n"), ("a b\r\n\n", 4, 1)),
        ((1, "own line"), ("own line", 1, 0)),
        ((2, "a b"), ("", 1, 1)),
        ((3, None), (None, 0, 0)),
        ((4, ""), ("", 1, 0)),
        ((None, "a b\na b"), ("a b\na b", 2, 0)),
    ]
    records = [("x", "y", "z", *doc) for doc, _ in cases]
    docs = make_dataframe(
        spark,
        records,
        "kept string, id string, n_lines string, doc_id long, text string",
    )
    cleaned_df = remove_repeated_lines(docs)
    assert cleaned_df.columns == [
        "kept",
        "id",
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    ]
    assert rows(cleaned_df) == sorted_rows(
        ("x", "y", doc[0], *expected) for doc, expected in cases
    )


@pytest.mark.parametrize("operator", [remove_repeated_lines, link_documents])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_dataframe(spark, [])).collect() == []


def test_rejects_threshold_of_one_half_or_less():
    with pytest.raises(ValueError, match="similarity"):
        JaccardThreshold(0.5)
