"""Test language identification against a reference naive Bayes classifier and on edge cases."""

import math
from collections import Counter

import numpy as np
import pytest

from tarnflow.llm import language_id
from tarnflow.llm.ngrams import NgramHasher
from tests.llm.support import make_dataframe
from tests.support import rows

LABELLED_SCHEMA = "text string, lang string"
# Synthetic training sentences.
EXAMPLES = [
    ("The cat and the hound", "en"),
    ("The cat and the hound", "en"),
    ("What is that thing", "en"),
    ("Die Katze und der Hund", "de"),
    ("Größer als ein Bär", "de"),
    ("Кошка и собака", "ru"),
    (None, "xx"),
    ("no label", None),
]


def ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def reference_posteriors(text: str) -> dict[str, float]:
    valid_examples = [
        (sentence, lang) for sentence, lang in EXAMPLES if sentence and lang
    ]
    counts_by_lang = {lang: Counter() for _, lang in valid_examples}
    for sentence, lang in valid_examples:
        counts_by_lang[lang] += ngrams(sentence)
    vocab = set().union(*counts_by_lang.values())
    joint = {}
    for lang, counts in counts_by_lang.items():
        total = counts.total() + 0.1 * len(vocab)
        likelihoods = [
            (counts[ngram] + 0.1) / total
            for ngram in ngrams(text).elements()
            if ngram in vocab
        ]
        joint[lang] = sum(label == lang for _, label in valid_examples) * math.prod(
            likelihoods
        )
    return {lang: value / sum(joint.values()) for lang, value in joint.items()}


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        make_dataframe(spark, EXAMPLES, LABELLED_SCHEMA), NgramHasher(1, 3, bits=20)
    )


def test_posteriors_match_reference_naive_bayes(spark, model):
    texts = ["a", "nd", "DER BÄR", "that cat", "и", "中文"]
    for row in language_id.predict(
        make_dataframe(spark, enumerate(texts)), model
    ).collect():
        expected = reference_posteriors(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), rel=1e-4)


def test_ngrams_are_counted_once_across_window_boundaries():
    hasher = NgramHasher(2, 4, bits=8)
    texts = ["", "x", "ab" * 70_000, *["abc"] * 30_000]
    totals = np.zeros((len(texts), 1))
    for counts in hasher.count(texts):
        counts.add_product(np.ones((hasher.buckets, 1)), totals)
    assert totals[:, 0].tolist() == [0, 0, 3 * 140_000 - 6, *[3] * 30_000]
    assert hasher.totals(texts).tolist() == totals[:, 0].tolist()


def test_familiarity_equals_ngram_coverage_of_predicted_language(spark, model):
    texts = ["the hound", "der Bär and a cat", "the 中文", "η γάτα", None]
    for row in language_id.predict(
        make_dataframe(spark, enumerate(texts)), model
    ).collect():
        training_ngrams = (
            ngrams(text) for text, lang in EXAMPLES if lang == row.lang_pred
        )
        vocab = set().union(*training_ngrams)
        expected = np.mean(
            [ngram in vocab for ngram in ngrams(row.text or "").elements()]
        )
        assert row.familiarity == pytest.approx(expected)


def test_rejects_unknown_script_despite_mislabelled_example(spark):
    greek = "η γάτα και ο σκύλος κοιμούνται"
    english = "the cat and the hound are asleep"
    examples = [(english, "en")] * 500 + [
        (greek, "en"),
        ("die Katze und der Hund", "de"),
    ]
    model = language_id.train(make_dataframe(spark, examples, LABELLED_SCHEMA))
    docs = make_dataframe(
        spark, enumerate([greek, "x = [{#}] * (%$) ^ <~|~>;", "a tall horse stood"])
    )
    assert all(row.score > 0.5 for row in language_id.predict(docs, model).collect())
    assert [
        row.doc_id for row in language_id.filter_by_language(docs, model).collect()
    ] == [2]
    assert language_id.filter_by_language(docs, model, min_familiarity=0).count() == 3


def test_predict_and_filter_handle_edge_cases(spark, model):
    mostly_german = "the cat " * 50_000 + "die katze und der hund " * 100_000
    texts = [None, "", "12 ?! 😀", mostly_german, "the", "the"]
    docs = make_dataframe(
        spark, [(text, "old") for text in texts], "text string, Score string"
    )
    predictions = language_id.predict(docs, model)
    assert predictions.columns == ["text", "lang_pred", "score", "familiarity"]
    actual = predictions.selectExpr("lang_pred", "round(score)").collect()
    assert actual == [*[("und", 0)] * 3, ("de", 1), ("en", 1), ("en", 1)]
    assert language_id.filter_by_language(docs, model).count() == 3
    assert language_id.filter_by_language(docs, model, languages=["de"]).count() == 1
    assert language_id.predict(docs.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_dataframe(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    for train_df, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0.0))):
        predictions = language_id.predict(docs, language_id.train(train_df))
        assert rows(predictions.select("lang_pred", "score")) == [expected] * 2


def test_train_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="languages"):
        language_id.train(spark.range(300).selectExpr("'text' AS text", "id AS lang"))
