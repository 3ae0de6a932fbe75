"""Matching rules take precedence over the model, and the model generalises to unseen URLs."""

import random

import pytest

from tarnflow.llm import url_filter
from tarnflow.llm.presets import URL_RULES
from tests.llm.support import make_dataframe

LABELLED_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs whose verdict can be inferred from the host or the path."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["news", "wiki", "docs"])
        path = rng.choice(["story", "guide"])
        verdict = rng.choice(["allow", "block"])
        if verdict == "block":
            host, path = rng.choice([("casino", path), (host, "click/track")])
        url = f"https://{host}{rng.randrange(999)}.test/{path}/{rng.random()}"
        urls.append((url, verdict))
    return urls


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "block"),
        ("https://a.test/", None),
        ("https://a.test/", "maybe"),
    ]
    return url_filter.train(
        make_dataframe(
            spark, generate_labelled_urls(1, 400) + invalid_rows, LABELLED_SCHEMA
        ),
        200,
    )


def test_classifies_held_out_urls(spark, model):
    test_df = make_dataframe(
        spark, generate_labelled_urls(2, 300), "url string, truth string"
    )
    assert (
        url_filter.classify_urls(test_df, model).where("verdict = truth").count() >= 294
    )


def test_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, None),
        "http://magnet/": ("magnet", "/", None, None),
        "x://É.org/fr/a://b\n": ("É.org", "/fr/a://b\n", "org/fr/", "allow"),
        "http://example.com/de": ("example.com", "/de", None, None),
        "example.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = url_filter.apply_rules(
        make_dataframe(spark, zip(expected), "url string"), URL_RULES
    )
    assert {url: tuple(rest) for url, *rest in result_df.collect()} == expected


def test_edge_case_urls_are_classified_and_rules_override_model(spark, model):
    long_url = "https://news.test/story/" + "click/track/" * 100_000
    urls = [None, "", long_url, long_url, "https://casino.example.net/en/click/track"]
    pages = make_dataframe(
        spark, [(url, 1, 2) for url in urls], "url string, host int, verdict int"
    )
    result = url_filter.classify_urls(pages, model, URL_RULES).collect()
    assert result[0].verdict == result[1].verdict in ("allow", "block")
    assert [row.verdict for row in result[2:]] == ["block", "block", "allow"]
    assert result[4].block_probability > 0.5
    assert url_filter.classify_urls(pages.limit(0), model).collect() == []


def test_model_trained_on_empty_input_defaults_to_allow(spark):
    empty_model = url_filter.train(make_dataframe(spark, [], LABELLED_SCHEMA))
    row = url_filter.classify_urls(
        make_dataframe(spark, generate_labelled_urls(1, 1), LABELLED_SCHEMA),
        empty_model,
    ).collect()[0]
    assert (row.verdict, row.block_probability) == ("allow", 0.5)
