"""Test that models and indexes give the same results after save and load, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.llm import language_id, url_filter
from tarnflow.llm.model_store import load_model, save_model
from tarnflow.llm.neighbours import search
from tarnflow.llm.vector_index import IndexSettings, VectorIndex, build_index
from tarnflow.sources.writers import WRITE_ERRORS
from tests.llm.support import make_dataframe
from tests.support import rows


def test_save_overwrites_existing_language_model(spark, tmp_path):
    docs = make_dataframe(
        spark, [("the cat", "en"), ("кошка", "ру")], "text string, lang string"
    )
    for train_df in (docs.limit(0), docs):
        model = language_id.train(train_df)
        save_model(spark, model, f"{tmp_path}/model")
        loaded = load_model(spark, language_id.LanguageModel, f"{tmp_path}/model")
        assert (loaded.languages, loaded.hasher) == (model.languages, model.hasher)
        assert rows(language_id.predict(docs, loaded)) == rows(
            language_id.predict(docs, model)
        )


def test_url_model_round_trips_and_load_rejects_wrong_type(spark, tmp_path):
    examples = [
        ("http://shop.example/win", "block"),
        ("http://blog.example/post", "allow"),
    ]
    pages = make_dataframe(spark, examples, "url string, verdict string")
    model = url_filter.train(pages)
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, url_filter.UrlModel, f"{tmp_path}/model")
    assert rows(url_filter.classify_urls(pages, loaded)) == rows(
        url_filter.classify_urls(pages, model)
    )
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_model(spark, language_id.LanguageModel, f"{tmp_path}/model")


def test_saved_index_is_self_contained_and_survives_failed_overwrite(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(120, 20)).tolist()
    df = make_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    index = build_index(df, IndexSettings(block_rows=16))
    index_dir = f"{tmp_path}/index"
    save_model(spark, index, index_dir)
    failing_blocks = index.blocks.where(F.assert_true(F.col("block") < 0).isNull())
    with pytest.raises(WRITE_ERRORS):
        save_model(spark, replace(index, blocks=failing_blocks), index_dir)
    loaded = load_model(spark, VectorIndex, index_dir)
    assert all(f"{index_dir}/" in file for file in loaded.blocks.inputFiles())
    assert rows(search(loaded, df)) == rows(search(index, df))
