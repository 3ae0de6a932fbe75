"""Test the built-in queries and the corpus pipeline on sample tables and edge-case rows."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tarnflow.llm import queries
from tarnflow.llm.__main__ import main
from tarnflow.llm.vectors import normalize_rows
from tarnflow.queries import get_reference_sql
from tarnflow.sources.writers import WRITE_ERRORS
from tarnflow.workspace import materialize
from tests.llm.support import make_dataframe
from tests.support import assert_same_rows, sample_dir

TABLES = ("documents", "embeddings", "pages")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(data_dir):
    records = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {doc["doc_id"]: doc for doc in records}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.ngram_jaccard_groups,
        queries.warc_round_trip,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = query(spark, data_dir)
    expected = connection.sql(get_reference_sql(query))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())


def test_digests_and_token_counts_match_reference_tokenizer(
    spark, data_dir, documents, tokenizer
):
    expected = []
    for doc_id, doc in documents.items():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        )
    assert_same_rows(queries.bpe_round_trip(spark, data_dir).collect(), expected)
    token_counts = queries.sentence_token_counts(spark, data_dir).collect()
    totals = [
        (row.doc_id, sum(section.n_tokens for section in row.sections))
        for row in token_counts
    ]
    assert_same_rows(totals, [row[:2] for row in expected])


def test_language_id_meets_target_accuracy_on_holdout_set(spark, data_dir, documents):
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(documents) and np.mean(is_correct) >= 0.95


def test_nearest_neighbours_meets_target_recall(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    unit_vectors = normalize_rows(np.array(table["embedding"].to_pylist()))
    true_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    assert len(actual) == 5 * len(unit_vectors[::50])
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id] for row in actual]) >= 0.9
    )


def test_cli_writes_verdict_for_every_page(spark, data_dir, tmp_path):
    main(["url_verdicts", "--data", data_dir, "--output", f"{tmp_path}/verdicts"])
    verdicts = [
        row.verdict for row in spark.read.parquet(f"{tmp_path}/verdicts").collect()
    ]
    assert len(verdicts) == pq.read_metadata(f"{data_dir}/pages.parquet").num_rows
    assert set(verdicts) == {"allow", "block"}


def test_mixture_has_at_least_as_many_tokens_as_corpus(spark, data_dir, documents):
    total_tokens = sum(
        row.n_tokens for row in queries.source_mixture(spark, data_dir).collect()
    )
    assert total_tokens >= sum(len(doc["text"].split()) for doc in documents.values())


def test_each_stage_transforms_previous_stage_output(spark, tokenizer):
    def make_text(topic: int) -> str:
        return " ".join(f"the{topic}thing{n}" for n in range(40))

    clean_records = [(n, make_text(n), "en", "src0", 0) for n in range(100, 140)]
    edge_cases = [
        (1, f"{make_text(1)}\nall rights reserved", "en", "src1", None),
        (2, f"{make_text(2)}\nAll Rights Reserved", None, None, None),
        (3, make_text(1), "en", "src1", None),
        (4, make_text(2).replace(" ", "\n"), "en", "src1", None),
        (5, None, "en", "src1", None),
        (6, "", "en", "src1", 0),
        (7, "12345 !!!", "en", "src1", 9),
        *[(8, "der lange Text " * 100_000, "de", "src8", None)] * 2,
    ]
    docs, outputs = (
        make_dataframe(spark, edge_cases + clean_records, DOCUMENTS_SCHEMA).selectExpr(
            "*", "0 AS score"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        outputs.append({row.doc_id: row for row in docs.collect()})
    identified, cleaned, deduplicated, sampled, encoded = outputs

    assert all(
        output[1].__fields__ == [*corpus_pipeline.DOCUMENT_COLUMNS]
        for output in outputs[:-1]
    )
    assert (
        set(identified) == {1, 2, 3, 4, 8, *range(100, 140)}
        and identified[2].lang == "en"
    )
    assert set(identified) - set(cleaned) == {3}
    assert (cleaned[2].text, cleaned[2].n_chars) == (make_text(2), len(make_text(2)))
    assert set(cleaned) - set(deduplicated) == {4}
    assert all(tuple(deduplicated[record[0]]) == record for record in clean_records)
    assert set(encoded) == set(sampled) <= set(deduplicated)
    assert encoded[2].token_ids == tokenizer.encode(make_text(2)).ids
    assert all(row.lossless for row in encoded.values())


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.where(condition)

        return stage

    failing_condition = "assert_true(doc_id < 8) IS NULL"
    docs = make_dataframe(
        spark, [(n, "text", "en", "src0", 4) for n in range(10)], DOCUMENTS_SCHEMA
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    argv = ["--data", str(tmp_path), "--output", f"{tmp_path}/built"]
    stages = [
        ("first", make_filter_stage("doc_id > 1")),
        ("second", make_filter_stage(failing_condition)),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(WRITE_ERRORS):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "built" / "second").exists()

    stages[1] = "second", make_filter_stage("doc_id > 4")
    corpus_pipeline.main(argv)
    assert stage_calls == ["doc_id > 1", failing_condition, "doc_id > 4"]
    assert capsys.readouterr().out == "first: 8 documents\nsecond: 5 documents\n"


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
