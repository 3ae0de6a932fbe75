"""Predefined corpus queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs one operator with production settings on the full ``documents``, ``pages`` or
``embeddings`` table. The ``<QUERY>_SQL`` constants hold the equivalent DuckDB queries.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm import (
    bpe,
    capture_index,
    language_id,
    mixing,
    neighbours,
    presets,
    token_counts,
    url_filter,
    warc,
)
from tarnflow.llm.embedding_dedup import LshSettings, link_embeddings
from tarnflow.llm.jaccard_join import link_documents
from tarnflow.llm.line_dedup import remove_repeated_lines
from tarnflow.llm.vector_index import build_index
from tarnflow.llm.vocabulary import load_vocabulary
from tarnflow.operators.sizing import repartition_if_few_files
from tarnflow.queries.inputs import AS_OF_TIME, table
from tarnflow.workspace import materialize, create_scratch_dir


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_few_files(
        table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are near-duplicates of an earlier line, by word overlap."""
    return remove_repeated_lines(_read_documents(spark, data_dir), similarity=0.8)


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, broken down by sentence."""
    return token_counts.count_section_tokens(
        _read_documents(spark, data_dir), load_vocabulary()
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.apply_rules(pages, presets.URL_RULES))
    return url_filter.classify_urls(pages, model, presets.URL_RULES).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and mark one per cluster as kept."""
    return link_embeddings(
        table(spark, data_dir, "embeddings"), LshSettings(min_cosine=0.93)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.predict(docs.drop("lang"), model).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = table(spark, data_dir, "embeddings")
    queries = embeddings.where("vec_id % 50 = 0")
    return neighbours.search(
        build_index(embeddings), queries, neighbours.SearchSettings(k=5)
    )


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return link_documents(_read_documents(spark, data_dir), words=3, similarity=0.9)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights and return its documents and epochs."""
    doc_sizes = _read_documents(spark, data_dir, "lang", "source").select(
        "doc_id",
        presets.source_to_domain(F.col("source")).alias("domain"),
        "lang",
        "source",
        mixing.word_count(F.col("text")).alias("n_tokens"),
    )
    config = mixing.MixtureConfig(presets.MIXTURE_LEVELS, share=1.0, max_epochs=3)
    return mixing.sample_mixture(materialize(doc_sizes), config, F.col("n_tokens"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC files, look up each URL, and summarise the records read."""
    pages = table(spark, data_dir, "pages")
    scratch_dir = create_scratch_dir(spark)
    captures = warc.write_archives(
        pages, f"{scratch_dir}/archives", AS_OF_TIME, min_revisit_bytes=1000
    )
    capture_index.build_index(captures, f"{scratch_dir}/index")
    records = warc.read_records(capture_index.find_urls(pages, f"{scratch_dir}/index"))
    payload_size = F.length("payload").cast("long")
    payload_columns = {
        "payload_bytes": payload_size,
        "payload_digest": F.sha1("payload"),
    }
    record_columns = "page_id", "record_type", "record_id", "refers_to_record"
    summaries = records.withColumns(payload_columns).select(
        *record_columns, *payload_columns
    )
    resolved = warc.resolve_revisits(summaries, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def _components_sql(ids: str) -> str:
    """Build connected-component CTEs for table ``ids``, given symmetric ``links(id, other)``."""
    return f"""
reach(id, other) AS (
  SELECT id, id FROM {ids}
  UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
labels AS (
  SELECT id, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
  FROM reach GROUP BY id)"""


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v, label FROM embeddings),
usable AS MATERIALIZED (
  SELECT * FROM vectors
  WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
links AS MATERIALIZED (
  SELECT a.id, b.id AS other
  FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.id != b.id
  WHERE list_cosine_similarity(a.v, b.v) >= 0.93),
{_components_sql("vectors")}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM labels
"""

NGRAM_JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
  SELECT doc_id AS id, regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT id, unnest([words[n:n + 2] FOR n IN range(1, greatest(len(words) - 1, 2))]) AS run
  FROM worded WHERE len(words) > 0),
sizes AS (SELECT id, count(run) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
  SELECT a.id, b.id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b ON a.run = b.run AND a.id != b.id GROUP BY ALL),
links AS MATERIALIZED (
  SELECT common.id, other FROM common JOIN sizes a USING (id) JOIN sizes b ON b.id = other
  WHERE 100 * shared >= 90 * (a.n + b.n - shared)),
{_components_sql("sizes")}
SELECT id AS doc_id, n AS n_shingles, component_id, n_links FROM labels JOIN sizes USING (id)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owned AS (
  SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS owner
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  if(owner = page_id, 'response', 'revisit') AS record_type, nullif(owner, page_id) AS refers_to
FROM owned
"""
