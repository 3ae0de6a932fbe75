"""Build a deduplicated, weighted and tokenized training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared folder, so executor loss never recomputes an
earlier stage. All stages except the last return the columns of ``documents``.

Every stage processes the full text, ignores extra columns regardless of name, and returns empty
output for empty input. Duplicate rows count as one document and are kept or dropped together. Rows
with a null ``doc_id`` pass through both deduplication stages unchanged. For duplicate lines or
texts, the one with the lowest id is kept.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.bpe import round_trip
from tarnflow.llm.jaccard_join import drop_near_duplicates
from tarnflow.llm.language_id import filter_by_language, train
from tarnflow.llm.line_dedup import remove_repeated_lines
from tarnflow.llm.mixing import MixtureConfig, sample_mixture, word_count
from tarnflow.llm.presets import MIXTURE_LEVELS, source_to_domain
from tarnflow.llm.vocabulary import load_vocabulary
from tarnflow.operators.sizing import repartition_if_few_files
from tarnflow.queries.inputs import table
from tarnflow.session import build_session
from tarnflow.sources.publish import is_published
from tarnflow.sources.writers import replace_table
from tarnflow.workspace import create_scratch_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
RECIPE = MixtureConfig(MIXTURE_LEVELS, share=0.8, max_epochs=1)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by language confidence (threshold 0.5) and fill in missing labels.

    The model is trained on all labelled documents. Texts are dropped if they are null, contain no
    letters, or consist mostly of characters that are rare in their language. If no document is
    labelled, the result is empty.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    identified = filter_by_language(docs, train(docs), min_score=0.5)
    return identified.withColumn("lang", F.ifnull("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents that become blank."""
    cleaned = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS), similarity=0.8)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the target weights as the sources allow.

    A null language or source forms its own group, and unknown sources are treated as web text.
    """
    with_domain = docs.select(
        *DOCUMENT_COLUMNS, source_to_domain(F.col("source")).alias("domain")
    )
    return sample_mixture(with_domain, RECIPE, word_count(F.col("text"))).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag lossless round trips. Null text is treated as empty."""
    return round_trip(docs.select(*DOCUMENT_COLUMNS), load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.ifnull("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write each stage's output to ``<folder>/<stage>`` and return the outputs by name, in order.

    Tables are published only when complete, and stages already published are skipped. Reuse the
    folder to resume an interrupted run; use a new folder for different input.
    """
    docs = table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not is_published(spark, path):
            replace_table(stage(spark, repartition_if_few_files(docs), sf_dir), path)
        docs = results[name] = spark.read.parquet(path)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *_, encoded = run_pipeline(spark, sf_dir, create_scratch_dir(spark)).values()
    return encoded


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training mixture, or resume a build, and print each stage's document count."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="gets a table per stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in run_pipeline(spark, args.data, args.output).items():
        print(f"{name}: {result.count()} documents")


if __name__ == "__main__":
    main()
