"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    sanitize_utf8,
    with_computed_columns,
)
from tarnflow.llm.ngrams import NgramHasher
from tarnflow.schemas import quoted

UNDETERMINED = "und"
# Limits the size of the broadcast matrix, which takes 0.5 MB per language with default features.
MAX_LANGUAGES = 256
# Fraction of a language's n-gram occurrences that its set of frequent n-grams must cover.
FREQUENT_NGRAM_COVERAGE = 0.99


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors per language and log likelihoods of shape (buckets, languages).

    ``usual`` is a boolean mask of the same shape marking each language's frequent n-gram buckets.
    """

    languages: tuple[str, ...]
    hasher: NgramHasher
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    usual: np.ndarray


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase texts and pad them with spaces so the first and last words get boundary n-grams."""
    return [f" {text.lower()} " if text else "" for text in texts.to_pylist()]


def _count_ngrams(labelled_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Count n-grams per language and bucket, pre-aggregating in each task before the shuffle.

    An extra final bucket holds the document count, which avoids a second pass over the texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
        for batch in split_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language][-1] += len(texts)
                for ngram_counts in hasher.count(_normalize_texts(texts)):
                    np.add.at(
                        totals[language], ngram_counts.buckets, ngram_counts.counts
                    )
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield [pa.repeat(language, len(buckets)), buckets, counts[buckets]]

    partial_counts_df = map_batches(
        labelled_df, count_partition, "lang string, bucket int, n long"
    )
    return partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _frequent_bucket_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of frequent buckets. Nonzero is not enough: a large corpus fills them all."""
    is_frequent = counts > 0
    for lang_idx, lang_counts in enumerate(counts.T):
        sorted_counts = np.sort(lang_counts)
        cutoff_idx = np.searchsorted(
            sorted_counts.cumsum()[:-1],
            (1 - FREQUENT_NGRAM_COVERAGE) * lang_counts.sum(),
            "right",
        )
        is_frequent[:, lang_idx] &= lang_counts >= sorted_counts[cutoff_idx]
    return is_frequent


def train(
    docs: DataFrame,
    hasher: NgramHasher = NgramHasher(shortest=1, longest=3, bits=17),
    smoothing: float = 0.1,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of every row with a non-null text and language.

    Rows are not deduplicated. If there are no usable rows, the model has no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    label = F.col(quoted(lang)).cast("string").alias("lang")
    labelled_df = docs.select(label, sanitize_utf8(text).alias("text")).where(
        "lang IS NOT NULL"
    )
    if (
        len(labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1))
        > MAX_LANGUAGES
    ):
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages: is {lang} the right column?"
        )
    counts_table = _count_ngrams(
        labelled_df.where("text IS NOT NULL"), hasher
    ).toArrow()
    languages = counts_table["lang"].unique().sort()
    lang_idx = pc.index_in(counts_table["lang"], languages).to_numpy()
    totals = np.zeros((hasher.buckets + 1, len(languages)))
    totals[counts_table["bucket"].to_numpy(), lang_idx] = counts_table["n"].to_numpy()
    counts, doc_counts = totals[:-1], totals[-1]
    # Unseen buckets carry no evidence, and smoothing them would favour the rarest language.
    is_observed = counts.any(axis=1)
    smoothed = counts[is_observed] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[is_observed] = np.log(smoothed / smoothed.sum(axis=0))
    labels = tuple(languages.to_pylist())
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        labels, hasher, log_priors, log_likelihoods, _frequent_bucket_mask(counts)
    )


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    The posterior is normalized over known languages, so it can be high for an unknown language.
    ``familiarity`` is also added: the fraction of n-grams frequent in the predicted language.

    Null texts and texts without letters get ``und`` and zero scores, as do all texts if the model
    has no languages. Ties are broken by language name. Rows are scored independently, and empty
    input gives empty output. Existing columns with these three names are overwritten.
    """
    hasher = model.hasher
    labels = pa.array([UNDETERMINED, *model.languages])
    model_params = model.log_priors, model.log_likelihoods, model.usual
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model_params)

    def predict_batch(texts: pa.Array) -> Columns:
        log_priors, log_likelihoods, is_frequent = broadcast_params.value
        if not len(log_priors):
            return [pa.repeat(UNDETERMINED, len(texts)), *np.zeros((2, len(texts)))]
        normalized = _normalize_texts(texts)
        log_joint = np.tile(log_priors, (len(texts), 1))
        frequent_counts = np.zeros(log_joint.shape, np.int64)
        for ngram_counts in hasher.count(normalized):
            ngram_counts.add_product(log_likelihoods, log_joint)
            ngram_counts.add_product(is_frequent, frequent_counts)
        best_idx = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        familiarity = frequent_counts[np.arange(len(best_idx)), best_idx] / np.maximum(
            hasher.totals(normalized), 1
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        return [
            labels.take((best_idx + 1) * has_letter),
            posterior * has_letter,
            familiarity * has_letter,
        ]

    schema = "lang_pred string, score double, familiarity double"
    return with_computed_columns(docs, [sanitize_utf8(text)], predict_batch, schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text: str = "text",
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Run :func:`predict` and keep rows in ``languages`` that meet both confidence thresholds.

    ``languages`` defaults to all of the model's languages. Undetermined texts are always dropped.
    Unigrams are a third of the default n-grams, so the default ``min_familiarity`` keeps any
    text in a language's alphabet, and rejects other scripts and runs of symbols.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("familiarity") >= min_familiarity
    )
    return predict(docs, model, text).where(
        F.col("lang_pred").isin(allowed_languages) & is_confident
    )
