"""URL filtering with explicit rules, falling back to logistic regression for unmatched URLs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import Columns, sanitize_utf8, with_computed_columns
from tarnflow.llm.ngrams import NgramHasher, SparseCounts

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking: a bias, and host then path bucket weights."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the host and path after the first ``://``, excluding the query and fragment.

    ASCII letters in the host are lowercased. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.ifnull(url, F.lit("")), _HOST_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties are broken by the longer host, then by order in ``rules``.
    """
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    ranked_rules = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))

    def get_first_match(attribute: str) -> Column:
        matches = (
            F.when(
                dotted_host.endswith(f".{r.host}") & path.startswith(r.path),
                getattr(r, attribute),
            )
            for r in ranked_rules
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    parsed_df = pages.withColumns(extract_host_and_path(sanitize_utf8(url_col)))
    return parsed_df.withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


def _extract_features(
    hasher: NgramHasher, hosts: pa.Array, paths: pa.Array
) -> Iterator[SparseCounts]:
    """Yield host and path n-gram counts, normalized so long and short URLs have similar weight."""
    for field_idx, values in enumerate((hosts, paths)):
        texts = [f"^{value}$" for value in values.to_pylist()]
        scale = np.fromiter(map(len, texts), float) ** -0.5
        for ngrams in hasher.count(texts):
            buckets = ngrams.buckets + field_idx * hasher.buckets
            yield replace(
                ngrams, buckets=buckets, counts=ngrams.counts * scale[ngrams.rows]
            )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: SparseCounts, labels: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Minimize the mean log-loss with an L2 penalty using Nesterov accelerated gradient descent."""
    rows = features.rows
    columns = features.buckets
    values = features.counts
    num_examples = len(labels)
    # Use the inverse of an upper bound on the loss curvature so that no step overshoots.
    learning_rate = 1 / ((values @ values / num_examples + 1) / 4 + penalty)
    params = lookahead = np.zeros(columns.max(initial=-1) + 2)
    for step in range(steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        log_odds = np.bincount(rows, values * weights[columns], num_examples) + bias
        error = (_sigmoid(log_odds) - labels) / num_examples
        gradient = np.bincount(columns, values * error[rows]) + penalty * weights
        new_params = lookahead - learning_rate * np.append(gradient, error.sum())
        params, lookahead = new_params, new_params + step / (step + 3) * (
            new_params - params
        )
    return params[:-1], float(params[-1])


def train(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    hasher: NgramHasher = NgramHasher(shortest=3, longest=5, bits=17),
    penalty: float = 1e-4,
    steps: int = 150,
) -> UrlModel:
    """Fit the model on a DataFrame with ``url`` and ``verdict`` columns.

    Collects at most ``max_examples`` distinct examples, sampled by hash and capped at half per
    verdict so that the minority class stays represented. Rows with any other verdict, or with
    neither host nor path, are ignored. With no examples the model predicts 0.5, which allows every
    URL at the default threshold.
    """
    parsed_df = labelled_df.select("url", "verdict").withColumns(
        extract_host_and_path(sanitize_utf8("url"))
    )
    distinct_df = parsed_df.where("host != '' OR path != ''").drop("url").distinct()
    shuffled_df = distinct_df.orderBy(F.xxhash64("host", "path"), "host", "path")
    allowed_df, blocked_df = (
        shuffled_df.where(F.col("verdict") == verdict).limit(max_examples // 2)
        for verdict in (ALLOW, BLOCK)
    )
    examples = allowed_df.union(blocked_df).toArrow()
    weights = np.zeros((2 * hasher.buckets, 1), np.float32)
    bias = 0.0
    if examples.num_rows:
        features = _extract_features(hasher, examples["host"], examples["path"])
        triplets = [(chunk.rows, chunk.buckets, chunk.counts) for chunk in features]
        rows, buckets, values = map(np.concatenate, zip(*triplets, strict=True))
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        labels = examples["verdict"].to_numpy() == BLOCK
        weights[active_buckets, 0], bias = _fit_logistic_regression(
            SparseCounts(rows, columns, values), labels, penalty, steps
        )
    return UrlModel(hasher, weights, bias)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the columns from :func:`apply_rules` and the model's ``block_probability``.

    If no rule matches, the model sets the ``verdict``; a score equal to ``block_threshold`` is
    allowed. Null and malformed URLs are scored as an empty host and path, and long URLs are not
    truncated. Rows are classified independently, without a shuffle. Existing columns with the same
    name as an output column are overwritten.
    """
    hasher, bias = model.hasher, model.bias
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(hosts: pa.Array, paths: pa.Array) -> Columns:
        log_odds = np.full((len(hosts), 1), bias)
        for features in _extract_features(hasher, hosts, paths):
            features.add_product(broadcast_weights.value, log_odds)
        return [_sigmoid(log_odds[:, 0])]

    annotated_df = apply_rules(pages, rules, url_col)
    scored_df = with_computed_columns(
        annotated_df,
        [annotated_df.host, annotated_df.path],
        score_batch,
        "block_probability double",
    )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))
