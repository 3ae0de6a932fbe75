"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tarnflow.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``records``."""
    return create_local_dataframe(spark, records, schema)


def shingles(text: str | None, ngram_size: int) -> set[tuple]:
    """Return the distinct word n-grams, or the whole sequence if shorter than ``ngram_size``."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - ngram_size + 1, 1)) if words else ()
    return {tuple(words[start : start + ngram_size]) for start in starts}


def is_similar(left: set, right: set, threshold: float) -> bool:
    """Return whether two non-empty sets meet the Jaccard threshold, using exact arithmetic."""
    overlap = len(left & right)
    return overlap > 0 and Fraction(overlap, len(left | right)) >= Fraction(
        str(threshold)
    )


def degrees_and_components(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to its degree and the minimum node ID in its connected component."""
    degrees = dict.fromkeys(nodes, 0)
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in nodes}


def generate_near_duplicate_texts(
    seed: int, count: int, max_words: int, vocab_size: int
) -> list[str]:
    """Generate mostly near-duplicate texts so that many pairs fall near a similarity threshold."""
    rng, texts = random.Random(seed), []

    def sample_word() -> str:
        return f"w{int(vocab_size ** rng.random())}"

    for _ in range(count):
        if texts and rng.random() < 0.8:
            words = rng.choice(texts).copy()
            for _ in range(rng.randint(0, 1 + len(words) // 12)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = [sample_word()][
                    : rng.randint(0, 1)
                ]
        else:
            words = [sample_word() for _ in range(int(max_words ** rng.random()))]
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]
