"""Candidate generation by prefix filtering, with tokens ordered rarest first.

If a match can lack at most ``d`` of a set's tokens, the ``c + 1`` rarest shared tokens are among
the set's first ``d + c + 1``. When hashed into ``c`` classes, at least two of them share a class.
Sets are therefore joined on pairs of prefix tokens from the same class (Wang et al., "Local
Similarity Search for Unstructured Text", 2016). This has no false negatives, and unlike single
tokens, pairs stay selective as the corpus grows, so few non-matching texts are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
)
from tarnflow.llm.batches import Columns, map_batches, split_batches
from tarnflow.llm.rarity import CROWDED_LEVEL, sort_by_rarity
from tarnflow.llm.set_matching import JaccardThreshold
from tarnflow.llm.shingles import TOKEN_BITS, Shingler
from tarnflow.operators.joins import join_skewed
from tarnflow.workspace import materialize_with_metrics

_POSTINGS_PER_BUCKET = 2**19
_POSTINGS_PER_FLUSH = 2**20
# One (set, token pair) entry. ``largest`` is the maximum size of a set that can match via this
# pair, or 0 for a hot ("crowded") pair. Sizes are clamped to 16 bits, which never drops a match.
_POSTING = np.dtype(
    [("key", "<i8"), ("pair", "<u4"), ("size", "<u2"), ("largest", "<u2")]
)
_MAX_SIZE = 2**16 - 1


def hash_sets(sets: RaggedArray) -> np.ndarray:
    """Hash each set, ignoring token order and rarity levels."""
    return (sets.totals(sets.values) << np.uint64(64 - TOKEN_BITS)).view(np.int64)


def _class_count(sizes: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    """Return the class count for a set's larger matches: a power of two near ``threshold.spare``."""
    return 1 << np.log2(np.maximum(threshold.spare(sizes), 1)).astype(np.int64)


def generate_postings(
    sets: RaggedArray, threshold: JaccardThreshold, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids and postings for each set's prefix token pairs."""
    keys, sizes = hash_sets(sets), sets.lengths
    max_classes = _class_count(sizes, threshold)
    rows = np.unique(keys, return_index=True)[1]
    rows = rows[sizes[rows] > 1]
    # Iterate from the class count of each set's smallest possible match up to its own.
    num_classes = _class_count(threshold.least_size(sizes[rows]), threshold)
    prev_len = 0 * rows
    while len(rows):
        prefix_len = np.minimum(
            threshold.spare(sizes[rows]) + num_classes + 1, sizes[rows]
        )
        prefix = sets.take(rows, prefix_len)
        class_id = prefix.values.view(np.int64) & prefix.spread(num_classes - 1)
        class_id += prefix.spread(lengths_to_offsets(num_classes)[:-1])
        by_class = np.sort(class_id << 32 | np.arange(len(class_id)))
        classes = RaggedArray(
            by_class & (2**32 - 1), run_offsets(changes(by_class >> 32))
        )
        prefix_row = prefix.owners()
        num_pairs = classes.positions() * (
            classes.values >= (prefix.offsets[:-1] + prev_len)[prefix_row]
        )
        tokens = prefix.values[classes.values]
        first = tokens[ranges(classes.spread(classes.offsets[:-1]), num_pairs)]
        second = np.repeat(tokens, num_pairs)
        row = np.repeat(rows[prefix_row], num_pairs)
        pair_hash = mix64(first * GOLDEN_RATIO_64 + second)
        size = sizes[row]

        # Before the end of their first common pair, two sets share at most one token per class.
        for_smaller_only = (first ^ second).view(np.int64) & (max_classes[row] - 1) != 0
        position = np.repeat(classes.values - prefix.offsets[prefix_row], num_pairs)
        min_unmatched = np.maximum(position - (max_classes[row] >> for_smaller_only), 0)
        max_match_size = threshold.largest_match(size, size - min_unmatched)
        np.minimum(max_match_size, size - 1, out=max_match_size, where=for_smaller_only)
        hot_indices = np.flatnonzero(first >> np.uint64(TOKEN_BITS) == CROWDED_LEVEL)
        max_match_size[hot_indices] = 0

        postings = np.empty(len(pair_hash), _POSTING)
        postings["key"], postings["pair"] = keys[row], pair_hash
        postings["size"], postings["largest"] = np.minimum(
            [size, max_match_size], _MAX_SIZE
        )
        bucket_hash = (pair_hash >> np.uint64(32)).astype(np.uint32)
        bucket_hash[hot_indices] += hot_indices.astype(np.uint32)
        yield (bucket_hash % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        ), postings

        has_more = num_classes < max_classes[rows]
        rows = rows[has_more]
        num_classes = 2 * num_classes[has_more]
        prev_len = prefix_len[has_more]


def _pack_postings(chunks: list[tuple[np.ndarray, ...]]) -> Columns:
    """Pack postings into one row per bucket to avoid the overhead of a Spark row per posting."""
    bucket, postings = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(changes(bucket[order]))
    return [
        bucket[order[offsets[:-1]]],
        RaggedArray(postings.take(order), offsets).to_bytes(),
    ]


def shared_pairs(bucket: pa.Table) -> pa.Table:
    """Group sets that share a token pair and could match, using their minimum key as the group id.

    Applies the length and positional filters. Near-duplicates share most of their pairs, so each
    one ends up in only a few groups.
    """
    postings = np.frombuffer(b"".join(bucket["postings"].to_pylist()), _POSTING)
    hot_postings, postings = (
        postings[postings["largest"] == 0],
        postings[postings["largest"] > 0],
    )

    def sort_key(field: str) -> np.ndarray:
        return postings["pair"].astype(np.int64) << 16 | postings[field]

    # Sort by pair and size, and start a new run at each set too large to match any preceding one.
    postings = postings.take(np.argsort(sort_key("size")))
    is_start = (
        sort_key("size")
        > np.append(-1, np.maximum.accumulate(sort_key("largest")))[:-1]
    )
    runs = RaggedArray(postings, run_offsets(is_start))
    runs = runs.where(
        is_start | (postings["largest"] >= runs.spread(postings["size"][is_start]))
    )
    min_keys = np.minimum.reduceat(runs.values["key"], runs.offsets[:-1])
    shared = np.flatnonzero(
        min_keys < np.maximum.reduceat(runs.values["key"], runs.offsets[:-1])
    )
    runs = runs.take(shared)
    members = np.concatenate([runs.values, hot_postings])
    return pa.table(
        {
            "group": np.concatenate(
                [runs.spread(min_keys[shared]), hot_postings["pair"]]
            ),
            "key": members["key"].copy(),
            "size": members["size"].astype(np.int64),
            "crowded": members["largest"] == 0,
        }
    )


def build_candidate_groups(
    texts: DataFrame,
    shingler: Shingler,
    threshold: JaccardThreshold,
    levels: Broadcast,
    num_tokens: int,
) -> DataFrame:
    """Return ``(group, key, size)`` rows such that any two distinct matching sets share a group.

    ``num_tokens`` is the total size of all sets and determines the number of buckets.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        4 * num_partitions,
        math.ceil(3 * threshold.spare(num_tokens) / _POSTINGS_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in split_batches(batches):
            sets = sort_by_rarity(shingler.tokens(batch["text"])[0], levels.value)
            buffer.extend(generate_postings(sets, threshold, num_buckets))
            if sum(len(postings) for _, postings in buffer) >= _POSTINGS_PER_FLUSH:
                yield _pack_postings(buffer)
                buffer = []
        if buffer:
            yield _pack_postings(buffer)

    packed = map_batches(
        texts.select("text"), emit_postings, "bucket int, postings binary"
    )
    schema = "group long, key long, size long, crowded boolean"
    members = packed.groupBy("bucket").applyInArrow(shared_pairs, schema)
    members, metrics = materialize_with_metrics(
        members.distinct(), crowded=F.count_if("crowded")
    )
    if not metrics["crowded"]:
        return members.drop("crowded")
    # Hot pairs were salted across all buckets, so their minimum keys need a separate aggregation.
    hot_members = members.where("crowded")
    min_keys = hot_members.groupBy("group").agg(F.min("key").alias("lowest"))
    regrouped = join_skewed(hot_members, min_keys, ["group"]).select(
        "lowest", "key", "size"
    )
    return members.where("NOT crowded").drop("crowded").union(regrouped).distinct()
