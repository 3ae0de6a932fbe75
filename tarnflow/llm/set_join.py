"""Exact Jaccard self-join over the texts or lines of a corpus.

1. The first scan fingerprints each set and counts its tokens. Identical sets are deduplicated, so
   exact duplicates need no comparisons, however many there are.
2. The second scan sorts each set by rarity and shuffles only its prefix to build candidate groups
   (:mod:`tarnflow.llm.prefixes`).
3. Only candidate texts are shuffled to their groups, and large groups are split into tiles. The
   candidates are joined on prefix tokens, filtered and verified (:mod:`tarnflow.llm.set_matching`).

Each step is materialized to shared storage, so an executor loss recomputes at most part of one step.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import RaggedArray, ranges, mix64
from tarnflow.llm.batches import Columns, as_numpy, map_batches, split_batches
from tarnflow.llm.linking import FINGERPRINT_COLUMNS, SUMMARY_SCHEMA, summarise_links
from tarnflow.llm.prefixes import build_candidate_groups, hash_sets
from tarnflow.llm.rarity import (
    COUNTERS,
    count_tokens,
    serialize_counter_pages,
    sort_by_rarity,
    compute_rarity_levels,
)
from tarnflow.llm.set_matching import JaccardThreshold, find_matching_pairs
from tarnflow.llm.shingles import Shingler
from tarnflow.llm.tiles import (
    Tiles,
    between,
    reshuffle_blocks,
    map_tiles,
    with_block_count,
    tile_within_blocks,
    tile_within_groups,
)
from tarnflow.operators.columns import union_all
from tarnflow.operators.graphs import connected_components
from tarnflow.operators.joins import join_skewed, bloom_filter_join
from tarnflow.workspace import materialize, materialize_with_metrics

SETS_PER_BLOCK = 512
TOKENS_PER_BLOCK = 2**17

# Document key: the id, plus a content hash to disambiguate duplicate ids.
DOCUMENT = ["id", "version"]
# Unit key: the document key plus a line number. "Earlier" and "later" refer to this sort order.
UNIT = [*DOCUMENT, "part"]

Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
Report = Callable[[pa.RecordBatch, Matches], Iterable[Columns]]


def _scan(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Emit one fingerprint row per unit, then one row per counter page at the end of each task."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in split_batches(batches):
            tokens, num_units = shingler.tokens(batch["text"])
            sets = tokens.sorted_sets()
            count_tokens(counters, sets)
            doc_keys = batch.select(DOCUMENT).take(
                np.repeat(np.arange(len(num_units)), num_units)
            )
            fingerprint = hash_sets(sets), sets.totals(mix64(sets.values)).view(
                np.int64
            )
            parts = ranges(0, num_units)
            yield [
                *doc_keys.columns,
                *fingerprint,
                sets.lengths,
                parts,
                pa.nulls(len(sets)),
            ]
        pages = serialize_counter_pages(counters)
        yield [*[pa.nulls(len(pages))] * 5, list(pages), list(pages.values())]

    schema = (
        "id long, version int, key long, check long, size long, part int, counts binary"
    )
    return map_batches(texts, scan_partition, schema)


def _reassign_blocks(members: DataFrame) -> DataFrame:
    block_fraction = F.greatest(
        F.lit(1 / SETS_PER_BLOCK), F.col("size") / TOKENS_PER_BLOCK
    )
    return with_block_count(members.drop("blocks"), block_fraction)


def _summarise_matches(sets: pa.RecordBatch, found: Matches) -> Iterator[Columns]:
    yield summarise_links(*as_numpy(sets, "id", "copies"), found)


def _find_later_duplicates(sets: pa.RecordBatch, found: Matches) -> Iterator[Columns]:
    order = np.lexsort(as_numpy(sets, *reversed(UNIT)))
    member = sets["member"].to_numpy()
    rank = np.argsort(order)
    is_duplicate = np.zeros(len(order), bool)
    for left, right, _ in found:
        is_duplicate[
            np.maximum(rank[left], rank[right])[member[left] != member[right]]
        ] = True
    yield sets.select(UNIT).take(order[is_duplicate]).columns


class SetSimilarityJoin:
    """A prepared similarity self-join over a DataFrame of ``id`` (long) and ``text``.

    ``units`` has one row per text or line, with its fingerprint and the ``size`` of its set.
    ``sets`` has one row per distinct set, with its earliest unit and its number of ``copies``.
    Units with no words or a null id have a null fingerprint and are excluded from ``sets``.
    """

    def __init__(self, texts: DataFrame, shingler: Shingler, similarity: float) -> None:
        self._shingler = shingler
        self._threshold = JaccardThreshold(similarity)
        self._texts = texts.select("id", F.hash("text").alias("version"), "text")
        scanned, metrics = materialize_with_metrics(
            _scan(self._texts, shingler), tokens=F.sum("size")
        )
        self._tokens = metrics["tokens"] or 0
        pages = scanned.where("size IS NULL").selectExpr("part AS page", "counts")
        self._levels = texts.sparkSession.sparkContext.broadcast(
            compute_rarity_levels(pages)
        )
        joinable = F.expr("size > 0 AND id IS NOT NULL")
        fingerprint = (
            F.when(joinable, F.col(name)).alias(name) for name in FINGERPRINT_COLUMNS
        )
        self.units = scanned.where("size IS NOT NULL").select(
            *UNIT, *fingerprint, "size"
        )
        aggregates = F.min(F.struct(*UNIT)).alias("earliest"), F.count("*").alias(
            "copies"
        )
        distinct_sets = (
            scanned.where(joinable).groupBy(*FINGERPRINT_COLUMNS).agg(*aggregates)
        )
        self.sets = materialize(
            distinct_sets.select(*FINGERPRINT_COLUMNS, "earliest.*", "copies")
        )

    def _candidates(self) -> DataFrame:
        """Return one row per candidate and group, with its text and its ``earlier`` groups."""
        members = build_candidate_groups(
            self._texts, self._shingler, self._threshold, self._levels, self._tokens
        )
        groups = F.sort_array(F.collect_set(F.struct("group", "blocks"))).alias(
            "groups"
        )
        grouped = (
            _reassign_blocks(members)
            .groupBy("key")
            .agg(groups, F.max("size").alias("size"))
        )
        candidate_sets = grouped.join(self.sets, "key")
        units = F.collect_list(
            F.struct("check", "part", "size", "copies", "groups")
        ).alias("units")
        units_by_doc = materialize(candidate_sets.groupBy(*DOCUMENT).agg(units))
        parts = F.split("text", "\n") if self._shingler.by_line else F.array("text")
        text = "parts[part] AS text"
        earlier_groups = "slice(groups.group, 1, pos) AS earlier"
        return (
            bloom_filter_join(self._texts, units_by_doc, DOCUMENT, "inner")
            .select(*DOCUMENT, "units", parts.alias("parts"))
            .select(*DOCUMENT, "parts", F.inline("units"))
            .select("*", F.posexplode("groups"))
            .selectExpr(
                *UNIT,
                "check AS member",
                "size",
                "copies",
                "col.*",
                text,
                earlier_groups
            )
        )

    def _compare(self, tiled: DataFrame, report_fn: Report, schema: str) -> DataFrame:
        shingler = self._shingler
        threshold = self._threshold
        levels = self._levels

        def compare_tiles(tiles: Tiles) -> Iterable[Columns]:
            sets = sort_by_rarity(shingler.tokens(tiles.rows["text"])[0], levels.value)
            earlier_groups = RaggedArray.from_lists(tiles.rows["earlier"])
            return report_fn(
                tiles.rows,
                find_matching_pairs(
                    sets, tiles.tile, tiles.side, earlier_groups, threshold
                ),
            )

        return map_tiles(tiled, compare_tiles, schema)

    def map_matches(self, report_fn: Report, schema: str) -> DataFrame:
        """Find each matching pair of distinct sets once and build output rows with ``report_fn``.

        ``report_fn`` runs on the executors. It receives a batch of ``sets`` rows and chunks of
        their matches as ``(left row indices, right row indices, similarities)``. A set may appear
        in multiple calls.
        """
        return self._compare(tile_within_groups(self._candidates()), report_fn, schema)

    def link_summaries(self) -> DataFrame:
        """Summarise all matches as input rows for :func:`tarnflow.llm.linking.with_components`."""
        return self.map_matches(_summarise_matches, SUMMARY_SCHEMA)

    def components(self) -> DataFrame:
        """Return the ``node`` and ``component`` ids of each set connected to one with a lower id.

        Sets already known to be connected need no comparison. Large groups of near-duplicates are
        first compared only within blocks, using two block assignments, which connects nearly all
        members. Only those outside a group's largest component are compared with the whole group.
        """

        def build_forest(tiled: DataFrame) -> DataFrame:
            return self._compare(tiled, _summarise_matches, SUMMARY_SCHEMA).select(
                "node", "root"
            )

        in_large_group = F.col("blocks") > 1
        candidates, metrics = materialize_with_metrics(
            self._candidates(), n=F.count_if(in_large_group)
        )
        reshuffled = reshuffle_blocks(candidates.where(in_large_group))
        initial_components = connected_components(
            build_forest(tile_within_blocks(candidates.union(reshuffled)))
        )
        if not metrics["n"]:
            return initial_components
        labels = initial_components.withColumnRenamed("node", "id")
        large_groups = reshuffle_blocks(reshuffled).join(labels, "id", "left")
        large_groups = materialize(
            large_groups.withColumn("component", F.ifnull("component", "id"))
        )
        sizes = large_groups.groupBy("group", "component").count()
        largest = sizes.groupBy("group").agg(
            F.max_by("component", "count").alias("largest")
        )
        with_largest = join_skewed(large_groups, materialize(largest), ["group"])
        outside_largest = materialize(
            _reassign_blocks(with_largest.where("component != largest"))
        )
        in_largest = with_largest.where("component = largest")
        remaining_tiles = between(outside_largest, in_largest).unionByName(
            tile_within_groups(outside_largest)
        )
        return connected_components(
            initial_components.union(build_forest(remaining_tiles))
        )

    def later_matches(self) -> DataFrame:
        """Return the earliest unit of each set that matches an earlier set. Rows may repeat.

        One match is enough to mark a set as a duplicate, so large groups of near-duplicates need no
        all-pairs comparison. Members are first compared within their block. The unmatched ones are
        then reassigned to blocks and compared again, as long as each round halves their number.
        Any that remain are compared with all earlier members of their group.
        """

        def find_duplicates(tiled: DataFrame) -> DataFrame:
            schema = "id long, version int, part int"
            return materialize(self._compare(tiled, _find_later_duplicates, schema))

        in_large_group = F.col("blocks") > 1
        candidates, metrics = materialize_with_metrics(
            self._candidates(), n=F.count_if(in_large_group)
        )
        duplicates = [find_duplicates(tile_within_blocks(candidates))]
        if not metrics["n"]:
            return duplicates[0]
        large_groups = unmatched = candidates.where(in_large_group)
        while True:
            remaining = materialize(unmatched.join(duplicates[-1], UNIT, "left_anti"))
            prev_count = metrics["n"]
            unmatched, metrics = materialize_with_metrics(
                _reassign_blocks(remaining), n=F.count_if(in_large_group)
            )
            if not 0 < metrics["n"] <= prev_count / 2:
                break
            duplicates.append(find_duplicates(tile_within_blocks(unmatched)))
        latest = materialize(
            unmatched.groupBy("group").agg(F.max(F.struct(*UNIT)).alias("latest"))
        )
        earlier = join_skewed(large_groups, latest, ["group"]).where(
            F.struct(*UNIT) < F.col("latest")
        )
        return union_all(
            [*duplicates, find_duplicates(between(unmatched, earlier.drop("latest")))]
        )
