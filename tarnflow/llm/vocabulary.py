"""A byte-level BPE vocabulary, with merges vectorized over contiguous rank arrays."""

import base64
import heapq
import json
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnflow.llm.arrays import GOLDEN_RATIO_64, RaggedArray
from tarnflow.llm.pieces import character_classes, split_words

DEFAULT_FILE = "byte_bpe_50k.json"
# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 64
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. A merge's rank is its index; the lowest rank is applied first."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray
    # Indexed by rank: the input id pair packed into one integer, and the resulting token id. The
    # last rank is a sentinel for pairs that do not merge.
    merge_pairs: np.ndarray
    merged_ids: np.ndarray
    # An open-addressing hash table from a pair to its rank.
    rank_slots: np.ndarray

    @property
    def no_merge(self) -> int:
        """The sentinel rank for adjacent tokens that have no merge rule."""
        return len(self.merge_pairs) - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of adjacent token ids."""
        keys = _encode_pairs(left, right).ravel()
        slot = _hash_to_slots(keys, len(self.rank_slots))
        rank = self.rank_slots[slot]
        collisions = np.flatnonzero(
            (self.merge_pairs[rank] != keys) & (rank != self.no_merge)
        )
        while len(collisions):
            slot[collisions] += 1
            probed = rank[collisions] = self.rank_slots.take(
                slot[collisions], mode="wrap"
            )
            collisions = collisions[
                (self.merge_pairs[probed] != keys[collisions])
                & (probed != self.no_merge)
            ]
        return rank.reshape(left.shape)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text as token ids. Each distinct word is encoded only once."""
        words = split_words(texts, self.classes, self.special_ids)
        dict_encoded = words.to_bytes().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < len(self.token_bytes))
        ids = ids if is_known.all() else ids.where(is_known)
        tokens = RaggedArray.from_bytes(
            self.token_bytes.take(ids.values.astype(np.int32))
        )
        raw_texts = (
            RaggedArray(tokens.values, tokens.offsets[ids.offsets])
            .to_bytes()
            .to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _encode_words(self, distinct_words: pa.Array) -> RaggedArray:
        words = RaggedArray.from_bytes(distinct_words)
        starts = words.offsets[:-1]
        lengths = words.lengths
        byte_ids = self.byte_ids[words.values]
        # Write each word's ids starting at its byte offset, then drop the unused slots at the end.
        ids = np.full(len(byte_ids), _NO_TOKEN, np.int32)
        for literal, special_id in self.special_ids.items():
            if (word_idx := pc.index(distinct_words, literal).as_py()) >= 0:
                ids[starts[word_idx]], lengths[word_idx] = special_id, 0
        is_long = lengths > SHORT_WORD_BYTES
        self._merge_short(byte_ids, starts[~is_long], lengths[~is_long], ids)
        if is_long.any():
            rank_by_pair = {
                pair: rank for rank, pair in enumerate(self.merge_pairs.tolist())
            }
            for start, length in zip(starts[is_long], lengths[is_long], strict=True):
                merged = self._merge_long(
                    byte_ids[start : start + length].tolist(), rank_by_pair
                )
                ids[start : start + len(merged)] = merged
        return RaggedArray(ids, words.offsets).where(ids != _NO_TOKEN)

    def _merge_short(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply BPE merges to many words at once, with a row of tokens and pair ranks per word.

        Each iteration merges the lowest-ranked pair in each row and updates the adjacent ranks.
        Every remaining row is then one token shorter, so words of that length join the batch.
        """
        max_length = int(lengths.max(initial=1))
        offsets = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 0, -1):
            new_offsets = starts[lengths == width]
            new_tokens = byte_ids[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, new_tokens])
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_rank != self.no_merge
            out[offsets[~can_merge, None] + np.arange(width)] = tokens[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            offsets = offsets[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = self.merged_ids[min_rank[can_merge]]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = merged
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                left = boundary[rows]
                ranks[rows, left] = self.ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )
        out[offsets] = tokens[:, 0]

    def _merge_long(self, tokens: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply BPE merges to one long word, using a doubly linked list and a min-heap of pairs."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] == _NO_TOKEN or next_pos[pos] == end:
                return None
            return rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self.merged_ids[rank]), _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token != _NO_TOKEN]


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slots(pairs: np.ndarray, num_slots: int) -> np.ndarray:
    return (
        pairs.view(np.uint64) * GOLDEN_RATIO_64
        >> np.uint64(65 - num_slots.bit_length())
    ).view(np.int64)


def _build_rank_table(pairs: np.ndarray) -> np.ndarray:
    """Build a linear-probing hash table of pair ranks, with ``len(pairs)`` marking empty slots."""
    empty_marker = len(pairs)
    slots = [empty_marker] * (8 << empty_marker.bit_length())
    for rank, slot in enumerate(_hash_to_slots(pairs, len(slots)).tolist()):
        while slots[slot] != empty_marker:
            slot = (slot + 1) % len(slots)
        slots[slot] = rank
    return np.array(slots, np.int32)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary file character: itself if visible, else U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _validate_byte_level_bpe(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")


def _build_vocabulary(
    ids: Mapping[bytes, int],
    merges: Iterable[tuple[bytes, bytes]],
    special_tokens: Mapping[str, int],
) -> Vocabulary:
    special_ids = {
        literal.encode(): token_id for literal, token_id in special_tokens.items()
    }
    id_to_token = {
        token_id: token for token, token_id in (*ids.items(), *special_ids.items())
    }
    triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
    left_ids, right_ids, merged_ids = np.array(triples, np.int32).reshape(-1, 3).T
    pairs = _encode_pairs(left_ids, right_ids)
    return Vocabulary(
        token_bytes=pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        ),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        special_ids=special_ids,
        classes=character_classes(),
        merge_pairs=np.append(pairs, _NO_TOKEN),
        merged_ids=np.ascontiguousarray(merged_ids),
        rank_slots=_build_rank_table(pairs),
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )
    _validate_byte_level_bpe(spec)
    byte_decoder = {ord(char): byte for byte, char in enumerate(_bytes_to_unicode())}
    ids = spec["model"]["vocab"]
    token_bytes = {
        token: token.translate(byte_decoder).encode("latin-1") for token in ids
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return _build_vocabulary(
        {token_bytes[token]: token_id for token, token_id in ids.items()},
        ((token_bytes[left], token_bytes[right]) for left, right in merges),
        {token["content"]: token["id"] for token in spec["added_tokens"]},
    )


def load_rank_file(
    path: str, special_tokens: Mapping[str, int] | None = None
) -> Vocabulary:
    """Load a ``.tiktoken`` file, where each line holds a base64 token and its rank (also its id).

    The file lists no merges: any two tokens that concatenate to a third merge at that token's rank.
    It also omits the special tokens and the pre-tokenization pattern, which must match the one in
    :mod:`tarnflow.llm.pieces`.
    """
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    sorted_tokens = sorted(ids, key=ids.get)
    splits = (
        (token[:pos], token[pos:])
        for token in sorted_tokens
        for pos in range(1, len(token))
    )
    return _build_vocabulary(
        ids,
        (pair for pair in splits if pair[0] in ids and pair[1] in ids),
        special_tokens or {},
    )
