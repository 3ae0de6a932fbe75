r"""Pre-tokenization of text into words for byte-level BPE.

The splits match the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, and are computed
for a whole batch at once by comparing the classes of adjacent characters.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tarnflow.llm.arrays import RaggedArray, changes, ranges, run_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
# Contraction suffixes, which stay attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode has letters, numbers and spaces only in its first four planes.
_SCRIPT_POINTS = 4 * 2**16


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the Unicode version of ``tokenizers``."""
    all_chars = (
        np.arange(_SCRIPT_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            all_chars
        )
        for _, (start, stop) in matches:
            class_table[start:stop] = char_class
    return class_table


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def _find_literals(texts: RaggedArray, literals: Iterable[bytes]) -> np.ndarray:
    """Find the byte spans of the literals within each text, using leftmost-longest matching."""
    content = texts.values.tobytes()
    present_literals = sorted(
        (item for item in literals if item in content), key=len, reverse=True
    )
    spans = []
    if present_literals:
        pattern = re.compile(b"|".join(map(re.escape, present_literals)))
        for start, stop in pairwise(texts.offsets.tolist()):
            spans.extend(
                match.span() for match in pattern.finditer(content, start, stop)
            )
    return np.array(spans, np.int64).reshape(-1, 2)


def _word_start_mask(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus an end sentinel. ``is_boundary`` marks forced splits."""
    is_start = np.append(changes(char_classes), True)
    last_space_idx = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[last_space_idx] = True
    is_start[last_space_idx + 1] = code_points[last_space_idx] != ord(" ")
    is_start |= is_boundary

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def split_words(
    texts: RaggedArray, class_table: np.ndarray, literals: Iterable[bytes]
) -> RaggedArray:
    """Split valid UTF-8 ``texts`` into one row of bytes per word. Each literal is a single word."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = run_offsets(utf8_start_mask(texts.values))
    literal_starts, literal_ends = np.searchsorted(
        byte_offsets, _find_literals(texts, literals)
    ).T
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[
        np.concatenate(
            [np.searchsorted(byte_offsets, texts.offsets), literal_starts, literal_ends]
        )
    ] = True
    is_start = _word_start_mask(code_points, class_table.take(code_points), is_boundary)
    is_start[ranges(literal_starts + 1, literal_ends - literal_starts - 1)] = False
    return RaggedArray(texts.values, byte_offsets[np.flatnonzero(is_start)])
