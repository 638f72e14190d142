"""Pre-tokenization: split a batch of texts into the words within which BPE merges bytes."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobtally.llm.batches import build_list_array, lengths_to_offsets, values_of

# The split pattern used to train the public byte-level vocabularies of about 50,000 tokens.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [branch for branch in WORD_PATTERN.split("|") if branch.startswith("'")]
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def split_texts(pattern: regex.Pattern, texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text. ``texts`` must not contain nulls.

    Matches of :data:`WORD_PATTERN` are contiguous, so they are computed as byte offsets without
    allocating a Python object per match.
    """
    if pattern.pattern != WORD_PATTERN:
        # By default the matcher would release the GIL for every word.
        matches = [pattern.findall(text, concurrent=False) for text in values_of(texts)]
        return pa.array(matches, pa.list_(pa.string()))
    data = b"".join(values_of(texts.cast(pa.binary())))
    # Mark the bytes that start a UTF-8 character, then keep only those that also start a word.
    is_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start[is_start] = _find_word_boundaries(
        data.decode(), lengths_to_offsets(values_of(pc.utf8_length(texts)))
    )
    offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    text_offsets = lengths_to_offsets(values_of(pc.binary_length(texts)))
    return build_list_array(words, np.diff(np.searchsorted(offsets, text_offsets)))


def _find_word_boundaries(joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return a per-character mask of word starts in concatenated texts, plus a trailing True."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points()[code_points]
    same_text = np.ones(len(code_points) + 1, bool)
    same_text[text_offsets] = False
    is_boundary = ~same_text
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK) & is_boundary[1:-1] & same_text[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction[1:], start=1):
            matches = matches[same_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return is_boundary


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character class, as defined by the split pattern."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
