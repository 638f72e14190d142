"""Tokenize a batch of texts into 64-bit word hashes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtally.llm.batches import lengths_to_offsets, values_of
from jobtally.llm.hashing import hash_strings

_PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„…–—"


class Words(NamedTuple):
    """Word hashes for a batch of texts; text ``n`` spans ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, plain: bool = False) -> Words:
    """Split texts on ASCII whitespace and hash each non-empty word.

    If ``plain`` is set, words are first lowercased and stripped of surrounding punctuation.
    """
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts) if plain else texts)
    words = (
        pc.utf8_trim(word_lists.flatten(), _PUNCTUATION)
        if plain
        else word_lists.flatten()
    )
    empty_indices = np.flatnonzero(values_of(pc.binary_length(words)) == 0)
    offsets = lengths_to_offsets(values_of(word_lists.value_lengths()))
    return Words(
        np.delete(hash_strings(words), empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
