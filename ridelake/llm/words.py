"""Tokenize a chunk of texts into flat arrays of words, splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridelake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """A chunk's words, flattened in order. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split non-null texts into words."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_word),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each ``size``-word shingle. A shorter non-empty text yields one."""
        word_counts = self.counts()
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        text_ids = parent_indices(lengths_to_offsets(shingle_counts))
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return text_ids, starts, starts + np.minimum(word_counts, size)[text_ids]

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        lengths = ends - starts
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets(lengths),
                self.values.take(concat_ranges(starts, lengths)),
            ),
            " ",
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute an unsigned 64-bit polynomial rolling hash of each span, using prefix sums over word hashes."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        prefix_sums = np.zeros(len(encoded) + 1, np.uint64)
        np.cumsum(
            word_hashes[encoded.indices.to_numpy()] * _powers(_BASE, len(encoded)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * _powers(_INVERSE_BASE, len(encoded))[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
