"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and Zhang, "One
Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low-order
bits of each bin are stored, and similarity estimates correct for the resulting collisions (Li and König,
"b-Bit Minwise Hashing", 2010). No shuffle is required.

Fingerprints are computed as a column from the full text alone, regardless of length, so ids, duplicate rows, other
columns and empty tables need no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.arrays import matrix_to_list_array, mix64
from ridelake.llm.documents import map_texts
from ridelake.llm.words import Words

_PROBE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are only comparable within one configuration, and default to 128 bytes."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bins < 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "shingles need words, and bins of 1, 2, 4, 8 or 16 bits must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the MinHash signature of a text's word shingles, packed into an array of 64-bit integers.

        ASCII case, whitespace differences and duplicate shingles are ignored. A text shorter than ``shingle_words``
        forms a single shingle. A null text or one with no words has an all-zero fingerprint.
        """
        return map_texts(text, self._fingerprints, "array<long>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two fingerprints' shingle sets, from 0 to 1.

        A text with no words scores 1 against another such text and 0 against all others. Null input returns null.
        """
        num_mismatches = F.aggregate(
            F.zip_with(left, right, self._differing_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        only_one_empty = F.forall(left, lambda word: word == 0) != F.forall(
            right, lambda word: word == 0
        )
        return F.when(only_one_empty | (estimate < 0), 0.0).otherwise(estimate)

    def _differing_bins(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        for power in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, 1 << power))
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(
            np.int64
        )
        return F.bit_count(diff_bits.bitwiseAND(F.lit(int(low_bit_mask))))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts))
        row_indices, starts, ends = words.shingles(self.shingle_words)
        hashes = words.hashes(starts, ends)
        slots = row_indices * self.bins + self._bin_of(hashes)
        min_hashes = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, slots, hashes)
        is_filled = np.bincount(slots, minlength=len(min_hashes)) > 0
        has_words = words.counts() > 0
        self._densify(
            min_hashes,
            is_filled,
            np.flatnonzero(~is_filled & np.repeat(has_words, self.bins)),
        )

        # Salt by bin so that collisions stay independent when densification copies one hash into many bins.
        salted = mix64(
            min_hashes.reshape(-1, self.bins) + np.arange(self.bins, dtype=np.uint64)
        )
        low_bits = (salted & ((1 << self.bits) - 1)) * has_words[:, None]
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(len(texts), -1, len(shifts)) << shifts, axis=2
        )
        return matrix_to_list_array(packed.view(np.int64))

    def _densify(
        self, min_hashes: np.ndarray, is_filled: np.ndarray, empty_slots: np.ndarray
    ) -> None:
        """Fill ``empty_slots`` in place. A bin's probe sequence depends only on its index, so all texts share it."""
        num_attempts = 0
        while len(empty_slots):
            attempts = (
                np.arange(
                    num_attempts,
                    num_attempts + max(1, _PROBE_BATCH_SIZE // len(empty_slots)),
                )
                + 1
            )
            bins = empty_slots % self.bins
            probes = self._bin_of(
                mix64((attempts * self.bins + bins[:, None]).view(np.uint64))
            )
            candidate_slots = (empty_slots - bins)[:, None] + probes
            source_slots = candidate_slots[
                np.arange(len(empty_slots)), is_filled[candidate_slots].argmax(axis=1)
            ]
            found = is_filled[source_slots]
            min_hashes[empty_slots[found]] = min_hashes[source_slots[found]]
            empty_slots = empty_slots[~found]
            num_attempts = attempts[-1]

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)
