"""Test MinHash similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest

from ridelake.llm.minhash import MinHash
from ridelake.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    generate_text,
    split_words,
)


def jaccard(left, right):
    left, right = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(split_words, (left, right))
    )
    return len(left & right) / len(left | right)


def likeness(spark, pairs, minhash=MinHash()):
    texts = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints = texts.select(
        *(minhash.fingerprint(name).alias(name) for name in "ab")
    )
    return np.array(
        [
            value
            for (value,) in fingerprints.select(minhash.likeness("a", "b")).collect()
        ]
    )


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [8, 40, 3000])
def test_estimates_are_unbiased_regardless_of_bin_occupancy(spark, words, bits):
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * 3 // 4)} {generate_text(n + 1000, words // 4)}",
        )
        for n in range(100)
    ]
    errors = likeness(spark, pairs, MinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.07 if bits == 1 else 0.045)


def test_distinct_single_word_texts_have_low_similarity(spark):
    assert likeness(spark, [(f"a{n}", f"b{n}") for n in range(200)]).max() < 0.1


def test_similarity_of_equivalent_and_blank_texts(spark):
    pairs = [
        ("A  b\nc", "a B c"),
        (None, ""),
        (" ", None),
        ("", "word"),
        (generate_text(1, 99), None),
    ]
    assert likeness(spark, pairs).tolist() == [1, 1, 1, 0, 0]


def test_fingerprints_are_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        sort_rows(
            corpus(spark, EDGE_CASE_ROWS, partitions)
            .select("doc_id", MinHash().fingerprint("text"))
            .collect()
        )
        for partitions in (1, 16)
    )
    assert single_partition_rows == multi_partition_rows and {
        len(fingerprint) for _, fingerprint in single_partition_rows
    } == {16}


def test_handles_null_fingerprints_and_empty_input_and_rejects_invalid_size(spark):
    fingerprints = create_local_dataframe(
        spark, [(None, [1] * 16)], "a array<long>, b array<long>"
    )
    assert fingerprints.select(MinHash().likeness("a", "b")).first()[0] is None
    assert corpus(spark, []).select(MinHash().fingerprint("text")).collect() == []
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHash(bins=10)
