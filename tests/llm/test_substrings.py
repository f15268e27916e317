"""Test repeated substring removal against a brute-force n-gram count."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from ridelake.llm import substrings
from ridelake.llm.substrings import remove_repeats
from ridelake.llm.suffix_tree import Anchors, find_anchored_repeats
from ridelake.llm.words import Words
from ridelake.session import override_conf
from ridelake.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    generate_text,
    split_words,
)


def find_duplicate_word_positions(texts, window):
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_matches_brute_force(spark, rows, window=35, **options):
    texts = [split_words(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(duplicate_positions),
            " ".join(
                word for i, word in enumerate(words) if i not in duplicate_positions
            ),
        )
        for (doc_id, _), words, duplicate_positions in zip(
            rows, texts, find_duplicate_word_positions(texts, window), strict=True
        )
    ]
    actual = (
        remove_repeats(corpus(spark, rows), window, **options).drop("repeats").collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_tree_finds_all_repeats_with_small_vocabulary(seed):
    rng = random.Random(seed)
    window = rng.randint(1, 12)
    texts = [
        rng.choices("abc"[: 1 + seed % 3], k=length)
        for length in (60, 0, 3, window, 45, 30)
    ]
    words = Words.split(pa.array(map(" ".join, texts)))
    anchors = Anchors.choose(words, window, rng.randint(1, window))
    spans = Words.split(words.joined(anchors.starts, anchors.ends))
    duplicate_positions = [set() for _ in texts]
    for anchor_idx, start, end in zip(
        *find_anchored_repeats(spans, anchors.positions - anchors.starts, window),
        strict=True,
    ):
        offset = anchors.starts[anchor_idx] - words.bounds[anchors.owners[anchor_idx]]
        duplicate_positions[anchors.owners[anchor_idx]].update(
            range(start + offset, end + offset)
        )
    assert duplicate_positions == find_duplicate_word_positions(texts, window)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS)


def test_repeats_are_maximal_and_at_least_window_length(spark):
    short = generate_text(1, 34)
    exact = generate_text(2, 35)
    long = generate_text(3, 80)
    rows = [
        (1, f"a {short} b {exact} c {long}"),
        (2, f"{long}\nd\t{exact} e {short}"),
        (3, exact.upper()),
    ]
    repeats = {
        row.doc_id: [*map(tuple, row.repeats)]
        for row in remove_repeats(corpus(spark, rows)).collect()
    }
    assert repeats == {1: [(36, 71), (72, 152)], 2: [(0, 80), (81, 116)], 3: []}


@pytest.mark.parametrize("subtree_suffixes", [1, 6])
def test_splitting_skewed_prefixes_preserves_results(spark, subtree_suffixes):
    boilerplate = generate_text(1, 28)
    passage = generate_text(2, 70)
    rows = [
        (
            n,
            f"{generate_text(100 + n, 12, 2)} {boilerplate} {generate_text(200 + n, 12, 2)} {passage * (n % 2)}",
        )
        for n in range(40)
    ]
    rows += [
        (50, "la " * 90),
        (51, "la di " * 17 + "la"),
        (52, generate_text(5, 90)),
        (53, generate_text(5, 60)),
    ]
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert_matches_brute_force(spark, rows, subtree_suffixes=subtree_suffixes)


def test_removes_periodic_repeats_within_and_across_documents(spark):
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 40),
                    *[generate_text(100 + n, n)] * (80 // n),
                    generate_text(200 + n, 40),
                ]
            ),
        )
        for n in range(1, 41)
    ]
    rows += [(100 + n, f"x{n} " * n) for n in (34, 35, 36, 37)]
    rows += [
        (200, "la " * 20_000),
        (201, f"before {'la ' * 35} after"),
        (202, f"{'ha ' * 10} ho " * 30),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("with_words", [False, True])
def test_long_periodic_run_emits_few_suffixes(with_words):
    passages = pa.record_batch(
        {"row_key": [1], "start": [0], "text": ["la " * 100_000]}
    )
    batches = list(substrings._extract_suffixes(iter([passages]), 35, 8, with_words))
    assert sum(len(batch["start"]) for batch in batches) < 20
    assert batches[-1]["end"][-1] + batches[-1]["looped"][-1] == 100_000


def test_handles_window_shorter_than_initial_prefix(spark):
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, 30, 6)) for n in range(10)],
        window=4,
        subtree_suffixes=2,
    )


def test_duplicate_spans_from_one_row_are_spread_across_salted_groups(spark):
    constant_exprs = [
        "1 AS row_key",
        "0 AS start",
        "35 AS end",
        "7L AS prefix",
        "'a stretch' AS text",
    ]
    suffixes = materialize(spark.range(5000).selectExpr(*constant_exprs))
    deduplicated_df = substrings._deduplicate_spans(
        suffixes, substrings._frequent_prefixes(suffixes, 100), 100
    )
    group_sizes = [
        row.copies for row in deduplicated_df.dropna(subset="text").collect()
    ]
    assert sum(group_sizes) == 5000 and max(group_sizes) < 200


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).count() == 0
