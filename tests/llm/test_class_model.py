"""Test the class-based language model against reference calculations and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import class_model, queries
from ridelake.llm.class_model import END, ModelConfig
from tests.llm.support import EDGE_CASE_ROWS, corpus, fold_case, split_words

SMALL_SHAPE = ModelConfig(classes=4, ending_units=16, listed_words=20)
PARTS_OF_SPEECH = [
    ["the", "a", "my", "her"],
    ["cat", "dog", "hen", "fox"],
    ["runs", "sits", "eats", "hides"],
]


def tokenize(text):
    return [*split_words(fold_case(text)), END]


def get_word_classes(model, words):
    known_classes = dict(model.words.select("word", "word_class").collect())
    suffix_classes = model.classes.of_endings[
        class_model._suffix_buckets(pa.array(words), model.classes.frequent.shape)
    ]
    return [
        known_classes.get(word, fallback)
        for word, fallback in zip(words, suffix_classes.tolist(), strict=True)
    ]


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 4))
        for n in range(300)
    ]
    return class_model.train(corpus(spark, rows), SMALL_SHAPE)


def test_exchange_clustering_recovers_parts_of_speech(grammar_model):
    class_sets = [
        set(get_word_classes(grammar_model, words)) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, class_sets)) == [[1], [2], [3]]


@pytest.mark.parametrize("listed_words", [2048, ModelConfig().listed_words])
def test_rare_words_with_same_suffix_are_classified_by_context(spark, listed_words):
    # These synthetic words fall into two classes that can only be distinguished by context.
    labels = random.Random(0).choices([0, 1], k=3000)
    templates = ["the {:04}-ing sleeps", "we keep {:04}-ing daily"]
    train_rows = [(n, templates[label].format(n)) for n, label in enumerate(labels)]
    swapped_rows = [
        (-1 - n, templates[1 - label].format(n)) for n, label in enumerate(labels)
    ]
    model = class_model.train(
        corpus(spark, train_rows * 3), ModelConfig(listed_words=listed_words)
    )
    scores = dict(
        class_model.score(corpus(spark, train_rows + swapped_rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert sum(scores[n] > scores[-1 - n] + 2 for n in range(len(labels))) == len(
        labels
    )


def test_word_classes_stay_distinct_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(class_model, "parts_for", lambda tokens: 5)
    rows = [(n, f"the noun{n} sleeps and we verb{n} daily") for n in range(400)]
    model = class_model.train(corpus(spark, rows), ModelConfig(listed_words=20))
    noun_classes, verb_classes = (
        set(get_word_classes(model, [f"{prefix}{n}" for n in range(400)]))
        for prefix in ("noun", "verb")
    )
    assert (
        model.words.count() == model.distinct_tokens == 806
        and not noun_classes & verb_classes
    )


def test_shuffled_and_unknown_words_increase_perplexity(spark, grammar_model):
    docs = corpus(
        spark,
        enumerate(
            ["my fox eats a hen sits", "eats my sits hen a fox", "qq ww ee rr tt yy"]
        ),
    )
    grammatical, shuffled, unknown = (
        row.perplexity
        for row in sorted(class_model.score(docs, grammar_model).collect())
    )
    assert grammatical < 6 and 10 * grammatical < shuffled < unknown


def test_edge_case_scores_match_reference_formula(spark):
    train_rows = EDGE_CASE_ROWS[3:-3]
    model = class_model.train(corpus(spark, train_rows), SMALL_SHAPE)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert dict(model.vocabulary.collect()) == counts
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    class_totals = Counter(dict.fromkeys(range(1, SMALL_SHAPE.classes), 0.5))
    for word, word_class in zip(
        counts, get_word_classes(model, list(counts)), strict=True
    ):
        class_totals[word_class] += counts[word] + 0.5
    assert np.allclose(model.classes.transitions.sum(axis=-1), 1)

    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = tokenize(text)
        class_ids = [0, 0, *get_word_classes(model, tokens)]
        unigram_probs = [
            (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for token in tokens
        ]
        model_probs = [
            model.classes.transitions[*class_ids[i : i + 3]]
            * (counts[token] + 0.5)
            / class_totals[class_ids[i + 2]]
            for i, token in enumerate(tokens)
        ]
        log_likelihoods = (
            sum(map(math.log10, probs)) for probs in (unigram_probs, model_probs)
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                *log_likelihoods,
            )
        )
    actual = (
        class_model.score(corpus(spark, EDGE_CASE_ROWS), model)
        .drop("perplexity")
        .collect()
    )
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert tuple(actual_row) == pytest.approx(expected_row)


def test_train_and_score_handle_empty_input(spark, grammar_model):
    assert class_model.score(corpus(spark, []), grammar_model).count() == 0
    empty_model = class_model.train(corpus(spark, []), SMALL_SHAPE)
    (row,) = class_model.score(corpus(spark, [(1, "new words")]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.perplexity) == (
        3,
        0,
        pytest.approx(SMALL_SHAPE.classes),
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.class_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    train = scores[~scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} and train.n_known.equals(
        train.n_tokens
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1
