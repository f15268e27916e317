"""Test that raking meets all feasible marginal targets and that sampling follows the calibrated probabilities."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import mixing, queries
from ridelake.llm.mixing import Margin
from ridelake.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, split_words
from tests.support import get_physical_plan

TARGETS = [
    {"web": 0.3, "books": 0.5, None: 0.2},
    {"en": 0.6, "de": 0.4},
    {"law": 0.25, "art": 0.75},
]
TOKEN_COUNTS = {
    cell: random.Random(repr(cell)).randint(500, 3000)
    for cell in itertools.product(*TARGETS)
}


def get_calibrated_probabilities(spark, token_counts, targets, fraction, **options):
    docs = create_local_dataframe(
        spark,
        [(list(cell), count) for cell, count in token_counts.items()],
        "key array<string>, n long",
    )
    margins = [
        Margin(F.col("key")[index], weights) for index, weights in enumerate(targets)
    ]
    cells = mixing.calibrate(docs, margins, F.col("n"), fraction, **options)
    return {tuple(row.cell): row.probability for row in cells.collect()}


def compute_reference_raking(token_counts, targets, fraction):
    mass = dict(token_counts)
    for index, weights in [*enumerate(targets)] * 100:
        totals = Counter()
        for cell, value in mass.items():
            totals[cell[index]] += value
        mass = {
            cell: value * weights[cell[index]] / totals[cell[index]]
            for cell, value in mass.items()
        }
    return {
        cell: mass[cell] * fraction * sum(token_counts.values()) / token_counts[cell]
        for cell in token_counts
    }


@pytest.mark.parametrize("cells_per_task", [mixing.CELLS_PER_TASK, 1])
def test_probabilities_match_reference_raking(spark, cells_per_task):
    probabilities = get_calibrated_probabilities(
        spark, TOKEN_COUNTS, TARGETS, 0.2, cells_per_task=cells_per_task
    )
    assert probabilities == pytest.approx(
        compute_reference_raking(TOKEN_COUNTS, TARGETS, 0.2), abs=1e-4
    )


def test_other_cells_compensate_for_saturated_cell(spark):
    token_counts = {("a", "x"): 10, ("a", "y"): 600, ("b", "x"): 600, ("b", "y"): 2790}
    probabilities = get_calibrated_probabilities(
        spark, token_counts, [{"a": 1, "b": 1}, {"x": 1, "y": 1}], 0.25
    )
    assert probabilities["a", "x"] == 1
    assert [
        probabilities[cell] * token_counts[cell] for cell in token_counts
    ] == pytest.approx([10, 490, 490, 10], abs=15)


def test_rare_values_are_fully_sampled_and_unlisted_values_are_dropped(spark):
    token_counts = {("rare",): 10, ("common",): 900, ("spam",): 90, ("void",): None}
    probabilities = get_calibrated_probabilities(
        spark, token_counts, [{"rare": 1, "common": 1, "absent": 5}], 0.5
    )
    assert probabilities == pytest.approx(
        {("rare",): 1, ("common",): 250 / 900, ("spam",): 0, ("void",): 0}
    )


def test_sample_matches_target_mix_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 7)) AS text",
        "if(id % 5 = 0, 'books', 'web') AS source",
    )
    margins = [Margin(F.col("source"), exponent=0)]
    sample = mixing.mix(docs, margins, 0.2)
    tokens_by_source = dict(
        sample.groupBy("source").agg(F.sum(mixing.word_count())).collect()
    )
    assert tokens_by_source == pytest.approx({"books": 12_000, "web": 12_000}, rel=0.05)
    assert sort_rows(sample.collect()) == sort_rows(
        mixing.mix(docs.repartition(5), margins, 0.2).collect()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    margins = [
        Margin(F.col("doc_id") % 2),
        Margin(mixing.classify_topic("text", {"song": ["la la"]})),
    ]
    assert sort_rows(mixing.mix(docs, margins, 1.0).collect()) == sort_rows(
        docs.collect()
    )
    assert sort_rows(docs.select(mixing.word_count()).collect()) == sort_rows(
        [len(split_words(t))] for _, t in EDGE_CASE_ROWS
    )
    assert mixing.mix(corpus(spark, []), margins, 0.5).count() == 0


def test_classify_topic_selects_topic_with_most_keyword_matches(spark):
    topic = mixing.classify_topic(
        "text", {"law": ["court", "judge"], "sport": ["court", "ball"]}
    )
    docs = corpus(spark, [(1, "a ball in court"), (2, "court"), (3, "tea"), (4, None)])
    assert dict(docs.select("doc_id", topic).collect()) == {
        1: "sport",
        2: "law",
        3: "general",
        4: "general",
    }


def test_raked_mix_query_meets_all_margins_without_python_udfs(spark, sample_dir):
    result = queries.raked_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    pdf = result.toPandas().assign(expected=lambda df: df.n_tokens * df.probability)
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        totals = pdf.groupby(column)[["n_tokens", "expected"]].sum()
        weights = totals.n_tokens**exponent
        assert [*totals.expected] == pytest.approx(
            [*weights / weights.sum() * pdf.n_tokens.sum() / 2], rel=1e-3
        )
