"""Test tree-merge exact deduplication against direct text comparison."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ridelake.llm import exact
from ridelake.llm.documents import lower_ascii
from ridelake.session import override_conf
from tests.llm.support import EDGE_CASE_ROWS, corpus, fold_case, sort_rows
from tests.support import get_physical_plan

ROWS = EDGE_CASE_ROWS + [
    (20, "ONE"),
    (21, "one  two"),
    (22, "one two"),
    (23, "École"),
    (24, "école"),
    (25, "ÉCOLE"),
]


@pytest.mark.parametrize(
    ("keep", "fan_in", "partitions"),
    [("largest", 4, 8), ("smallest", 2, 13), ("largest", 8, 1)],
)
def test_edge_case_duplicate_groups_match_reference(spark, keep, fan_in, partitions):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[fold_case(text)].append(doc_id)
    select_id = {"largest": max, "smallest": min}[keep]
    expected = []
    for text, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected += [
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                sha256(text.encode()).digest(),
            )
            for doc_id in ids
        ]
    with override_conf(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = exact.exact_duplicate_groups(
            corpus(spark, ROWS, 7), lower_ascii, keep, fan_in
        ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    digests_df = exact.compute_digests(
        corpus(spark, [(1, "ab"), (2, "ba"), (3, "ab"), (4, "abc")])
    )
    merged_df = exact.merge_runs(digests_df.withColumn("digest", F.lit(bytes(32))))
    assert sort_rows(merged_df.select("keeper.doc_id", "copies").collect()) == [
        (1, 2),
        (2, 1),
        (4, 1),
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = corpus(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "a"),
            (2, "a"),
            (None, "b"),
            (None, "b"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = exact.drop_exact_duplicates(docs, lower_ascii, "largest")
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (2,),
        (4,),
        (None,),
    ]


def test_each_merge_round_uses_one_passthrough_exchange_and_sort_aggregation(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 7) AS text")
    with override_conf(spark, {"spark.sql.shuffle.partitions": 64}):
        plan = get_physical_plan(exact.merge_runs(exact.compute_digests(docs)))
    assert (
        plan.count("Exchange")
        == plan.count("Exchange shufflepartitionidpassthrough")
        == 3
    )
    assert (
        "SortAggregate" in plan and "HashAggregate" not in plan and "Python" not in plan
    )


def test_handles_empty_input_and_rejects_invalid_fan_in(spark):
    assert exact.exact_duplicate_groups(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        exact.drop_exact_duplicates(corpus(spark, []), fan_in=3)
