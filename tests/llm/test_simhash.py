"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from ridelake.llm import queries, recipe, simhash
from ridelake.operators.frames import create_local_dataframe
from ridelake.session import override_conf
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    fold_case,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan

UINT64_MASK = 2**64 - 1


def fingerprint(text):
    words = split_words(fold_case(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}


def find_hamming_components(fingerprints, radius):
    return find_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) & UINT64_MASK).bit_count() <= radius
        ),
    )


def compute_expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_hamming_components({value for _, value in fingerprints}, 2)
    rows_with_id = sorted(
        ((doc_id, value) for doc_id, value in fingerprints if doc_id is not None),
        reverse=True,
    )
    min_id_by_component = {components[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_component.get(components[value]))
        for doc_id, value in fingerprints
    ]


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + index, f"{generate_text(1, 1500)} tail{index}") for index in range(20)
    ]
    groups = simhash.near_duplicate_groups(corpus(spark, rows)).collect()
    assert sort_rows(
        (doc_id, value & UINT64_MASK, component_id)
        for doc_id, value, component_id in groups
    ) == sort_rows(compute_expected_groups(rows))
    assert sum(row.component_id == 100 for row in groups) > 15


def test_simhash_components_query_matches_brute_force(spark, sample_dir):
    rows = recipe.documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in compute_expected_groups(rows)
    ]
    assert sort_rows(
        queries.simhash_components(spark, sample_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(0, 1024), (2, 1024), (2, 3), (3, 20)]
)
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng, fingerprints = random.Random(radius), {0, UINT64_MASK, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    edges = simhash.find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        radius,
        tile_size,
    ).collect()
    assert find_components(fingerprints, edges) == find_hamming_components(
        fingerprints, radius
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = {1 << low | 1 << high for low in range(40) for high in range(40)}
    edges = simhash.find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert len(set(find_components(fingerprints, edges).values())) == 1 and len(
        edges
    ) < 3 * len(fingerprints)


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1, 9]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_deduplication_shuffles_texts_once(spark):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            simhash.drop_near_duplicates(corpus(spark, EDGE_CASE_ROWS[:6]))
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(corpus(spark, [])).count() == 0
