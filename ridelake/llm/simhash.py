"""SimHash near-duplicate detection, using an exact tiled Hamming distance search.

Flipping one bit changes a popcount by one, so when fingerprints are split into segments, the L1 distance between
their per-segment popcounts is a lower bound on their Hamming distance. A *tile* holds distinct fingerprints with
the same popcounts. Tile pairs whose popcounts differ by more than the radius are never generated; the remaining
pairs are compared exhaustively with XOR and popcount.

Larger corpora use more segments, which keeps tiles small and the cost near linear. Neither the number of
segments nor the tile size affects the result.

Texts are never truncated, and tied bit votes resolve to 0. Other columns may have any name and pass through the
filter unchanged. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.documents import (
    Columns,
    select_rows_by_key,
    map_chunks,
    map_texts,
    row_key,
)
from ridelake.llm.words import Words
from ridelake.operators.frames import aggregate_by
from ridelake.operators.graphs import connected_components
from ridelake.storage.scratch import materialize, release, temporary_tables

SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 1024

_SEED = 42
_ROWS_PER_COMPARISON = 128


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by a strict per-bit majority vote over the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have fingerprint zero.
    """
    return map_texts(text, partial(_fingerprints, shingle_words=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is labelled with
    its smallest id. Texts without words get no special treatment, and duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    labelled = fingerprints.join(
        _find_representatives(fingerprints, radius, tile_size), "fingerprint"
    )
    return labelled.select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the full row with the smallest id in each component. If several rows share that id, keep only one."""
    with temporary_tables() as materialize_temp:
        representatives = _find_representatives(
            materialize_temp(_compute_fingerprints(docs, shingle_words)),
            radius,
            TILE_SIZE,
        )
    return select_rows_by_key(
        docs, representatives.filter("leads").selectExpr("leader AS row_key")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (``source``, ``target``) edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius``.
    """
    if radius < 0 or tile_size < 1:
        raise ValueError(
            "the radius must not be negative and the tile size must be positive"
        )
    masks = _segment_masks(fingerprints.count(), tile_size)
    with temporary_tables() as materialize_temp:
        popcounts = F.array(
            *(
                F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask)))
                for mask in masks
            )
        )
        bucketed = fingerprints.select("fingerprint", popcounts.alias("counts"))
        # Near duplicates skew a few popcount buckets, so salt those across several tiles.
        buckets = materialize_temp(
            aggregate_by(bucketed, "counts", parts=F.ceil(F.count("*") / tile_size))
        )
        tile_key = F.expr(
            "struct(counts, pmod(xxhash64(fingerprint), parts) AS part) AS tile"
        )
        tiles = materialize_temp(
            aggregate_by(
                bucketed.join(buckets, "counts"),
                tile_key,
                members=F.collect_list("fingerprint"),
            )
        )
        pairs = (
            _tile_pairs(tiles, buckets, len(masks), radius)
            .join(tiles.toDF("tile", "left"), "tile")
            .join(tiles.toDF("other", "right"), "other")
            .select("left", "right")
        )
        return materialize(
            map_chunks(
                pairs,
                partial(_compare_tiles, radius=radius),
                "source long, target long",
                "left",
            )
        )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))


def _find_representatives(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Map each distinct fingerprint to its component's representative row key, flagging that row's fingerprint."""
    with temporary_tables() as materialize_temp:
        sort_key = F.expr("struct(row_key.doc_id IS NULL AS unnamed, row_key)")
        vertices = materialize_temp(
            aggregate_by(fingerprints, "fingerprint", own=F.min(sort_key))
        )
        edges = find_near_duplicate_edges(
            vertices.select("fingerprint"), radius, tile_size
        )
        components = materialize_temp(
            vertices.join(
                connected_components(edges).toDF("fingerprint", "component"),
                "fingerprint",
            )
        )
        release(edges)
        min_keys = materialize_temp(
            aggregate_by(components, "component", first=F.min("own"))
        )
        labelled = vertices.join(
            components.join(min_keys, "component").select("fingerprint", "first"),
            "fingerprint",
            "left",
        )
        return materialize(
            labelled.selectExpr(
                "fingerprint",
                "nvl(first, own).row_key AS leader",
                "nvl(first, own) = own AS leads",
            )
        )


def _segment_masks(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return bit masks for the fewest segments whose largest bucket fits one tile, assuming random fingerprints."""
    for n_segments in range(1, 65):
        bounds = [64 * index // n_segments for index in range(n_segments + 1)]
        widths = [end - start for start, end in pairwise(bounds)]
        if (
            n_fingerprints
            * math.prod(math.comb(width, width // 2) / 2**width for width in widths)
            <= tile_size
        ):
            break
    masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tile_pairs(
    tiles: DataFrame, buckets: DataFrame, n_segments: int, radius: int
) -> DataFrame:
    """Return the unique tile pairs whose popcounts differ by at most ``radius``, using an equi-join on popcounts."""
    forward_deltas = [
        delta
        for delta in _count_deltas(n_segments, radius)
        if delta >= (0,) * n_segments
    ]
    deltas_sql = ", ".join(
        f"array({', '.join(map(str, delta))})" for delta in forward_deltas
    )
    return (
        tiles.selectExpr("tile", f"explode(array({deltas_sql})) AS step")
        .selectExpr(
            "tile",
            "zip_with(tile.counts, step, (ones, change) -> ones + change) AS counts",
        )
        .join(buckets, "counts")
        .selectExpr("tile", "counts", "explode(sequence(0L, parts - 1)) AS part")
        .selectExpr("tile", "struct(counts, part) AS other")
        .filter("tile <= other")
    )


def _count_deltas(n_segments: int, max_distance: int) -> Iterator[tuple[int, ...]]:
    """Yield every tuple of per-segment popcount deltas with an L1 norm of at most ``max_distance``."""
    if n_segments == 0:
        yield ()
        return
    for delta in range(-max_distance, max_distance + 1):
        for rest in _count_deltas(n_segments - 1, max_distance - abs(delta)):
            yield (delta, *rest)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    doc_indices, starts, ends = words.shingles(shingle_words)
    # Join all words into one buffer so that each shingle is a slice of it.
    buffer = (
        words.joined(words.bounds[:1], words.bounds[-1:]).cast(pa.binary())[0].as_py()
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words.values).to_numpy() + 1)]
    )
    shingles = (
        buffer[start:end]
        for start, end in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(doc_indices)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    votes = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(votes) > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compare_tiles(pairs: pa.RecordBatch, radius: int) -> Columns:
    sources, targets = [], []
    for left, right in zip(pairs["left"], pairs["right"], strict=True):
        left = left.values.to_numpy().view(np.uint64)
        right = right.values.to_numpy().view(np.uint64)
        for start in range(0, len(left), _ROWS_PER_COMPARISON):
            distances = np.bitwise_count(
                left[start : start + _ROWS_PER_COMPARISON, None] ^ right
            )
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            sources.append(left[start + rows])
            targets.append(right[columns])
    return _spanning_edges(
        np.concatenate(sources).view(np.int64), np.concatenate(targets).view(np.int64)
    )


def _spanning_edges(sources: np.ndarray, targets: np.ndarray) -> Columns:
    """Reduce the edges to at most one per node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
