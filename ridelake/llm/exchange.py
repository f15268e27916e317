"""Exchange clustering of words into classes (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (2008).

The objective is the likelihood of a class bigram model, and each word is reassigned based on its neighbours. Bigram
counts are partitioned into *tiles* and class assignments into *blocks*, both stored as rows of packed arrays. A
bigram is partitioned by its rarer word, so the neighbours of a frequent word are spread across all tiles.

In each sweep, the blocks send their class assignments to the tiles, which count how often each class follows and
precedes each word. One task per block then reassigns its words to the classes with the largest likelihood gain.
Neighbours and words in other blocks keep their classes from the start of the sweep. Only the class-by-class sums
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import matrix_to_list_array, parent_indices, pack, unpack
from ridelake.llm.documents import Columns, map_partitions
from ridelake.operators.frames import aggregate_by
from ridelake.storage.scratch import materialize, release, temporary_tables

PACKET_SCHEMA = "part long, source long, data binary"
_CONTEXT_SCHEMA = f"{PACKET_SCHEMA}, sums array<long>"

# Convergence threshold: the minimum gain per sweep, in natural log likelihood per token.
_MIN_GAIN = 1e-3
# Partitions stay small until there are enough for parallelism, then grow to a size that fits easily in a task.
_SMALL_PARTS = 24
_SMALL_PART_TOKENS = 1 << 19
_LARGE_PART_TOKENS = 1 << 21
# Runs of consecutive words are assigned to blocks round-robin. The most frequent words must be reassigned
# sequentially, or they would all collapse into the same class.
_WORDS_PER_RUN = 64
# Words whose combined token share is this small barely affect the sums, so they are reassigned in one batch.
_SHARE_PER_STEP = 1 / 8192
_CELLS_PER_STEP = 1 << 14


def parts_for(num_tokens: int) -> int:
    """Return the partition count, used for both tiles and blocks, for a corpus of this size."""
    return max(
        -(-num_tokens // _LARGE_PART_TOKENS),
        min(-(-num_tokens // _SMALL_PART_TOKENS), _SMALL_PARTS),
        1,
    )


def bigram_packets(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray, parts: int
) -> Columns:
    """Partition counts of word id pairs into one packet per tile. Frequent words should have the lowest ids."""
    return _partition_into_packets(
        np.maximum(left, right) % parts, 0, left, right, counts
    )


def exchange_classes(
    bigrams: DataFrame, parts: int, classes: int, max_sweeps: int
) -> DataFrame:
    """Assign a ``word_class`` to every word ``number`` in a table of :func:`bigram_packets`.

    Word 0 marks text boundaries and is the only member of class 0. The best assignment found is returned,
    materialized in scratch storage.
    """
    with temporary_tables() as store:
        tiles = store(
            bigrams.groupBy("part").applyInArrow(
                lambda packets: _build_tile(packets, parts), PACKET_SCHEMA
            )
        )
        requests = _map_packets(tiles, partial(_request_classes, parts=parts))
        routes = store(
            requests.groupBy("part").applyInArrow(
                lambda packets: _build_routing_table(packets), PACKET_SCHEMA
            )
        )
        blocks = store(_map_packets(routes, partial(_init_classes, classes=classes)))
        best_blocks, best_likelihood = blocks, -np.inf
        for sweep in range(max_sweeps + 1):
            neighbour_counts = _cogroup_packets(
                tiles,
                _cogroup_packets(routes, blocks, _send_classes),
                partial(_count_neighbours, classes=classes),
            )
            contexts = store(
                _cogroup_packets(
                    blocks,
                    neighbour_counts,
                    partial(_aggregate_contexts, classes=classes),
                    _CONTEXT_SCHEMA,
                )
            )
            sums = _class_sums(contexts, classes)
            likelihood = _log_likelihood(sums[:, :classes])
            gain = likelihood - best_likelihood
            if gain > 0:
                best_blocks, best_likelihood = blocks, likelihood
            if sweep == max_sweeps or (sweep > 1 and gain < _MIN_GAIN):
                break
            blocks = store(_map_packets(contexts, partial(_sweep, sums=sums)))
            release(contexts)
        return materialize(
            _map_packets(best_blocks, _class_rows, "number long, word_class int")
        )


def _make_packet(partition_id: int, *arrays: np.ndarray) -> Columns:
    return {"part": [partition_id], "source": [partition_id], "data": [pack(*arrays)]}


def _partition_into_packets(
    targets: np.ndarray, source: int, *arrays: np.ndarray
) -> Columns:
    """Split the arrays into one packet per target partition, preserving element order."""
    if (targets[1:] < targets[:-1]).any():
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        targets, *arrays = (values[order] for values in (targets, *arrays))
    starts = _run_starts(targets)
    data = [
        pack(*(values[start:end] for values in arrays))
        for start, end in pairwise([*starts, len(targets)])
    ]
    return {
        "part": targets[starts],
        "source": np.full(len(starts), source),
        "data": data,
    }


def _unpack_packets(packets: pa.Table) -> list[np.ndarray]:
    """Unpack all packets and concatenate their corresponding arrays."""
    return [
        np.concatenate(arrays)
        for arrays in zip(
            *(unpack(data.as_py()) for data in packets["data"]), strict=True
        )
    ]


def _get_partition_id(packets: pa.Table) -> int:
    return packets["part"][0].as_py()


def _map_packets(
    packets: DataFrame, func: Callable[..., Columns], schema: str = PACKET_SCHEMA
) -> DataFrame:
    """Apply ``func`` to each packet's partition id and unpacked arrays."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for partition_id, data in zip(batch["part"], batch["data"], strict=True):
                yield func(partition_id.as_py(), *unpack(data.as_py()))

    return map_partitions(packets.select("part", "data"), process_partition, schema)


def _cogroup_packets(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup two packet tables by ``part`` and apply ``func`` to each pair of groups."""
    cogrouped = left_df.groupBy("part").cogroup(right_df.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(func(left, right)), schema
    )


def _get_block_ids(words: np.ndarray, parts: int) -> np.ndarray:
    return words // _WORDS_PER_RUN % parts


def _build_tile(bigrams: pa.Table, parts: int) -> pa.Table:
    """Build a tile: its vocabulary sorted by block and word id, and its dictionary-encoded bigram counts."""
    left, right, counts = _unpack_packets(bigrams)
    encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    order = np.lexsort((words, _get_block_ids(words, parts)))
    left, right = np.split(np.argsort(order)[encoded.indices.to_numpy()], 2)
    bigram_keys, counts = _sum_by_key(left * len(words) + right, counts)
    return pa.table(
        _make_packet(
            _get_partition_id(bigrams),
            words[order],
            *np.divmod(bigram_keys, len(words)),
            counts,
        )
    )


def _request_classes(
    tile: int, words: np.ndarray, *_: np.ndarray, parts: int
) -> Columns:
    return _partition_into_packets(
        _get_block_ids(words, parts), tile, words, np.full(len(words), tile)
    )


def _build_routing_table(requests: pa.Table) -> pa.Table:
    """Return a block's sorted words and the indices of the words that each tile requests."""
    requested_words, tile_ids = _unpack_packets(requests)
    return pa.table(
        _make_packet(
            _get_partition_id(requests),
            *np.unique(requested_words, return_inverse=True),
            tile_ids,
        )
    )


def _init_classes(
    block: int, words: np.ndarray, *_: np.ndarray, classes: int
) -> Columns:
    return _make_packet(
        block, words, np.where(words > 0, 1 + (words - 1) % (classes - 1), 0)
    )


def _send_classes(routes: pa.Table, block: pa.Table) -> Columns:
    (_, word_indices, tile_ids), (_, assigned) = _unpack_packets(
        routes
    ), _unpack_packets(block)
    return _partition_into_packets(
        tile_ids,
        _get_partition_id(block),
        assigned[word_indices],
        np.full(len(word_indices), _get_partition_id(block)),
    )


def _count_neighbours(tile: pa.Table, told: pa.Table, classes: int) -> Columns:
    """Count each word's neighbours by class, using the class assignments in ``told``.

    A word has two cells per class: first how often each class follows it, then how often each precedes it.
    """
    (words, left, right, counts), (assigned, block_ids) = _unpack_packets(
        tile
    ), _unpack_packets(told.sort_by("source"))
    cell_keys = np.concatenate(
        [
            left * 2 * classes + assigned[right],
            (right * 2 + 1) * classes + assigned[left],
        ]
    )
    cell_keys, counts = _sum_by_key(cell_keys, np.tile(counts, 2))
    word_indices, columns = np.divmod(cell_keys, 2 * classes)
    return _partition_into_packets(
        block_ids[word_indices],
        _get_partition_id(tile),
        words[word_indices],
        columns,
        counts,
    )


def _aggregate_contexts(block: pa.Table, counted: pa.Table, classes: int) -> Columns:
    """Sum a block's neighbour counts across all tiles and compute its partial class-by-class ``sums``."""
    (words, assigned), (cell_words, columns, counts) = _unpack_packets(
        block
    ), _unpack_packets(counted)
    cell_keys, counts = _sum_by_key(
        np.searchsorted(words, cell_words) * 2 * classes + columns, counts
    )
    cell_words, columns = np.divmod(cell_keys, 2 * classes)
    sums = np.zeros(2 * classes**2, np.int64)
    np.add.at(sums, assigned[cell_words] * 2 * classes + columns, counts)
    bounds = np.append(_run_starts(cell_words), len(cell_words))
    return {
        **_make_packet(
            _get_partition_id(block), words, assigned, bounds, columns, counts
        ),
        "sums": matrix_to_list_array(sums[None]),
    }


def _class_sums(contexts: DataFrame, classes: int) -> np.ndarray:
    totals = aggregate_by(
        contexts.select(F.posexplode("sums")), "pos", total=F.sum("col")
    ).toArrow()
    sums = np.zeros((classes, 2 * classes))
    sums.flat[totals["pos"].to_numpy()] = totals["total"].to_numpy()
    return sums


def _sweep(
    block: int,
    words: np.ndarray,
    assigned: np.ndarray,
    bounds: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
) -> Columns:
    sums = sums.copy()
    first_index = int(words[0] == 0)
    share_buckets = np.cumsum(counts)[bounds[1:] - 1] // (sums.sum() * _SHARE_PER_STEP)
    batch_starts = (
        np.flatnonzero(np.diff(share_buckets) + np.diff(bounds[1:] // _CELLS_PER_STEP))
        + 1
    )
    for start, end in pairwise(np.unique([first_index, *batch_starts, len(words)])):
        cell_slice = slice(bounds[start], bounds[end])
        _reassign_words(
            sums,
            assigned[start:end],
            bounds[start : end + 1] - bounds[start],
            columns[cell_slice],
            counts[cell_slice],
        )
    return _make_packet(block, words, assigned)


def _reassign_words(
    sums: np.ndarray,
    assigned: np.ndarray,
    bounds: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Move each word to the class with the largest likelihood gain, updating ``assigned`` and ``sums`` in place."""
    word_indices = parent_indices(bounds)
    starts = bounds[:-1]
    width = sums.shape[1]
    word_totals = np.add.reduceat(counts, starts)
    class_totals = sums.sum(axis=1)
    # Rare words share a few distinct counts, so deduplicate them to compute each gain only once.
    unique_cells, cell_inverse = np.unique(
        counts * width + columns, return_inverse=True
    )
    unique_totals, total_inverse = np.unique(word_totals, return_inverse=True)
    gains = np.add.reduceat(
        _x_log_x_delta(sums[:, unique_cells % width], unique_cells // width).take(
            cell_inverse, axis=1
        ),
        starts,
        axis=1,
    )
    gains -= _x_log_x_delta(class_totals[:, None], unique_totals).take(
        total_inverse, axis=1
    )
    # Exclude a word's own counts when scoring its current class.
    current_gains = np.add.reduceat(
        _x_log_x_delta(sums[assigned[word_indices], columns] - counts, counts), starts
    )
    gains[assigned, np.arange(len(assigned))] = current_gains - _x_log_x_delta(
        class_totals[assigned] - word_totals, word_totals
    )

    np.subtract.at(
        sums.reshape(-1), assigned[word_indices] * width + columns, counts.astype(float)
    )
    assigned[:] = 1 + gains[1:].argmax(axis=0)
    np.add.at(
        sums.reshape(-1), assigned[word_indices] * width + columns, counts.astype(float)
    )


def _class_rows(_: int, words: np.ndarray, assigned: np.ndarray) -> Columns:
    return {"number": words, "word_class": assigned}


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    # sort is much faster than argsort and most counts are 1, so count occurrences first and add the excess after.
    sorted_keys = np.sort(keys.astype(np.min_scalar_type(keys.max())))
    excess_indices = np.flatnonzero(counts > 1)
    starts = _run_starts(sorted_keys)
    unique_keys = sorted_keys[starts].astype(np.int64)
    totals = np.diff(starts, append=len(keys))
    excess_indices = excess_indices[np.argsort(keys[excess_indices])]
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[excess_indices]),
        counts[excess_indices] - 1,
    )
    return unique_keys, totals


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent term of the per-token log likelihood."""
    return (
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    ) / max(transitions.sum(), 1)


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
