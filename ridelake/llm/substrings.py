"""Exact substring deduplication using suffix trees partitioned by prefix.

The full corpus suffix tree is never built. Spark counts the suffixes for each word prefix and handles three cases:

* A prefix with one suffix is a leaf and cannot contain a repeat, so it is pruned before any tree is built.
* A prefix whose suffixes fit in memory goes to a single task, which builds its subtree and extracts repeats from
  the deep internal nodes. See :mod:`ridelake.llm.suffix_tree`.
* A skewed prefix is repartitioned by longer prefixes. Its identical suffixes are marked as repeats directly and
  deduplicated per salted group, so even a passage shared by a third of the corpus never lands in a single task.

Periodic text produces the same suffix in every period. Such a run is also marked as a repeat directly, and only
its first suffix is emitted. Finally, each document's repeats are merged into maximal spans.

Texts are never truncated. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import lengths_to_offsets, to_list_array
from ridelake.llm.documents import (
    ROW_KEY,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    row_key,
    sanitize_text,
)
from ridelake.llm.suffix_tree import Anchors, find_anchored_repeats
from ridelake.llm.words import Words
from ridelake.operators.frames import alias_columns, aggregate_by, union_all
from ridelake.session import override_conf
from ridelake.storage.scratch import (
    advance_state,
    materialize,
    release,
    temporary_tables,
)

WINDOW_WORDS = 35
SUBTREE_SUFFIXES = 1000

_MIN_PREFIX_WORDS = 8
# Anchor spans overlap, so their total size can reach the chunk size times the window length.
_SPAN_BATCH_SIZE = 1 << 13
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SPAN_SCHEMA = f"{ROW_KEY}, start int, end int"
_SUFFIX_SCHEMA = f"{_SPAN_SCHEMA}, looped int, prefix long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    subtree_suffixes: int = SUBTREE_SUFFIXES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by
    spaces) and ``repeats`` (maximal spans as word offsets, end exclusive). All occurrences are removed, including
    the first, even for duplicate rows. Texts shorter than ``window`` words, including empty and null texts, lose no
    words. Ids may be null or non-unique. ``subtree_suffixes`` caps the suffixes per prefix and does not affect the
    result.
    """
    if window < 1 or subtree_suffixes < 1:
        raise ValueError("the window and the size of a subtree must be positive")
    texts = docs.select(row_key(), sanitize_text())
    with override_conf(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ), temporary_tables() as materialize_temp:
        candidates = _candidate_spans(texts, window)
        passages = map_chunks(
            texts.join(candidates, "row_key"),
            _extract_passages,
            f"{ROW_KEY}, start int, text string",
        )
        repeats = advance_state(
            candidates,
            _collect_spans_by_document(
                union_all(
                    _find_repeated_spans(
                        passages, window, subtree_suffixes, materialize_temp
                    )
                )
            ),
        )
    return map_chunks(
        texts.join(repeats, "row_key", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's anchor spans whose prefix has multiple suffixes. Shuffles only hashes and positions."""
    extract = partial(
        _extract_suffixes,
        window=window,
        prefix=min(_MIN_PREFIX_WORDS, window),
        with_words=False,
    )
    with temporary_tables() as materialize_temp:
        suffixes = materialize_temp(
            map_partitions(texts.withColumn("start", F.lit(0)), extract, _SUFFIX_SCHEMA)
        )
        candidates = suffixes.join(
            materialize_temp(_frequent_prefixes(suffixes, 1)), "prefix", "left_semi"
        )
        return materialize(
            _collect_spans_by_document(
                candidates.select("row_key", "start", "end").union(
                    _periodic_spans(suffixes)
                )
            )
        )


def _find_repeated_spans(
    passages: DataFrame,
    window: int,
    max_suffixes: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield DataFrames of repeated spans, doubling the prefix length until no prefix exceeds ``max_suffixes``."""
    for level in itertools.count():
        extract = partial(
            _extract_suffixes,
            window=window,
            prefix=min(_MIN_PREFIX_WORDS << level, window),
            with_words=True,
        )
        suffixes = materialize_temp(
            map_partitions(
                passages, extract, f"{_SUFFIX_SCHEMA}, lead int, text string"
            )
        )
        skewed_prefixes = materialize_temp(_frequent_prefixes(suffixes, max_suffixes))
        subtrees = suffixes.join(skewed_prefixes, "prefix", "left_anti").repartition(
            F.xxhash64("prefix")
        )
        repeats = map_partitions(
            subtrees.sortWithinPartitions("prefix"),
            partial(_search_subtrees, window=window),
            _SPAN_SCHEMA,
        )
        yield materialize_temp(repeats.union(_periodic_spans(suffixes)))
        if skewed_prefixes.isEmpty():
            return
        deduplicated = materialize_temp(
            _deduplicate_spans(suffixes, skewed_prefixes, max_suffixes)
        )
        release(suffixes)
        yield deduplicated.filter("copies > 1").select("row_key", "start", "end")
        passages = deduplicated.dropna(subset="text").select("row_key", "start", "text")


def _frequent_prefixes(suffixes: DataFrame, threshold: int) -> DataFrame:
    return suffixes.groupBy("prefix").count().filter(F.col("count") > threshold)


def _periodic_spans(suffixes: DataFrame) -> DataFrame:
    return suffixes.filter("looped > 0").selectExpr(
        "row_key", "start", "end + looped AS end"
    )


def _deduplicate_spans(
    suffixes: DataFrame, skewed_prefixes: DataFrame, group_size: int
) -> DataFrame:
    """Count each span's ``copies`` in salted groups of about ``group_size`` rows. Only the first keeps its text."""
    # File name and row index distinguish even duplicate rows, and are stable across task retries.
    with_row_hash = suffixes.withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salt = F.expr(f"pmod(place, count div {group_size + 1})")
    window_spec = Window.partitionBy("text", salt)
    is_first = F.row_number().over(window_spec.orderBy("row_key", "start")) == 1
    dedup_cols = alias_columns(
        copies=F.count("*").over(window_spec), text=F.when(is_first, F.col("text"))
    )
    return with_row_hash.join(skewed_prefixes, "prefix").select(
        "row_key", "start", "end", *dedup_cols
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return aggregate_by(spans, "row_key", spans=F.collect_set(F.struct("start", "end")))


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, prefix: int, with_words: bool
) -> Iterator[Columns]:
    """Yield the anchored suffixes of each passage, with their anchor spans as document offsets.

    Consecutive spans with equal text (or equal prefixes, if ``with_words`` is false) are collapsed into the first.
    ``looped`` is the number of words by which the run extends past the end of that span.
    """
    for passages in iter_chunks(batches):
        words = Words.split(passages["text"])
        offsets = passages["start"].to_numpy() - words.bounds[:-1]
        for anchors in Anchors.choose(words, window, prefix).in_parts(_SPAN_BATCH_SIZE):
            content = (
                words.joined(anchors.starts, anchors.ends)
                if with_words
                else pa.array(anchors.prefixes)
            )
            is_boundary = np.asarray(pc.not_equal(content[1:], content[:-1])) | (
                np.diff(anchors.owners) != 0
            )
            is_run_start = np.append(True, is_boundary)
            is_run_end = np.append(is_boundary, True)
            first_anchors = anchors.take(is_run_start)
            yield {
                "row_key": passages["row_key"].take(first_anchors.owners),
                "start": first_anchors.starts + offsets[first_anchors.owners],
                "end": first_anchors.ends + offsets[first_anchors.owners],
                "looped": anchors.ends[is_run_end] - first_anchors.ends,
                "prefix": first_anchors.prefixes,
                "lead": first_anchors.positions - first_anchors.starts,
            } | ({"text": content.filter(is_run_start)} if with_words else {})


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in _rebatch_by_prefix(batches):
        row_indices, starts, ends = find_anchored_repeats(
            Words.split(batch["text"]), batch["lead"].to_numpy(), window
        )
        offsets = batch["start"].to_numpy()[row_indices]
        yield {
            "row_key": batch["row_key"].take(row_indices),
            "start": starts + offsets,
            "end": ends + offsets,
        }


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no prefix spans two batches. The input must be sorted by prefix."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        prefixes = batch["prefix"].to_numpy()
        split_index = int(np.searchsorted(prefixes, prefixes[-1]))
        pending = [batch[split_index:]]
        if split_index:
            yield batch[:split_index]
    yield from pending


def _extract_passages(docs: pa.RecordBatch) -> Columns:
    words = Words.split(docs["text"])
    _, doc_indices, starts, ends = _merge_spans(words, docs["spans"])
    return {
        "row_key": docs["row_key"].take(doc_indices),
        "start": starts - words.bounds[doc_indices],
        "text": words.joined(starts, ends),
    }


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    words = Words.split(docs["text"])
    covered, doc_indices, starts, ends = _merge_spans(words, docs["spans"])
    output_offsets = lengths_to_offsets(~covered)[words.bounds]
    repeats = pa.StructArray.from_arrays(
        [bound - words.bounds[doc_indices] for bound in (starts, ends)],
        ["start", "end"],
    )
    return {
        "doc_id": docs["row_key"].field("doc_id"),
        "n_words": words.counts(),
        "n_removed": words.counts() - np.diff(output_offsets),
        "text": pc.binary_join(
            to_list_array(output_offsets, words.values.filter(~covered)), " "
        ),
        "repeats": to_list_array(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(docs))), repeats
        ),
    }


def _merge_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans within each document.

    Returns a mask of the covered words, and the document index, start and end of each merged span.
    """
    offsets = words.bounds[
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    ]
    start_counts, end_counts = (
        np.bincount(
            spans.flatten().field(bound).to_numpy() + offsets,
            minlength=len(words.values) + 1,
        )
        for bound in ("start", "end")
    )
    covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    doc_indices = np.where(covered, words.owners(), -1)
    run_bounds = np.flatnonzero(np.diff(doc_indices, prepend=-1, append=-1))
    is_span = covered[run_bounds[:-1]]
    return (
        covered,
        doc_indices[run_bounds[:-1]][is_span],
        run_bounds[:-1][is_span],
        run_bounds[1:][is_span],
    )
