"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with the digests of its own documents. In each round it exchanges them with the partitions
whose ids differ from its own in one digit, and merges what it receives into a sorted run with one entry per
distinct text. After the last round, each entry is in the partition determined by its digest. Each digest range is
thus reduced through its own binomial tree, every partition is the root of one tree, and no task sees all digests.
Duplicates are merged at every level, so even a heavily skewed group reaches its root as at most ``fan_in`` entries.

To guard against hash collisions, entries are merged only if their SHA-256 digest, length and an independent hash
all match. The texts themselves are not shuffled to find the groups.

Texts are hashed in full, regardless of length. Other columns may have any name and pass through the filter
unchanged. An empty table produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.documents import select_rows_by_key, row_key, sanitize_text
from ridelake.operators.frames import aggregate_by
from ridelake.storage.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

FAN_IN = 4

_DEDUP_KEY = ["digest", "length", "witness"]


def exact_duplicate_groups(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for each input row.

    Texts are duplicates if they are identical after ``normalize``; null is treated as empty. Each group keeps its
    smallest or largest id, and a null id only if it has no other. Duplicate rows each count towards the group size,
    and every row whose id matches its group's ``keep_id`` is marked as kept.
    """
    digests = materialize(compute_digests(docs, normalize))
    # Materialize the groups so that adaptive query execution can split a skewed group in the join.
    duplicate_groups = materialize(
        merge_runs(digests, keep, fan_in).filter("copies > 1")
    )
    keep_id = F.coalesce("keeper", "row_key")["doc_id"]
    return digests.join(duplicate_groups, _DEDUP_KEY, "left").select(
        "row_key.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep exactly one full row per group of :func:`exact_duplicate_groups`, even if rows are identical."""
    groups = merge_runs(compute_digests(docs, normalize), keep, fan_in)
    return select_rows_by_key(docs, groups.selectExpr("keeper AS row_key"))


def compute_digests(docs: DataFrame, normalize: Normalizer | None = None) -> DataFrame:
    """Return each row's key and text ``digest``, with a ``length`` and second hash (``witness``) to verify matches."""
    texts = docs.select(
        row_key(),
        (normalize(sanitize_text()) if normalize else sanitize_text()).alias("text"),
    )
    return texts.selectExpr(
        "row_key",
        "unhex(sha2(text, 256)) AS digest",
        "octet_length(text) AS length",
        "xxhash64(text) AS witness",
    )


def merge_runs(
    digests: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Merge digests into one row per distinct text, with its count (``copies``) and retained row key (``keeper``).

    The tree spans ``spark.sql.shuffle.partitions`` partitions, rounded up to a power of two. Each round merges
    ``fan_in`` runs.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two from 2 on"
        )
    partition_bits = max(
        1,
        (
            int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1
        ).bit_length(),
    )
    digit_bits = fan_in.bit_length() - 1
    rank_expr = "row_key.doc_id" if keep == "smallest" else "~row_key.doc_id"
    runs = digests.selectExpr(
        f"spark_partition_id() % {1 << partition_bits} AS holder",
        *_DEDUP_KEY,
        f"struct(row_key.doc_id IS NULL AS unnamed, {rank_expr} AS rank, row_key) AS best",
        "1L AS copies",
    )
    digest_prefix = "bigint(conv(hex(substring(digest, 1, 4)), 16, 10))"
    for shift in range(0, partition_bits, digit_bits):
        digit_mask = ((fan_in - 1) << shift) % (1 << partition_bits)
        routed = runs.withColumn(
            "holder",
            F.expr(f"int((holder & ~{digit_mask}) | ({digest_prefix} & {digit_mask}))"),
        )
        # min() over a struct forces a sort-based aggregation, so each level is a sorted run that can spill.
        runs = aggregate_by(
            routed.repartitionById(1 << partition_bits, "holder"),
            "holder",
            *_DEDUP_KEY,
            best=F.min("best"),
            copies=F.sum("copies"),
        )
    return runs.select(*_DEDUP_KEY, F.col("best.row_key").alias("keeper"), "copies")
