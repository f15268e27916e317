"""Exact-size stratified sampling that avoids fully sorting each stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.checksums import row_hash
from ridelake.operators.duplicates import number_copies
from ridelake.operators.frames import join_null_safe, aggregate_by
from ridelake.storage.scratch import advance_state, materialize, temporary_tables

ROWS_PER_BLOCK = 250_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    margin: float = 8,
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum, rounded up, and add the ``stratum_size``.

    Every row, including each duplicate, gets a sort key (``ticket``) from a seeded hash, and the rows with
    the lowest keys are selected. The sample is therefore independent of input order and partitioning.

    Keys more than ``margin`` standard deviations above a stratum's expected cutoff are pruned before ranking
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). Duplicates are counted by hash,
    so only rows below that threshold are shuffled in full. If pruning leaves any stratum below its quota,
    all rows are ranked instead.
    """
    if one_in < 1:
        raise ValueError("a sample cannot be larger than its input")

    def expected_rank(copy_number: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row_hash", copy_number.cast("long")), 11
        )
        return random_bits / float(2**53) * F.col("stratum_size")

    def with_sort_key(df: DataFrame) -> DataFrame:
        keyed = number_copies(df).withColumn(
            "ticket", expected_rank(F.col("copy_number"))
        )
        return keyed.withColumn("block", F.floor(F.col("ticket") / rows_per_block))

    threshold = F.col("quota") + margin * (F.sqrt("quota") + margin)
    with temporary_tables() as materialize_temp:
        sizes = aggregate_by(rows, *strata, stratum_size=F.count("*"))
        sizes = materialize_temp(
            sizes.withColumn(
                "quota", F.expr(f"(stratum_size + {one_in:d} - 1) div {one_in:d}")
            )
        )
        hashed = join_null_safe(
            rows.withColumn("row_hash", row_hash(rows.columns)), sizes, strata
        )
        # A first occurrence's key is computed from the row alone. Only duplicates below the threshold need a lookup.
        duplicates = with_sort_key(
            hashed.select("row_hash", "stratum_size", "quota")
        ).filter("copy_number > 0")
        eligible_hashes = materialize_temp(
            duplicates.filter(F.col("ticket") < threshold)
            .selectExpr("row_hash", "true AS is_lucky")
            .distinct()
        )
        eligible_rows = hashed.join(eligible_hashes, "row_hash", "left").filter(
            (expected_rank(F.lit(0)) < threshold) | F.col("is_lucky")
        )
        candidates = materialize(
            with_sort_key(eligible_rows.drop("is_lucky")).filter(
                F.col("ticket") < threshold
            )
        )
        if not _meets_quotas(candidates, sizes, strata):
            candidates = advance_state(candidates, with_sort_key(hashed))
    ranked = _rank_within_strata(candidates, strata, rows.columns)
    return ranked.filter(F.col("rank") <= F.col("quota")).select(
        *rows.columns, "stratum_size"
    )


def _meets_quotas(
    candidates: DataFrame, sizes: DataFrame, strata: Sequence[str]
) -> bool:
    quota_deltas = sizes.selectExpr(*strata, "quota AS open").union(
        candidates.selectExpr(*strata, "-1")
    )
    return (
        aggregate_by(quota_deltas, *strata, open=F.sum("open"))
        .filter("open > 0")
        .isEmpty()
    )


def _rank_within_strata(
    candidates: DataFrame, strata: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Add each row's ``rank`` in its stratum. Blocks are sorted independently, so a stratum spans many tasks."""
    blocks = aggregate_by(candidates, *strata, "block", block_size=F.count("*"))
    rank_offset = F.sum("block_size").over(
        Window.partitionBy(*strata).orderBy("block")
    ) - F.col("block_size")
    joined = join_null_safe(
        candidates, blocks.withColumn("ranks_before", rank_offset), [*strata, "block"]
    )
    block_window = Window.partitionBy(*strata, "block").orderBy("ticket", *tie_breakers)
    return joined.withColumn(
        "rank", F.col("ranks_before") + F.row_number().over(block_window)
    )
