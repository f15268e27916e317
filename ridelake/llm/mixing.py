"""Sample a corpus to target mixture weights by iterative proportional fitting, using only DataFrame operations.

Tokens are summed per *cell*, a combination of source, language, topic or any other dimensions to balance. The cell
weights are then raked: scaled to match each margin in turn until they converge. Sampling is without replacement,
so effective weights are capped at 1, and raking redistributes a saturated cell's shortfall to the other cells. The
result is a calibrated sampling probability for the documents in each cell.

Texts are counted in full, regardless of length. Empty or null texts have no tokens, and duplicate rows each count.
Other columns may have any name and pass through unchanged. An empty table produces an empty sample.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.documents import doc_id, sanitize_text
from ridelake.llm.words import WORD_PATTERN
from ridelake.operators.frames import aggregate_by
from ridelake.storage.scratch import advance_state, materialize, temporary_tables

MAX_SWEEPS = 200
CELLS_PER_TASK = 100_000

_SWEEPS_PER_CHECK = 8
# The weight of a cell that can never meet its target would otherwise grow until it overflows.
_MAX_WEIGHT = 1e100

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """A dimension to balance, with the target share of sampled tokens for each of its values.

    Shares are proportional to ``weights``, keyed by the value as a string; unlisted values get a weight of 0.
    Without weights, shares are proportional to each value's token count raised to ``exponent``: 1 preserves the
    corpus distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    value: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0


def word_count(text: Column | str = "text") -> Column:
    """Count words as a tokenizer-free proxy for a document's token count. Null counts as 0."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def classify_topic(
    text: Column | str,
    topic_keywords: Mapping[str, Sequence[str]],
    default: str = "general",
) -> Column:
    """Return the topic with the most matching keywords, or ``default`` if none match. Ties go to the first listed."""
    text = F.coalesce(text, F.lit(""))
    scores = [
        F.lit(0),
        *(
            sum(text.contains(keyword).cast("int") for keyword in keywords)
            for keywords in topic_keywords.values()
        ),
    ]
    candidates = [
        F.struct(
            score.alias("score"),
            F.lit(-index).alias("precedence"),
            F.lit(topic).alias("topic"),
        )
        for index, (topic, score) in enumerate(
            zip([default, *topic_keywords], scores, strict=True)
        )
    ]
    return F.array_max(F.array(*candidates))["topic"]


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = MAX_SWEEPS,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Return ``tokens`` and the ``probability`` per ``cell`` that samples ``token_share`` of tokens in the target mix.

    Raking stops when a sweep changes no probability by more than ``tolerance``, or logs a warning after
    ``max_sweeps``. A value with fewer tokens than its target is kept in full, and one with no tokens is not sampled.
    If margins conflict, the last takes precedence. Null or negative token counts are treated as 0. Up to
    ``cells_per_task`` cells are raked without shuffles; larger inputs use aggregations and joins, with the same result.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a margin, and a token share above 0 and at most 1"
        )
    if any(
        weight < 0 for margin in margins for weight in (margin.weights or {}).values()
    ):
        raise ValueError("target weights must not be negative")
    token_counts = docs.select(
        _cell_key(margins), F.greatest(tokens, F.lit(0)).alias("tokens")
    )
    cells = materialize(aggregate_by(token_counts, "cell", tokens=F.sum("tokens")))
    fits_one_task = cells.count() <= cells_per_task
    cells = advance_state(
        cells,
        _with_targets(
            cells.coalesce(1) if fits_one_task else cells, margins, token_share
        ),
    )
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = (_rake_in_one_task if fits_one_task else _rake_by_joins)(
            cells, len(margins)
        )
        if cells.filter(F.abs(_probability() - F.col("before")) > tolerance).isEmpty():
            break
    else:
        _log.warning("the mix has not settled after %d sweeps", max_sweeps)
    return cells.select("cell", "tokens", _probability().alias("probability"))


def sample_documents(
    docs: DataFrame, margins: Sequence[Margin], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each input ``row`` as a struct, with its sampling ``probability`` and a ``kept`` flag.

    The random draw depends only on ``doc_id`` and ``seed``, so it is deterministic across retries and repartitioning.
    Rows with the same id, including null, share a draw. Uncalibrated cells have probability 0.
    """
    random_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id()), 11) / float(
        1 << 53
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _cell_key(margins), random_draw.alias("ticket")
    )
    with_probability = keyed_docs.join(
        cells.select("cell", "probability"), "cell", "left"
    ).fillna(0.0, "probability")
    return with_probability.selectExpr(
        "row", "probability", "ticket < probability AS kept"
    )


def mix(
    docs: DataFrame, margins: Sequence[Margin], token_share: float, seed: int = 0
) -> DataFrame:
    """Sample full rows that contain about ``token_share`` of the corpus's words, in the target mix."""
    cells = calibrate(docs, margins, word_count(), token_share)
    return sample_documents(docs, margins, cells, seed).filter("kept").select("row.*")


def _cell_key(margins: Sequence[Margin]) -> Column:
    return F.array(*(margin.value.cast("string") for margin in margins)).alias("cell")


def _value(margin_index: int) -> Column:
    """Return a cell's value for one margin, wrapped in an array to make it a null-safe join key."""
    return F.slice("cell", margin_index + 1, 1)


def _probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], token_share: float
) -> DataFrame:
    """Add each cell's initial weight and the target token count for each of its margin values."""
    token_budget = cells.select(F.sum("tokens") * token_share).scalar()
    result = cells.withColumns(
        {"weight": F.lit(float(token_share)), "before": F.lit(0.0)}
    )
    for index, margin in enumerate(margins):
        totals = aggregate_by(
            cells, _value(index).alias("value"), available=F.sum("tokens")
        )
        target_weights = totals.select(
            "value",
            F.when(F.col("available") > 0, _target_weight(margin))
            .otherwise(0.0)
            .alias("wish"),
        )
        share = F.try_divide("wish", target_weights.select(F.sum("wish")).scalar())
        targets = target_weights.select(
            "value",
            F.coalesce(token_budget * share, F.lit(0.0)).alias(f"target_{index}"),
        )
        result = result.join(targets, _value(index) == F.col("value")).drop("value")
    return result


def _target_weight(margin: Margin) -> Column:
    if margin.weights is None:
        return F.pow("available", float(margin.exponent))
    non_null_weights = {
        value: float(weight)
        for value, weight in margin.weights.items()
        if value is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(non_null_weights)).cast("array<string>"),
        F.lit(list(non_null_weights.values())),
    )
    value = F.col("value")[0]
    target_weight = F.when(
        value.isNull(), float(margin.weights.get(None, 0))
    ).otherwise(F.try_element_at(weight_map, value))
    return F.coalesce(target_weight, F.lit(0.0))


def _rake_in_one_task(cells: DataFrame, margins: int) -> DataFrame:
    raked = cells.coalesce(1)
    for margin_index in [*range(margins)] * _SWEEPS_PER_CHECK:
        raked = _scale_to_margin(
            raked.withColumn(
                "drawn",
                _expected_sampled_tokens().over(
                    Window.partitionBy(_value(margin_index))
                ),
            ),
            margin_index,
        )
    return advance_state(cells, raked)


def _rake_by_joins(cells: DataFrame, margins: int) -> DataFrame:
    for margin_index in [*range(margins)] * _SWEEPS_PER_CHECK:
        with temporary_tables() as store:
            totals = store(
                aggregate_by(
                    cells,
                    _value(margin_index).alias("value"),
                    drawn=_expected_sampled_tokens(),
                )
            )
            cells = advance_state(
                cells,
                _scale_to_margin(
                    cells.join(totals, _value(margin_index) == F.col("value")),
                    margin_index,
                ),
            )
    return cells


def _expected_sampled_tokens() -> Column:
    return F.sum(F.col("tokens") * _probability())


def _scale_to_margin(cells: DataFrame, margin_index: int) -> DataFrame:
    """Scale the weights to match one margin. A sweep's first step also saves the prior probabilities in ``before``."""
    factor = F.coalesce(F.try_divide(f"target_{margin_index}", "drawn"), F.lit(0.0))
    updates = {"weight": F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))}
    return cells.withColumns(
        updates | ({} if margin_index else {"before": _probability()})
    ).drop("value", "drawn")
