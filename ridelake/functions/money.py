"""Exact monetary arithmetic on double columns.

Before summing, each amount is rounded to cents from its string representation, with ties away from zero.
Casting a double to a decimal goes through a string, which costs several times more than the rest of a
typical aggregation. Small amounts that are not near a half-cent tie therefore take a fast path using
64-bit integer cents, and only the rest fall back to the cast. Both paths produce the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def is_finite(column: str) -> Column:
    """Check that the value is neither NaN nor infinite; null returns null. Spark orders NaN above infinity."""
    return F.expr(f"abs({column}) < double('infinity')")


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))


def is_positive(column: str) -> Column:
    """Check that the value is finite and greater than zero. A plain ``> 0`` would also match NaN."""
    return (F.col(column) > 0) & is_finite(column)


def round_to_cents(column: str) -> Column:
    """Round an amount to cents. Null and non-finite values return null."""
    return F.expr(
        f"if({_is_fast_path_amount(column)}, {_to_integer_cents(column)} * 0.01, cast({column} AS {MONEY}))"
    )


def add_cents(*columns: str) -> Column:
    """Sum the rounded amounts within a row, treating null and non-finite values as 0."""
    is_fast_path, cents_total, decimal_total = _row_total_exprs(columns)
    return F.expr(f"if({is_fast_path}, ({cents_total}) * 0.01, {decimal_total})")


def sum_cents(*columns: str) -> Column:
    """Sum :func:`add_cents` over a group, returning 0 if the group has no amounts."""
    is_fast_path, cents_total, decimal_total = _row_total_exprs(columns)
    return F.expr(
        f"coalesce(sum(if({is_fast_path}, {cents_total}, 0)), 0) * 0.01"
        f" + coalesce(sum(if({is_fast_path}, NULL, {decimal_total})), 0)"
    )


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null unless the divisor is greater than 0."""
    numerator, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, divisor)
    )
    return F.when(
        divisor > 0, F.try_divide(numerator.cast("double"), divisor.cast("double"))
    )


def _is_fast_path_amount(amount: str) -> str:
    return (
        f"(abs({amount}) < 1e4 AND abs({amount} * 100 - rint({amount} * 100)) < 0.49d)"
    )


def _to_integer_cents(amount: str) -> str:
    return f"cast(rint({amount} * 100) AS bigint)"


def _row_total_exprs(columns: Sequence[str]) -> tuple[str, str, str]:
    """Return SQL for a row's fast-path condition, its total in integer cents and its total using decimal casts."""
    amounts = [f"coalesce({column}, 0d)" for column in columns]
    return (
        " AND ".join(map(_is_fast_path_amount, amounts)),
        " + ".join(map(_to_integer_cents, amounts)),
        " + ".join(f"coalesce(cast({column} AS {MONEY}), 0)" for column in columns),
    )
