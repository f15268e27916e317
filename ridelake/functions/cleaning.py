"""Staging-layer cleaning rules as Spark SQL expression strings.

A persistent view can only be defined in SQL, so the rules are strings. This lets the staging view,
batch DataFrames and streams share one definition. Each function takes column names or SQL expressions.
"""

from __future__ import annotations

NULL_KEY_PLACEHOLDER = "_null_"


def surrogate_key(*parts: str) -> str:
    """Return the lower-case MD5 hex digest of string parts joined by ``-``, using a placeholder for null parts."""
    coalesced_parts = ", ".join(
        f"coalesce({part}, '{NULL_KEY_PLACEHOLDER}')" for part in parts
    )
    return f"md5(concat_ws('-', {coalesced_parts}))"


def format_timestamp(column: str) -> str:
    """Format a wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, regardless of the session time zone."""
    timestamp_str = f"cast({column} AS string)"
    return (
        f"rpad({timestamp_str}, 26, if(contains({timestamp_str}, '.'), '0', '.000000'))"
    )


def is_blank(column: str) -> str:
    """Check whether a string is null or empty. Whitespace does not count as blank."""
    return f"(coalesce({column}, '') = '')"


def base_number(column: str) -> str:
    """Parse the number from a base code: ``B00123`` returns 123, and malformed input returns null.

    Leading and trailing upper-case ``B`` characters are stripped, then whitespace. The remainder must
    be an optionally signed 64-bit integer in ASCII digits.
    """
    is_parseable = rf"{column} RLIKE r'^B*\s*[+-]?[0-9]+\s*B*\z'"
    return f"CASE WHEN {is_parseable} THEN try_cast(btrim({column}, 'B') AS bigint) END"


def base_number_with_fallback(column: str, fallback: str) -> str:
    """Parse the base number from ``column``, or from ``fallback`` if it is blank. Malformed input returns null."""
    return base_number(f"if({is_blank(column)}, {fallback}, {column})")


def flag_or_default(column: str, default: str) -> str:
    """Replace a null or empty flag with ``default``."""
    return f"if({is_blank(column)}, '{default}', {column})"


def to_decimal(column: str) -> str:
    """Round a double to a decimal with scale 9. NaN and infinities become null, and overflow raises an error."""
    return f"cast({column} AS decimal(38,9))"


def zero_if_null(column: str) -> str:
    """Replace null with 0."""
    return f"coalesce({column}, 0)"
