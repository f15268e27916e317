"""Hashes and checksums for comparing rows or whole tables without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'`{column}`, isnull(`{column}`)' for column in columns)})"
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates."""
    return F.sum(row_hash(columns).cast("decimal(20,0)"))


def fingerprint(df: DataFrame) -> str:
    """Return a digest of a table's column names, types and rows, independent of row order and file layout."""
    totals = df.select(F.count("*"), checksum(df.columns)).first()
    return sha256(repr((df.dtypes, *totals)).encode()).hexdigest()
