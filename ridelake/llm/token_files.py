"""Per-document token counts for flat, unindexed token files.

Each file is an array of token ids in which a separator id terminates each document. Files are split into blocks
that tasks scan independently, so a single large file is processed in parallel across the cluster. A block
determines the length of every document that ends in it except the first, which may start many blocks earlier.
A prefix scan over one summary row per block provides that start offset and the number of preceding documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import matrix_to_list_array
from ridelake.llm.documents import Columns, map_partitions
from ridelake.operators.frames import aggregate_by
from ridelake.storage.scratch import materialize

BLOCK_TOKENS = 1 << 22


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``is_terminated`` for each document under ``path``.

    Positions are zero-based token offsets, and lengths exclude separators. Consecutive separators produce an
    empty document. Tokens after a file's last separator form an unterminated document, and an empty file has no
    documents. ``dtype`` is a NumPy integer type; a file whose size is not a multiple of its item size raises an
    error, since the counts would be wrong.

    If PyArrow can open the filesystem (e.g. ``hdfs://`` or ``s3://``), each task reads only its own blocks and file
    size is unlimited. Other filesystems fall back to Spark, which loads each file whole and rejects any larger
    than ``spark.sql.sources.binaryFile.maxLength``. Both paths give the same results.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"blocks must hold tokens, and the separator must fit the type {dtype}"
        )
    scan_blocks = partial(
        _find_separators,
        separator=separator,
        token=token_dtype,
        block_tokens=block_tokens,
    )
    schema = "file string, first long, file_tokens long, separators long, last long, ends array<long>"
    blocks = materialize(
        map_partitions(
            _plan_blocks(spark, path, token_dtype.itemsize, block_tokens),
            scan_blocks,
            schema,
        )
    )

    # This window reads only block summaries: about 100,000 rows for a 1 TB file.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = blocks.drop("ends").withColumns(
        {
            "documents_before": F.coalesce(
                F.sum("separators").over(preceding_window), F.lit(0)
            ),
            "open_since": F.coalesce(
                F.max("last").over(preceding_window) + 1, F.lit(0)
            ),
        }
    )
    terminated = (
        block_summaries.join(blocks.select("file", "first", "ends"), ["file", "first"])
        .selectExpr(
            "file",
            "documents_before",
            "posexplode(transform(ends, (end, i) -> struct(nvl(get(ends, i - 1) + 1, open_since) AS start, end)))",
        )
        .selectExpr(
            "file",
            "documents_before + pos AS ordinal",
            "col.start",
            "col.end",
            "true AS is_terminated",
        )
    )
    trailing = (
        block_summaries.filter(F.col("first") + block_tokens >= F.col("file_tokens"))
        .withColumn("start", F.expr("nvl(last + 1, open_since)"))
        .filter("start < file_tokens")
        .selectExpr(
            "file", "documents_before + separators", "start", "file_tokens", "false"
        )
    )
    return terminated.union(trailing).selectExpr(
        "file", "ordinal", "start", "end - start AS n_tokens", "is_terminated"
    )


def tokens_per_file(lengths: DataFrame) -> DataFrame:
    """Aggregate document lengths by file into ``documents``, ``tokens``, ``longest`` and ``is_complete``."""
    return aggregate_by(
        lengths,
        "file",
        documents=F.count("*"),
        tokens=F.sum("n_tokens"),
        longest=F.max("n_tokens"),
        is_complete=F.bool_and("is_terminated"),
    )


def _plan_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's ``first`` token offset, with its ``content`` only if PyArrow cannot read the files."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    block_starts_sql = f"explode(sequence(0L, (length - 1) div {token_bytes}, {block_tokens}L)) AS first"
    blocks = files.selectExpr(
        "_metadata.file_path AS file", "length", "content", block_starts_sql
    )
    if all(_can_open(uri) for (uri,) in files.select("_metadata.file_path").take(1)):
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return blocks.drop("content").repartition(n_partitions, "file", "first")
    block_content_sql = f"substring(content, first * {token_bytes} + 1, least(length, {block_tokens * token_bytes}L))"
    return blocks.withColumn("content", F.expr(block_content_sql))


def _can_open(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).type == FileType.File
    except (pa.ArrowException, OSError):
        return False


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        return file.read_at(size, offset)


def _find_separators(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        file_tokens, trailing_bytes = divmod(block["length"], token.itemsize)
        if trailing_bytes:
            raise ValueError(
                f"{block['file']} does not hold a whole number of {token.itemsize}-byte tokens"
            )
        n_tokens = min(block_tokens, file_tokens - block["first"])
        content = block.get("content") or _read_byte_range(
            block["file"], block["first"] * token.itemsize, n_tokens * token.itemsize
        )
        tokens = np.frombuffer(content, token, n_tokens)
        ends = block["first"] + np.flatnonzero(tokens == separator)
        yield {
            "file": [block["file"]],
            "first": [block["first"]],
            "file_tokens": [file_tokens],
            "separators": [len(ends)],
            "last": ends[-1:].tolist() or [None],
            "ends": matrix_to_list_array(ends[None]),
        }
