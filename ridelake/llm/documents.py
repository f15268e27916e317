"""Helpers for reading documents, building row keys and running vectorized code over size-bounded chunks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.storage.scratch import materialize

Columns = Mapping[str, pa.Array | np.ndarray]

ROW_KEY = "row_key struct<doc_id: bigint, version: bigint>"

# A chunk exceeds this size by at most one row. A fixed per-row overhead also bounds chunks of empty rows.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256
# Typical Parquet row group size. A scan cannot split a row group.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of documents with enough partitions to use the available cores.

    Processing text costs far more than copying it, so a table whose few row groups would leave half of the cores
    idle is first repartitioned into scratch storage. Larger tables are read in place.
    """
    docs = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    metadata = docs.metadataColumn("_metadata")
    file_sizes = [
        size
        for (size,) in docs.where(metadata["row_index"] == 0)
        .select(metadata["file_size"])
        .take(num_cores // 2 + 1)
    ]
    num_splits = sum(-(-size // _ROW_GROUP_BYTES) for size in file_sizes)
    num_tasks = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    return (
        materialize(docs.repartition(num_tasks))
        if 0 < 2 * num_splits <= num_tasks
        else docs
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key() -> Column:
    """Build a document join key that also works when an id is null or shared by different texts."""
    # Keep both fields nullable to match a stored key. Otherwise joins cast the key and lose its partitioning.
    version = F.when(F.isnotnull("text"), F.xxhash64("text")).alias("version")
    return F.struct(doc_id(), version).alias("row_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``keys``, shuffling the texts only once.

    Rows are deduplicated map-side, so each task shuffles at most one copy of a row.
    """
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(keys, "row_key", "left_semi")
        .select("row.*")
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _chunk_slices(texts)])

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. Chunks are sized by ``size_column``, a string or array column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, size_column)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, casting its output to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], size_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into size-bounded chunks."""
    return (
        batch[chunk] for batch in batches for chunk in _chunk_slices(batch[size_column])
    )


def _chunk_slices(values: pa.Array) -> list[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *starts.tolist(), len(values)])
    ]
