"""CSV readers for comma-separated exports with optional double quoting and one record per line."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ridelake.operators.frames import (
    create_local_dataframe,
    alias_columns,
    aggregate_by,
    with_unfused_columns,
)
from ridelake.schemas import DOUBLE, LONG, TEXT, TIME
from ridelake.storage import filesystem
from ridelake.storage.scratch import materialize

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}

# Strict value formats per type. Spark's casts alone would also accept padding, "NaN", "1d" or a date without a time.
_VALUE_PATTERNS = {
    LONG: "[+-]?[0-9]+",
    DOUBLE: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    TIME: "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Matches the next quoted or unquoted field and its comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|),'

_ALIAS_PREFIX = f"alias-{uuid.uuid4().hex}-"


@dataclass(frozen=True)
class CsvScan:
    """Result of a CSV scan: non-empty ``lines`` from accepted files, and ``rejected_files`` with their ``reason``.

    Each line has a ``file_name``, typed values and a ``status``: ``accepted``, ``rejected``, or ``as_header``
    if it equals the first line of its file. ``line_text`` is only populated for the last two statuses.
    """

    lines: DataFrame
    rejected_files: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The file name and typed values of the accepted lines."""
        return self.lines.filter("status = 'accepted'").drop(
            "line_text", "reason", "status"
        )

    @property
    def rejected_lines(self) -> DataFrame:
        """The file name, text and rejection reason of every malformed line and repeated header."""
        header_counts = (
            self.lines.filter("status = 'as_header'")
            .groupBy("file_name", "line_text")
            .count()
        )
        repeated_df = header_counts.withColumn(
            "reason", F.expr("explode(array_repeat('repeated_header', int(count - 1)))")
        )
        malformed_df = self.lines.filter("status = 'rejected'").select(
            "file_name", "line_text", "reason"
        )
        return malformed_df.union(repeated_df.drop("count"))


def require_csv_extension(path: str) -> str:
    """Validate that ``path`` ends in ``.csv`` and return it. Other files are likely partial or mislabelled downloads."""
    if not path.endswith(".csv"):
        raise ValueError(f"not a .csv file: {path}")
    return path


def read_csv_inferred(
    spark: SparkSession, path: str, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file with a header, inferring the types of columns not in ``type_overrides``.

    Column names are lower-cased. A malformed line fails the read.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    inferred_types = reader.csv(require_csv_extension(path), inferSchema=True).dtypes
    column_types = {
        name.lower(): "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in inferred_types
    }
    if unknown_columns := set(type_overrides or ()) - set(column_types):
        raise ValueError(f"{path} has no column {', '.join(sorted(unknown_columns))}")
    column_types.update(type_overrides or {})
    return reader.schema(
        ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    ).csv(path)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, required: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read one CSV file, mapping fields to ``schema`` by position and ignoring the header names.

    Returns the typed rows and the rejected lines. A non-empty line is rejected if it has an unclosed quote, the
    wrong field count, a value invalid for its type or a null in the ``required`` column. Empty fields become null;
    other strings are preserved verbatim.
    """
    if not (files := filesystem.glob(spark, require_csv_extension(path))):
        raise FileNotFoundError(f"no such file: {path}")
    lines = materialize(_read_lines(spark, files).withColumn("at", _line_sort_key()))
    data = lines.filter(
        (F.col("at") > lines.select(F.min("at")).scalar()) & (F.col("line_text") != "")
    )
    layout = {
        "file_name": path,
        "is_header": False,
        "width": len(schema),
        "positions": list(range(1, len(schema) + 1)),
    }
    parsed = _parse_lines(
        data.withColumns({name: F.lit(value) for name, value in layout.items()}),
        schema,
        required,
    )
    return parsed.filter("reason IS NULL").select(*schema.names), parsed.filter(
        "reason IS NOT NULL"
    ).select("line_text")


def read_csv_by_header(
    spark: SparkSession, folder: str, schema: StructType, required: str
) -> CsvScan:
    """Read a folder of CSV files whose headers differ in case, quoting, order and columns.

    Spark's CSV reader applies one column order to all files, so lines are instead read as text, in splits of
    any size, and joined to a per-file lookup of column positions. An entire file is rejected unless its name
    ends in ``.csv`` and its header contains the ``required`` column. Every entry in the folder is either read
    or rejected.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    entries = filesystem.glob(spark, f"{folder}/*")
    # Only open .csv files, since other downloads may be binary.
    lines = _read_lines(
        spark, [entry for entry in entries if entry.path.endswith(".csv")]
    )
    file_names_df = create_local_dataframe(
        spark, [(entry.segment(),) for entry in entries], "file_name string"
    )
    file_layouts = materialize(
        _detect_file_layouts(file_names_df, lines, schema, required)
    )
    accepted_files = file_layouts.filter(F.isnull("reason")).drop("reason")
    lines_with_layout = lines.filter(F.col("line_text") != "").join(
        accepted_files, "file_path"
    )
    parsed = _parse_lines(
        lines_with_layout.withColumn(
            "is_header", F.col("line_text") == F.col("header")
        ),
        schema,
    )
    return CsvScan(
        parsed, file_layouts.dropna(subset="reason").select("file_name", "reason")
    )


def _read_lines(
    spark: SparkSession, files: Sequence[filesystem.FileEntry]
) -> DataFrame:
    """Read files as text, returning ``file_path``, ``file_block_start`` and ``line_text`` for each line.

    Spark skips files whose names start with ``_`` or ``.``. These are mounted under an alias in a Hadoop
    ViewFs scoped to this read, so tasks can read their splits in place like those of any other file.
    """
    if not files:
        return create_local_dataframe(
            spark, [], "file_path string, file_block_start long, line_text string"
        )
    # Hadoop caches views by name, so each read needs a unique one. Views share the underlying file system clients.
    view_name = f"csv-{uuid.uuid4().hex}"
    paths = [file.path for file in files]
    reader = spark.read
    for i, file in enumerate(files):
        if file.segment().startswith(("_", ".")):
            alias = f"/{i}/{_ALIAS_PREFIX}{file.segment()}"
            reader.option(
                f"fs.viewfs.mounttable.{view_name}.link.{alias}",
                filesystem.resolve_uri(spark, file.path),
            )
            reader.option("fs.viewfs.enable.inner.cache", False)
            paths[i] = f"viewfs://{view_name}{alias}"
    text_df = reader.text([re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths])
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )


def _line_sort_key() -> Column:
    """Return a sort key that preserves line order within a file."""
    return F.struct("file_block_start", F.monotonically_increasing_id())


def _detect_file_layouts(
    file_names_df: DataFrame, lines: DataFrame, schema: StructType, required: str
) -> DataFrame:
    """Return each file's ``header``, field count (``width``), column ``positions`` and any rejection ``reason``."""
    first_splits = lines.filter(F.col("file_block_start") == 0).withColumn(
        "at", _line_sort_key()
    )
    encoded_name = F.regexp_replace("file_path", f"^.*/({_ALIAS_PREFIX})?", "")
    first_lines = aggregate_by(
        first_splits, "file_path", header=F.min_by("line_text", "at")
    ).withColumn(
        "file_name", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    )
    # Left join to retain empty files, which have no lines.
    headers = file_names_df.join(first_lines, "file_name", "left")
    headers = headers.withColumn(
        "names", _split_fields(F.translate("header", ascii_uppercase, ascii_lowercase))
    )

    is_csv = F.col("file_name").endswith(".csv")
    has_required = F.array_contains("names", required).eqNullSafe(True)
    layout = alias_columns(
        width=F.size("names"),
        positions=F.array(
            *(F.array_position("names", name).cast("int") for name in schema.names)
        ),
        reason=F.when(~is_csv, "not_csv").when(~has_required, f"no_{required}"),
    )
    return headers.select("file_path", "file_name", "header", *layout)


def _parse_lines(
    lines: DataFrame, schema: StructType, required: str | None = None
) -> DataFrame:
    """Split, cast and validate lines. The input must include the file layout columns."""
    raw_fields_df = lines.withColumn(
        "fields", _split_fields(F.col("line_text"))
    ).selectExpr(
        "file_name",
        "line_text",
        "is_header",
        "size(fields) <=> width AS is_whole",
        *(
            f"nullif(get(fields, positions[{i}] - 1), '') AS text_of_{name}"
            for i, name in enumerate(schema.names)
        ),
    )
    casts = (
        f"{_build_cast_sql(f'text_of_{field.name}', field.dataType)} AS {field.name}"
        for field in schema
    )
    checks = " ".join(
        f"WHEN {name} IS NULL AND text_of_{name} IS NOT NULL THEN 'bad_{name}'"
        for name in schema.names
    )
    if required:
        checks += f" WHEN {required} IS NULL THEN 'no_{required}'"
    reason = F.expr(
        f"CASE WHEN is_header THEN NULL WHEN NOT is_whole THEN 'field_count' {checks} END"
    )
    validated_df = with_unfused_columns(raw_fields_df, casts).withColumn(
        "reason", reason
    )
    return validated_df.selectExpr(
        "file_name",
        *schema.names,
        "if(is_header OR reason IS NOT NULL, line_text, NULL) AS line_text",
        "reason",
        "CASE WHEN is_header THEN 'as_header' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status",
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Returns null if a quote is unclosed or text follows a closing quote."""
    matches = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    unquoted_fields = F.when(
        F.array_join(matches, ",") == line, F.transform(matches, unquote)
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _build_cast_sql(column: str, dtype: DataType) -> str:
    """Build SQL that casts a string column to ``dtype``. Empty or invalid fields evaluate to null."""
    if dtype == TEXT:
        return column
    format_check = rf"{column} RLIKE r'^{_VALUE_PATTERNS[dtype]}\z'"
    return f"CASE WHEN {format_check} THEN try_cast({column} AS {dtype.simpleString()}) END"
