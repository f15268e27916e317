"""Test the block-based separator scan against a sequential scan of each file."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from ridelake.llm.token_files import document_lengths, tokens_per_file
from ridelake.session import override_conf
from tests.llm.support import sort_rows

SEPARATOR = 0x0101

FILES = {
    "random.bin": np.random.default_rng(0)
    .choice([SEPARATOR, 1, 0x0100, 7, 8, 9], 300)
    .tolist(),
    "long document.bin": [5] * 100 + [SEPARATOR] + [6] * 3 + [SEPARATOR],
    "only_separators.bin": [SEPARATOR] * 9,
    "cut_off%20.bin": [1, SEPARATOR] + [2] * 30,
    "no_separator.bin": [0x0100, 0x0001] * 8,
    "empty.bin": [],
}


def scan_documents_sequentially(name, tokens):
    start, ordinal = 0, 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR:
            yield name, ordinal, start, position - start, True
            start, ordinal = position + 1, ordinal + 1
    if start < len(tokens):
        yield name, ordinal, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 8), (">u4", 13), ("<u2", 10_000)]
)
def test_handles_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    for name, tokens in FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    actual = document_lengths(
        spark, str(tmp_path), SEPARATOR, dtype, block_tokens
    ).collect()
    encoded_names = {
        name: (tmp_path / name).as_uri().rpartition("/")[2] for name in FILES
    }
    expected = [
        row
        for name, tokens in FILES.items()
        for row in scan_documents_sequentially(encoded_names[name], tokens)
    ]
    assert sort_rows(
        (row.file.rpartition("/")[2], *row[1:]) for row in actual
    ) == sort_rows(expected)


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    np.array(FILES["random.bin"], "<u2").tofile(tmp_path / "random.bin")
    with override_conf(
        spark, {"fs.viewfs.mounttable.corpus.link./tokens": tmp_path.as_uri()}
    ):
        actual = document_lengths(
            spark, "viewfs://corpus/tokens", SEPARATOR, block_tokens=7
        ).collect()
    assert sort_rows(actual) == sort_rows(
        scan_documents_sequentially(
            "viewfs://corpus/tokens/random.bin", FILES["random.bin"]
        )
    )


def test_directly_accessible_files_avoid_whole_file_reads(spark, tmp_path):
    np.array(FILES["long document.bin"], "<u2").tofile(tmp_path / "tokens.bin")
    with override_conf(spark, {"spark.sql.sources.binaryFile.maxLength": 1}):
        lengths_df = document_lengths(spark, str(tmp_path), SEPARATOR, block_tokens=7)
    assert sort_rows(lengths_df.select("ordinal", "n_tokens").collect()) == [
        (0, 100),
        (1, 3),
    ]


def test_totals_per_file(spark, tmp_path):
    np.array([1, 2, SEPARATOR, SEPARATOR, 3], "<u2").tofile(tmp_path / "tokens.bin")
    totals = tokens_per_file(document_lengths(spark, str(tmp_path), SEPARATOR)).drop(
        "file"
    )
    assert sort_rows(totals.collect()) == [(3, 3, 2, False)]


def test_accepts_empty_directory_and_rejects_dtype_mismatches(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), SEPARATOR).count() == 0
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="whole number"):
        document_lengths(spark, str(tmp_path), SEPARATOR)
    with pytest.raises(ValueError, match="must fit"):
        document_lengths(spark, str(tmp_path), 70_000)
