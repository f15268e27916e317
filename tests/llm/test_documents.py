"""Test the chunking, word splitting and row keys used by all text operators. The invalid bytes are synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ridelake.cli import get_module_queries
from ridelake.llm import queries
from ridelake.llm.documents import (
    CHUNK_BYTES,
    iter_chunks,
    select_rows_by_key,
    map_texts,
    read_corpus,
    row_key,
)
from ridelake.llm.words import Words
from ridelake.operators.checksums import fingerprint
from ridelake.operators.frames import create_local_dataframe
from ridelake.session import override_conf
from ridelake.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["a" * 300_000] * 20 + ["b" * 3 * CHUNK_BYTES] + [""] * 50_000
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(iter([pa.record_batch({"text": texts})]))
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(map(len, chunk[:-1])) < CHUNK_BYTES and len(chunk) < 10_000
        for chunk in chunks
    )


def test_word_splitting_handles_sliced_array_of_edge_case_texts():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    words = Words.split(pa.array(texts)[2:])
    joined = words.joined(words.bounds[:-1], words.bounds[1:]).to_pylist()
    assert joined == [" ".join(split_words(text)) for text in texts[2:]]


def test_invalid_utf8_bytes_are_replaced(spark):
    text = F.unhex(F.lit("61ff62")).cast("string")
    assert (
        spark.range(1).select(map_texts(text, pc.utf8_upper, "string")).first()[0]
        == "A�B"
    )


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"),
    [(80_000, 1, True), (80_000, 200, False), (0, 1, False)],
)
def test_read_corpus_repartitions_only_when_input_has_too_few_files(
    spark, tmp_path, rows, files, is_spread
):
    docs = spark.range(0, rows, 1, files).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text", "1 AS _metadata"
    )
    docs.write.parquet(str(tmp_path / "corpus"))
    loaded_df = read_corpus(spark, str(tmp_path / "corpus"))
    rewritten_files = [
        file for file in loaded_df.inputFiles() if "/corpus/" not in file
    ]
    assert (len(rewritten_files) > 1) == (
        is_spread and spark.sparkContext.defaultParallelism > 1
    )
    assert fingerprint(loaded_df) == fingerprint(docs)


def test_duplicate_rows_are_dropped_before_single_text_shuffle(spark):
    docs = materialize(
        corpus(spark, [(None, "hot")] * 300 + [(1, "kept"), (2, "gone")])
    )
    keys = materialize(docs.filter("text != 'gone'").select(row_key()).distinct())
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        selected_df = select_rows_by_key(docs, keys)
        _, before_text_shuffle, before_key_shuffle = get_physical_plan(
            selected_df
        ).split("Exchange")
        assert sort_rows(row[:2] for row in selected_df.collect()) == [
            (1, "kept"),
            (None, "hot"),
        ]
    assert (
        "partial_first" in before_text_shuffle
        and "text" not in before_key_shuffle.split("Location")[0]
    )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write an edge-case corpus with null languages and sources, and one text several times the chunk size."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    null_string = F.lit(None).cast("string")
    docs = corpus(
        spark, [*EDGE_CASE_ROWS[:10], (50, generate_text(50, 1_000_000))], partitions=1
    )
    docs.withColumns(
        dict.fromkeys(["lang", "source", "topic"], null_string)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(1, 0), (4, None), (5, 1), (6, 0), (7, 1), (8, 0), (50, 0), (99, 1)]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", get_module_queries(queries).values())
def test_query_returns_non_null_result_for_each_edge_case_row(spark, odd_folder, query):
    rows = query(spark, odd_folder).drop("lang", "source").collect()
    assert len(rows) == 11 and all(None not in tuple(row) for row in rows)
