"""Test each pipeline stage's output and compare the exact queries with their SQL. Toxic texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import duckdb_sql, queries
from ridelake.operators.frames import create_local_dataframe
from ridelake.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, generate_text
from tests.support import assert_same_rows, run_sql, build_sql_test_cases

CLEAN, TOXIC = range(100, 400), range(400, 460)


def write_corpus(spark, output_dir, rows, labels):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 5, "en"),
        "source": F.when(F.col("doc_id") % 4 > 0, "web"),
    }
    corpus(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 80)) for n in CLEAN] + [
        (n, f"you idiot {generate_text(n, 80)} stupid") for n in TOXIC
    ]
    rows += [
        (500, generate_text(100, 80).upper()),
        (501, generate_text(1, 9000)),
        (502, f"{generate_text(1, 9000)} more"),
    ]
    rows += [(503, f"{generate_text(503, 70)} worthless scum")]
    docs = write_corpus(
        spark,
        tmp_path,
        rows + EDGE_CASE_ROWS,
        [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)],
    )

    removed_ids, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in sort_rows(
                    input_docs[["doc_id"]].exceptAll(docs[["doc_id"]]).collect()
                )
            ]
        )
    toxic, exact_duplicates, near_duplicates, unsampled, untokenized = removed_ids
    assert toxic == [*TOXIC, 503]
    assert exact_duplicates == [1, 100, 7, None, None]
    assert near_duplicates == [3, 502]
    assert 50 < len(unsampled) < 250 and untokenized == []
    assert docs.filter("length(packed_ids) != 4 * n_tokens").isEmpty()
    assert sort_rows(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sort_rows(
        docs.collect()
    )


def test_toxicity_stage_classifies_new_texts_despite_conflicting_id_labels(
    spark, tmp_path
):
    rows = [(n, generate_text(n, 80)) for n in CLEAN] + [
        (n, f"you idiot {generate_text(n, 80)} stupid") for n in TOXIC
    ]
    write_corpus(spark, tmp_path, rows, [(n, int(n in TOXIC)) for n, _ in rows])
    batch = corpus(
        spark,
        [
            (TOXIC[0], generate_text(1, 80)),
            (CLEAN[0], f"{generate_text(2, 80)} worthless scum"),
        ],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_toxic(spark, batch, str(tmp_path)).collect()
    ] == [TOXIC[0]]


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("query", "sql"), build_sql_test_cases(queries, duckdb_sql))
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))
