"""Test the toxicity classifier's features and holdout accuracy. All toxic examples are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries, recipe, toxicity
from ridelake.llm.toxic_features import FEATURES, Lexicons, feature_matrix
from ridelake.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    """Generate text containing invented insults that share a stem."""
    return f"{generate_text(seed, 20 + seed % 90)} grumpf{'aeiou'[seed % 5]} {generate_text(seed + 1, 9)} Zorbix!"


def features(*texts):
    matrix = feature_matrix(pa.array(texts), Lexicons.of(["idiot", "scum"], ["dummk*"]))
    return [dict(zip(FEATURES, row, strict=True)) for row in matrix]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 6 == 0 else generate_text(n, 20 + n % 90))
        for n in range(100, 700)
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 6 == 0)) for n in range(100, 700)] + [
        (1, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (7, 0),
        (4, 5),
    ]
    return toxicity.fit(
        corpus(spark, rows), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_extracts_features_from_toxic_text():
    (actual,) = features("YOU 1d10t!! and more and more and s.c.u.m, (idiot) Dummkopf")
    assert [
        actual[f"core_{name}"]
        for name in ("hits", "density", "aimed_hits", "disguised_hits")
    ] == [3, 0.3, 1, 2]
    assert (
        actual["broad_hits"],
        actual["broad_peak_hits"],
        actual["obfuscation_rate"],
    ) == (4, 4, 0.2)
    assert (
        actual["shouting_rate"],
        actual["capitals_rate"],
        actual["exclamation_rate"],
    ) == (0.1, 4 / 59, 2 / 59)


def test_features_do_not_cross_document_boundaries():
    texts = ["scum you", "", "idiot"]
    assert features(*texts) == [features(text)[0] for text in texts] and not any(
        features("")[0].values()
    )


def test_learns_out_of_lexicon_insults_from_labels(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 70))
        for n in range(1000, 1100)
    ]
    non_toxic_df = toxicity.drop_toxic(corpus(spark, rows), model)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == list(
        range(1000, 1100, 2)
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = corpus(spark, EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 for row in toxicity.score(docs, model).collect())
    assert sort_rows(toxicity.drop_toxic(docs, model).collect()) == sort_rows(
        docs.collect()
    )
    assert toxicity.score(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.0), ([(4, 0), (5, 0)], 0.0), ([(4, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_without_both_classes(spark, labels, rate):
    docs = corpus(spark, EDGE_CASE_ROWS)
    scores = toxicity.score(
        docs, toxicity.fit(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert {row.score for row in scores.collect()} == {rate}


def test_drops_no_documents_when_features_are_uninformative(spark):
    docs = corpus(spark, [(n, f"word{'abcdefghijkl'[n]}") for n in range(12)])
    model = toxicity.fit(
        docs,
        create_local_dataframe(
            spark, [(n, int(n % 4 == 0)) for n in range(12)], LABELS_SCHEMA
        ),
    )
    assert model.trees is not None and toxicity.drop_toxic(docs, model).count() == 12


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    flipped_label = F.when(recipe.is_toxicity_holdout(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    holdout = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives / holdout.toxic.sum() > 0.9
        and true_positives / holdout.predicted.sum() > 0.95
    )
    assert ((holdout.score - holdout.toxic) ** 2).mean() < 0.01
