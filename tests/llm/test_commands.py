"""Test the text operator CLI. The credential and toxic terms are synthetic."""

import os
import shlex

import pytest
from pyspark.sql import functions as F

from ridelake.llm import class_model
from ridelake.llm.__main__ import main
from ridelake.llm.toxic_features import Lexicons
from ridelake.llm.toxicity import ToxicityModel
from tests.llm.support import corpus, sort_rows, generate_text


def test_commands_can_be_chained(spark, tmp_path):
    corpus(
        spark, [(1, "a token=abcdefg"), (2, "A TOKEN=ABCDEFG"), (3, None)]
    ).write.parquet(f"{tmp_path}/0")
    tokenize_command = (
        f"tokenize --tokenizer {os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    for step, command in enumerate(
        ["drop-copies --ignore-case", "mask-secrets", tokenize_command]
    ):
        main(
            shlex.split(
                f"{command} --docs {tmp_path}/{step} --output {tmp_path}/{step + 1}"
            )
        )
    assert sort_rows(
        spark.read.parquet(f"{tmp_path}/2")[["doc_id", "text"]].collect()
    ) == [(1, "a [SECRET]"), (3, "")]
    assert (
        spark.read.parquet(f"{tmp_path}/3").filter("size(token_ids) > 0").count() == 1
    )


def test_saved_classifier_filters_new_documents(spark, tmp_path):
    docs = corpus(
        spark,
        [
            (n, generate_text(n, 40) + " grumpf zorbix" * (n % 5 == 0))
            for n in range(300)
        ],
    )
    docs.withColumn("toxic", F.expr("int(doc_id % 5 = 0)")).write.parquet(
        f"{tmp_path}/known"
    )
    corpus(
        spark,
        [(1, f"zorbix {generate_text(900, 40)} grumpf"), (2, generate_text(901, 40))],
    ).write.parquet(f"{tmp_path}/later")
    main(
        shlex.split(
            f"train-toxicity --docs {tmp_path}/known --labels {tmp_path}/known --model {tmp_path}/model"
        )
    )
    main(
        shlex.split(
            f"drop-toxic --docs {tmp_path}/later --model {tmp_path}/model --output {tmp_path}/kept"
        )
    )
    assert [row.doc_id for row in spark.read.parquet(f"{tmp_path}/kept").collect()] == [
        2
    ]


def test_classifier_persistence_raises_on_overwrite_or_missing_model(spark, tmp_path):
    model = ToxicityModel(Lexicons.of(["grumpf"], ["zorbi*"]), 0.25)
    model.save(spark, f"{tmp_path}/model")
    assert ToxicityModel.load(spark, f"{tmp_path}/model") == model
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, str(tmp_path))


def test_saved_language_model_reproduces_scores(spark, tmp_path):
    config = class_model.ModelConfig(
        classes=4, ending_units=4, listed_words=20, max_sweeps=1
    )
    model = class_model.train(
        corpus(spark, [(n, generate_text(n, 50, 60)) for n in range(20)]), config
    )
    model.save(f"{tmp_path}/model")
    new_docs = corpus(spark, [(1, generate_text(100, 50, 90)), (2, None)])
    new_docs.write.parquet(f"{tmp_path}/later")
    main(
        shlex.split(
            f"score-perplexity --docs {tmp_path}/later --model {tmp_path}/model --output {tmp_path}/scores"
        )
    )
    expected = [
        pytest.approx(row)
        for row in sort_rows(class_model.score(new_docs, model).collect())
    ]
    assert sort_rows(spark.read.parquet(f"{tmp_path}/scores").collect()) == expected


def test_mix_respects_source_weights(spark, tmp_path):
    source_expr = "array('web', 'web', 'books', 'spam')[id % 4] AS source"
    spark.range(8000).selectExpr(
        "id AS doc_id", "'a' AS text", "'en' AS lang", source_expr
    ).write.parquet(f"{tmp_path}/all")
    main(
        shlex.split(
            f"mix --docs {tmp_path}/all --token-share 0.25 --sources web=1 books=3 --output {tmp_path}/mix"
        )
    )
    sampled_counts = dict(
        spark.read.parquet(f"{tmp_path}/mix").groupBy("source").count().collect()
    )
    assert sampled_counts == pytest.approx({"web": 500, "books": 1500}, abs=70)
