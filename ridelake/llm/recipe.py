"""Production settings for the operators, and readers for their input tables in a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import toxicity
from ridelake.llm.bpe import BytePairTokenizer
from ridelake.llm.documents import in_fold, read_corpus
from ridelake.llm.mixing import Margin, classify_topic

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_SHARE = 0.5

# Documents have no topic column, so the topic is inferred from these keywords.
TOPIC_KEYWORDS = {
    "legal": (
        "License",
        "Copyright",
        "All rights reserved",
        "terms of use",
        "privacy policy",
    ),
    "technical": (" = ", "://", "();", "import ", "</"),
    "contact": ("@", "Tel.", "Phone", "Address"),
}


def documents(spark: SparkSession, data_dir: str, in_place: bool = False) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and ``source``.

    Set ``in_place`` to use a plain Parquet scan for jobs that cost no more than copying the data.
    """
    path = f"{data_dir}/documents.parquet"
    return spark.read.parquet(path) if in_place else read_corpus(spark, path)


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of the documents whose labels are held out to evaluate the classifier."""
    return in_fold(3, 1)


def is_language_model_holdout() -> Column:
    """Return a predicate for the fifth of the documents held out to evaluate the language model."""
    return in_fold(5, 1)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a classifier on the ``documents`` and ``labels`` tables in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit(
        documents(spark, data_dir, in_place=True), labels.filter(~is_toxicity_holdout())
    )


def topic() -> Column:
    """Classify each document's topic by keyword matching."""
    return classify_topic("text", TOPIC_KEYWORDS)


def target_margins(topic_col: Column) -> list[Margin]:
    """Return the target margins, which downweight large groups most by source, then by language, then by topic."""
    return [
        Margin(topic_col, exponent=0.9),
        Margin(F.col("lang"), exponent=0.7),
        Margin(F.col("source"), exponent=0.5),
    ]
