"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage reads the full output of the previous one. Stages are materialized as Parquet in scratch space, so losing
an executor recomputes at most part of one stage. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.

Every stage treats null text as empty and processes long texts without truncation. Rows with null ids are retained,
exact deduplication removes duplicate rows, and an empty corpus produces an empty result. Extra columns may have
any name, and all stages except the last pass them through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import bpe, exact, mixing, recipe, simhash, toxicity
from ridelake.llm.documents import lower_ascii
from ridelake.storage.scratch import advance_state


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the labelled documents in ``sf_dir`` and drop the ``docs`` it flags as toxic."""
    return toxicity.drop_toxic(docs, recipe.fit_toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id. Null is treated as empty."""
    return exact.drop_exact_duplicates(docs, lower_ascii, keep="largest")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions. Null is its own category."""
    return mixing.mix(docs, recipe.target_margins(recipe.topic()), recipe.TOKEN_SHARE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and their decoded text. Empty or null text produces no ids."""
    return bpe.round_trip(docs, recipe.load_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's table is released once the next one is written."""
    docs = recipe.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = advance_state(docs, stage(spark, docs, sf_dir))
    return docs
