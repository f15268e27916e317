"""Queries that run each operator on a corpus directory and return one summary row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    bpe,
    class_model,
    credentials,
    exact,
    mixing,
    recipe,
    simhash,
    substrings,
    toxicity,
)
from ridelake.llm.documents import doc_id, lower_ascii
from ridelake.operators.frames import alias_columns
from ridelake.storage.scratch import materialize


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(recipe.documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def raked_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome, raked to the target source, language and topic mix."""
    docs = recipe.documents(spark, data_dir, in_place=True)
    feature_cols = alias_columns(topic=recipe.topic(), n_tokens=mixing.word_count())
    features = materialize(docs.select(doc_id(), "source", "lang", *feature_cols))
    margins = recipe.target_margins(F.col("topic"))
    cells = mixing.calibrate(features, margins, F.col("n_tokens"), recipe.TOKEN_SHARE)
    return mixing.sample_documents(features, margins, cells).select(
        "row.*", "probability", "kept"
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a hash of the remaining text."""
    cleaned = substrings.remove_repeats(recipe.documents(spark, data_dir))
    summary_cols = alias_columns(
        kept_sha256=F.sha2("text", 256), n_repeats=F.size("repeats")
    )
    return cleaned.select("doc_id", "n_words", "n_removed", *summary_cols)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under class-based and unigram models trained on 80% of the corpus."""
    docs = recipe.documents(spark, data_dir)
    model = class_model.train(docs.filter(~recipe.is_language_model_holdout()))
    return class_model.score(docs, model).select(
        "doc_id",
        recipe.is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id represents the group."""
    docs = recipe.documents(spark, data_dir, in_place=True)
    groups = exact.exact_duplicate_groups(docs, lower_ascii, keep="largest")
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document.

    Returns per-kind counts and a hash of the high-confidence findings, plus all spans, including linked ones.
    """
    docs = recipe.documents(spark, data_dir, in_place=True)
    findings = docs.select(doc_id(), credentials.secret_spans("text").alias("found"))
    strong_kinds = [
        detector.kind for detector in credentials.DETECTORS if detector.is_strong
    ]
    return findings.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(strong_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda span: span["is_linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    encoded = bpe.round_trip(recipe.documents(spark, data_dir), recipe.load_tokenizer())
    digest_cols = alias_columns(
        ids_sha256=F.sha2("packed_ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    return encoded.select("doc_id", "n_tokens", *digest_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction from a classifier trained without the holdout labels."""
    docs = recipe.documents(spark, data_dir)
    scored = toxicity.score(docs, recipe.fit_toxicity_model(spark, data_dir)).select(
        "row.doc_id", "score"
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def _filter_spans_by_kind(kinds: list[str]) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
