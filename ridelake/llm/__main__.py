"""Prepare text for language models with Spark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake import cli
from ridelake.llm import (
    bpe,
    class_model,
    credentials,
    exact,
    mixing,
    queries,
    recipe,
    simhash,
    substrings,
    token_files,
    toxicity,
)
from ridelake.llm.documents import lower_ascii
from ridelake.llm.minhash import MinHash


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: str,
    max_examples: int = toxicity.MAX_EXAMPLES,
) -> None:
    """Fit the toxicity classifier on labelled documents and save it to a new directory."""
    toxicity.fit(docs, labels, max_examples=max_examples).save(docs.sparkSession, model)


def drop_toxic(
    docs: DataFrame, model: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Keep the rows that a saved toxicity classifier scores below the threshold."""
    return toxicity.drop_toxic(
        docs, toxicity.ToxicityModel.load(docs.sparkSession, model), threshold
    )


def train_language_model(docs: DataFrame, model: str) -> None:
    """Train a class-based n-gram model on all documents and save it to a new directory."""
    class_model.train(docs).save(model)


def score_perplexity(docs: DataFrame, model: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a saved language model."""
    return class_model.score(
        docs, class_model.ClassModel.load(docs.sparkSession, model)
    )


def mix(
    docs: DataFrame,
    token_share: float = recipe.TOKEN_SHARE,
    topics: Mapping[str, str] | None = None,
    languages: Mapping[str, str] | None = None,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sample rows to match the VALUE=WEIGHT proportions. Without weights, the largest groups are downweighted."""
    margins = [
        replace(
            margin,
            weights=weights
            and {value: float(weight) for value, weight in weights.items()},
        )
        for margin, weights in zip(
            recipe.target_margins(recipe.topic()),
            (topics, languages, sources),
            strict=True,
        )
    ]
    return mixing.mix(docs, margins, token_share)


def drop_copies(docs: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the row with the smallest id."""
    return exact.drop_exact_duplicates(docs, lower_ascii if ignore_case else None)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Compute each document's MinHash fingerprint."""
    return docs.select("doc_id", MinHash().fingerprint("text").alias("fingerprint"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Redact secrets in the text column, leaving all other columns unchanged."""
    scanned = docs.select(
        F.struct("*").alias("row"), credentials.secret_spans("text").alias("spans")
    )
    return scanned.select(
        F.col("row")
        .withField("text", credentials.redact("row.text", "spans"))
        .alias("row")
    )[["row.*"]]


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize each document using the vocabulary from a tokenizer.json file."""
    return bpe.encode(docs, bpe.BytePairTokenizer.from_file(tokenizer))


JOBS = {
    "train-toxicity": train_toxicity,
    "drop-toxic": drop_toxic,
    "train-language-model": train_language_model,
    "score-perplexity": score_perplexity,
    "mix": mix,
    "drop-copies": drop_copies,
    "drop-near-copies": simhash.drop_near_duplicates,
    "remove-repeats": substrings.remove_repeats,
    "fingerprint": fingerprint,
    "mask-secrets": mask_secrets,
    "tokenize": tokenize,
    "count-tokens": token_files.document_lengths,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a text processing command."""
    cli.run_command(
        cli.build_parser(
            "ridelake.llm", __doc__, JOBS, cli.get_module_queries(queries)
        ),
        argv,
    )


if __name__ == "__main__":
    main()
