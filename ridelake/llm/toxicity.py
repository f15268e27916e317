"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicons behind the features are also learned from the labels. To prevent target leakage, labelled texts are
split into folds and featurized with out-of-fold lexicons. The trees are fitted on all but one fold, which is held
out for calibration. Scoring takes a single pass with no shuffle.

Texts are never truncated, and identical texts get identical scores. Rows with null ids and duplicate rows are
preserved, extra columns of any name pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import matrix_to_list_array
from ridelake.llm.documents import Columns, doc_id, map_chunks, map_texts, sanitize_text
from ridelake.llm.toxic_features import (
    FEATURES,
    INSULTS,
    Lexicons,
    Terms,
    feature_matrix,
)
from ridelake.llm.words import Words
from ridelake.operators.frames import create_local_dataframe, aggregate_by
from ridelake.storage import filesystem
from ridelake.storage.records import read_record, write_record
from ridelake.storage.scratch import temporary_tables

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000

_FOLDS = 5
# Sample half of the features per split so that the trees use both counts and densities rather than just one.
_BOOSTING = {"maxIter": 20, "maxDepth": 2, "maxBins": 128, "stepSize": 0.2, "seed": 0}
_BOOSTING |= {"featureSubsetStrategy": "0.5", "minInstancesPerNode": 5}
# The information gain of the best split on pure noise is roughly this value divided by the number of examples.
_CHANCE_GAIN = 12
_EXAMPLES_PER_TASK = 20_000
# Pseudocount of non-toxic texts that smooths a term's precision, penalizing rare terms.
_UNCERTAINTY_PENALTY = 1.5
_MIN_PRECISION = 0.5
_MAX_TERM_LENGTH = 64
_VOTES_PER_TEXT = 2
_MIN_VOTES = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicons, trees and calibration. If a class was missing in training, every score is ``base_rate``."""

    lexicons: Lexicons
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save is never loaded."""
        if filesystem.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        lexicons = {
            "core": self.lexicons.core.to_pylist(),
            "broad": self.lexicons.broad.to_pylist(),
        }
        metadata = {
            "lexicons": lexicons,
            "base_rate": self.base_rate,
            "has_trees": self.trees is not None,
        }
        write_record(spark, f"{path}/_model", metadata | {"features": FEATURES})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`. Raise ``ValueError`` if it was fitted on different features."""
        if (metadata := read_record(spark, f"{path}/_model")) is None:
            raise FileNotFoundError(f"{path} holds no complete model")
        if metadata["features"] != list(FEATURES):
            raise ValueError(f"the model in {path} was fitted on other features")
        lexicons = Lexicons.of(**metadata["lexicons"])
        if not metadata["has_trees"]:
            return cls(lexicons, metadata["base_rate"])
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            lexicons,
            metadata["base_rate"],
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    insults: Collection[str] = INSULTS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as ``toxic`` 1 or 0, seeding the lexicons with ``insults``.

    At most ``max_examples`` labelled documents are sampled by id hash, and each lexicon is capped at roughly
    ``max_terms``. Identical texts are deduplicated and count as toxic if any of their labels is toxic. Null ids
    and other label values are ignored. With no labels, every text scores 0.
    """
    with temporary_tables() as materialize:
        examples = materialize(
            _build_training_examples(
                docs, materialize(_resolve_labels(docs, labels)), max_examples
            )
        )
        class_counts = aggregate_by(
            examples, "fold", "toxic", texts=F.count("*")
        ).collect()
        total = sum(row.texts for row in class_counts)
        base_rate = sum(row.texts * row.toxic for row in class_counts) / max(total, 1)
        if len({row.toxic for row in class_counts if row.fold}) < 2:
            _log.warning(
                "too few labels of both kinds to learn from; every text scores %.2f",
                base_rate,
            )
            return ToxicityModel(Lexicons.of(insults, ()), base_rate)

        *per_fold, lexicons = _learn_lexicons(examples, insults, max_terms, materialize)
        featurize = partial(_extract_out_of_fold_features, per_fold=per_fold)
        featurized = materialize(
            map_chunks(
                examples, featurize, "fold int, label double, features array<double>"
            )
        )
        # Sort for deterministic training, and use few partitions to keep its many small jobs fast.
        ordered = featurized.repartition(
            -(-total // _EXAMPLES_PER_TASK), "features"
        ).sortWithinPartitions("features")
        vectors = ordered.withColumn("features", array_to_vector("features"))
        trees = GBTClassifier(**_BOOSTING, minInfoGain=_CHANCE_GAIN / total).fit(
            vectors.filter("fold > 0")
        )
        calibration = _calibrate(_with_raw_score(vectors.filter("fold = 0"), trees))
    return ToxicityModel(lexicons, base_rate, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input ``row`` as a struct, with its estimated probability of being toxic as ``score``.

    The score depends only on the full text. Empty and null texts are also scored.
    """
    row = F.struct("*").alias("row")
    if model.trees is None:
        return docs.select(row, F.lit(model.base_rate).alias("score"))
    features = map_texts(
        "text", partial(_extract_features, lexicons=model.lexicons), "array<double>"
    )
    featurized = docs.select(row, array_to_vector(features).alias("features"))
    return model.calibration.transform(_with_raw_score(featurized, model.trees)).select(
        "row", "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their original columns."""
    return score(docs, model).filter(F.col("score") < threshold).select("row.*")


def _resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = aggregate_by(
        labels.filter("int(toxic) IN (0, 1)"),
        doc_id(),
        toxic=F.max(F.col("toxic").cast("int")),
    )
    return doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")


def _build_training_examples(
    docs: DataFrame, doc_labels: DataFrame, max_examples: int
) -> DataFrame:
    # Prefilter by hash so that only about twice the sample size is sorted, regardless of the label count.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled = (
        doc_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    # Broadcast the sampled labels to avoid shuffling the texts. The limit bounds the broadcast size.
    labels = F.broadcast(sampled)
    deduped = aggregate_by(
        docs.select(doc_id(), sanitize_text()).join(labels, "doc_id"),
        "text",
        toxic=F.max("toxic"),
    )
    clustered = deduped.withColumn(
        "family", map_texts("text", _near_duplicate_keys, "long")
    )
    return clustered.withColumn("fold", F.pmod("family", _FOLDS).cast("int"))


def _learn_lexicons(
    examples: DataFrame,
    insults: Collection[str],
    max_terms: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> list[Lexicons]:
    """Return the out-of-fold lexicons for each fold, followed by the lexicons learned from all folds.

    The broad lexicon contains terms that occur mostly in toxic texts, counting each near-duplicate cluster
    (``family``) once. Many of those terms are incidental, so each toxic cluster votes for its highest-precision
    terms, and terms with multiple votes form the core lexicon.
    """
    term_rows = materialize(
        map_chunks(
            examples, _extract_terms, "family long, fold int, toxic int, term string"
        )
    )
    toxic_rows = materialize(
        term_rows.filter(
            f"toxic = 1 AND length(term) BETWEEN 2 AND {_MAX_TERM_LENGTH}"
        ).distinct()
    )
    candidates = aggregate_by(toxic_rows, "term", families=F.count("*")).filter(
        F.col("families") > _UNCERTAINTY_PENALTY
    )
    candidate_rows = term_rows.join(
        materialize(candidates), "term", "left_semi"
    ).distinct()
    counts = aggregate_by(
        candidate_rows,
        "term",
        "fold",
        families=F.count("*"),
        toxic_families=F.sum("toxic"),
    )
    lexicon_ids = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS)), F.col("fold"))
    )
    precision = F.sum("toxic_families") / (F.sum("families") + _UNCERTAINTY_PENALTY)
    scored_terms = aggregate_by(
        counts.withColumn("view", lexicon_ids), "view", "term", precision=precision
    )
    broad_terms = materialize(scored_terms.filter(F.col("precision") > _MIN_PRECISION))

    precision_window = Window.partitionBy("view", "family").orderBy(
        F.desc("precision"), "term"
    )
    eligible_terms = toxic_rows.withColumn("view", lexicon_ids).join(
        broad_terms, ["view", "term"]
    )
    votes = eligible_terms.withColumn(
        "is_vote", F.row_number().over(precision_window) <= _VOTES_PER_TEXT
    )
    vote_counts = aggregate_by(
        votes, "view", "term", "precision", votes=F.count_if("is_vote")
    )
    ranked = vote_counts.orderBy(F.desc("votes"), F.desc("precision"), "term", "view")
    terms = ranked.limit(max_terms * (_FOLDS + 1)).collect()
    return [
        Lexicons.of(
            {
                *insults,
                *(
                    row.term
                    for row in terms
                    if row.view == lexicon_id and row.votes >= _MIN_VOTES
                ),
            },
            [row.term for row in terms if row.view == lexicon_id],
        )
        for lexicon_id in range(_FOLDS + 1)
    ]


def _calibrate(holdout: DataFrame) -> IsotonicRegressionModel:
    # Anchor both endpoints so that calibration stays valid when the holdout set has only one class.
    endpoints = create_local_dataframe(
        holdout.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    # Most non-toxic texts share one raw score, so aggregate equal scores before they are sorted.
    points = holdout.select("raw", "label").union(endpoints)
    pooled = aggregate_by(points, "raw", label=F.avg("label"), weight=F.count("*"))
    return IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    ).fit(pooled)


def _with_raw_score(featurized: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(featurized).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _near_duplicate_keys(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. Near-duplicates usually share it, so they are not counted as independent."""
    words = Words.split(pc.ascii_lower(texts))
    text_ids, starts, ends = words.shingles(3)
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, text_ids, words.hashes(starts, ends))
    return pa.array(min_hashes.view(np.int64))


def _extract_terms(examples: pa.RecordBatch) -> Columns:
    """Return one row for each distinct word and stem in each text."""
    terms = Terms.of(examples["text"])
    encoded = pa.concat_arrays([terms.plain, terms.stems]).dictionary_encode()
    codes = encoded.indices.to_numpy().reshape(2, -1)[:, terms.codes]
    text_ids, term_ids = np.divmod(
        np.unique(terms.words.owners() << 32 | codes, return_counts=True)[0], 1 << 32
    )
    example_columns = {
        name: examples[name].take(text_ids) for name in ("family", "fold", "toxic")
    }
    return example_columns | {"term": encoded.dictionary.take(term_ids)}


def _extract_features(texts: pa.Array, lexicons: Lexicons) -> pa.Array:
    return matrix_to_list_array(feature_matrix(texts, lexicons))


def _extract_out_of_fold_features(
    examples: pa.RecordBatch, per_fold: list[Lexicons]
) -> Columns:
    folds = examples["fold"].to_numpy()
    features = np.empty((len(examples), len(FEATURES)))
    for fold in np.unique(folds):
        features[folds == fold] = feature_matrix(
            examples["text"].filter(folds == fold), per_fold[fold]
        )
    return {
        "fold": folds,
        "label": examples["toxic"],
        "features": matrix_to_list_array(features),
    }
