"""Score documents with a class-based n-gram model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class).
Each text is tokenized into ASCII-lowercased words followed by one end-of-sequence (EOS) token.

Every word in the training corpus is counted, clustered by its bigram context and given its own emission
probability. The vocabulary grows with the corpus, so it stays distributed: only a bounded list of frequent words is
serialized with the tasks, and all other words are looked up with a join. This also keeps hot keys out of that join.
An out-of-vocabulary (OOV) word has no context statistics, so it gets the most common class in its suffix bucket.

Texts are never truncated, and ties in word count are broken lexicographically. Extra columns are ignored, and empty
input produces no scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    to_list_array,
    parent_indices,
    pack,
    mix64,
    unpack,
    utf8_bytes,
)
from ridelake.llm.documents import (
    Columns,
    doc_id,
    map_chunks,
    map_partitions,
    sanitize_text,
)
from ridelake.llm.exchange import (
    PACKET_SCHEMA,
    bigram_packets,
    exchange_classes,
    parts_for,
)
from ridelake.llm.words import Words
from ridelake.operators.frames import aggregate_by
from ridelake.session import override_conf
from ridelake.storage import filesystem
from ridelake.storage.records import read_record, write_record
from ridelake.storage.scratch import materialize, release, temporary_tables

END = ""
ADDED_COUNT = 0.5

_ENDING_BYTES = 4
_LONGEST_LISTED_WORD = 64
_LARGEST_TRANSITION_TABLE = 1 << 22
_NUMBERING_GROUPS = 1 << 14
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STORED_ARRAYS = ["words", "counts", "of_listed", "of_endings", "transitions", "masses"]


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. None of them limits which words are counted, clustered or scored."""

    order: int = 3
    classes: int = 32
    ending_units: int = 2048
    listed_words: int = 1 << 17
    max_sweeps: int = 6

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or self.classes < 2
            or self.classes**self.order > _LARGEST_TRANSITION_TABLE
        ):
            raise ValueError(
                f"a model has 2 or more classes and 1 to {_LARGEST_TRANSITION_TABLE} class n-grams"
            )
        if self.listed_words < 0 or self.ending_units < 1:
            raise ValueError(
                "a model lists 0 or more words, and unseen words need a bucket of endings"
            )


@dataclass(frozen=True)
class FrequentWords:
    """The EOS token followed by the most frequent words in descending order, with their counts."""

    words: pa.Array
    counts: np.ndarray
    shape: ModelConfig

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the frequent word list, or -1 if absent."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ClassParameters:
    """Bounded-size parameters. Emission probability is a word's smoothed count divided by ``masses[word_class]``."""

    frequent: FrequentWords
    of_listed: np.ndarray
    of_endings: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A trained model: a table of ``word``, ``count`` and ``word_class``, token totals and class parameters."""

    words: DataFrame
    tokens: int
    distinct_tokens: int
    classes: ClassParameters

    @property
    def vocabulary(self) -> DataFrame:
        """The vocabulary as a DataFrame of ``word`` and ``count``."""
        return self.words.select("word", "count")

    def save(self, folder: str) -> None:
        """Save the model to a new directory. Metadata is written last so a partial write is never loaded."""
        spark = self.words.sparkSession
        params = self.classes
        frequent = self.classes.frequent
        if filesystem.exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        self.words.write.parquet(f"{folder}/vocabulary")
        arrays = [frequent.words, frequent.counts, params.of_listed, params.of_endings]
        arrays += [params.transitions.ravel(), params.masses]
        table = pa.table(
            [to_list_array(np.array([0, len(values)]), values) for values in arrays],
            _STORED_ARRAYS,
        )
        spark.createDataFrame(table).write.parquet(f"{folder}/classes")
        metadata = {
            "shape": asdict(frequent.shape),
            "tokens": self.tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        write_record(spark, f"{folder}/_model", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ClassModel:
        """Load a model written by :meth:`save` without collecting the vocabulary to the driver."""
        if (metadata := read_record(spark, f"{folder}/_model")) is None:
            raise FileNotFoundError(f"{folder} holds no complete model")
        shape = ModelConfig(**metadata["shape"])
        table = spark.read.parquet(f"{folder}/classes").toArrow()
        words, *numeric_arrays = (table[name][0].values for name in _STORED_ARRAYS)
        counts, frequent_classes, suffix_classes, transitions, masses = (
            values.to_numpy() for values in numeric_arrays
        )
        frequent = FrequentWords(words.cast(pa.string()), counts, shape)
        params = ClassParameters(
            frequent,
            frequent_classes,
            suffix_classes,
            transitions.reshape((shape.classes,) * shape.order),
            masses,
        )
        return cls(
            spark.read.parquet(f"{folder}/vocabulary"),
            metadata["tokens"],
            metadata["distinct_tokens"],
            params,
        )


def train(docs: DataFrame, shape: ModelConfig = ModelConfig()) -> ClassModel:
    """Train on all documents, including duplicates. With empty input, every word is OOV but still has a probability.

    Emissions use add-0.5 smoothing and reserve one pseudocount per class for OOV words. Transitions use
    Witten-Bell interpolation with the next lower-order model.
    """
    texts = docs.select(sanitize_text())
    with override_conf(
        docs.sparkSession, _FREE_SHUFFLES_AT_ONCE
    ), temporary_tables() as store:
        vocabulary = store(
            _sum_counts(
                map_chunks(texts, _count_words, "word string, count long"), "word"
            )
        )
        num_tokens, vocab_size = vocabulary.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        frequent = _get_frequent_words(vocabulary, shape)
        num_partitions = parts_for(num_tokens)
        word_ids = store(_assign_word_ids(vocabulary, frequent))
        chunks = store(_encode_chunks(texts, frequent))

        bigrams = _map_encoded(
            chunks,
            word_ids.drop("count"),
            partial(_count_bigrams, parts=num_partitions),
            PACKET_SCHEMA,
        )
        assignments = exchange_classes(
            bigrams, num_partitions, shape.classes, shape.max_sweeps
        )
        words = materialize(word_ids.join(assignments, "number").drop("number"))
        frequent_assignments = assignments.filter(
            F.col("number") < len(frequent.words)
        ).toArrow()
        release(assignments)
        frequent_classes = np.zeros(len(frequent.words), np.int64)
        frequent_classes[frequent_assignments["number"].to_numpy()] = (
            frequent_assignments["word_class"].to_numpy()
        )

        count_ngrams = partial(_count_ngrams, of_listed=frequent_classes, shape=shape)
        partial_counts = _map_encoded(
            chunks, words.drop("count"), count_ngrams, "ngram long, count long"
        )
        ngrams = _sum_counts(partial_counts, "ngram").toArrow()

    counts = np.zeros((shape.classes,) * shape.order)
    counts.flat[ngrams["ngram"].to_numpy()] = ngrams["count"].to_numpy()
    suffix_classes, masses = _compute_suffix_classes_and_masses(words, shape)
    masses[0] = frequent.counts[0] + ADDED_COUNT
    params = ClassParameters(
        frequent,
        frequent_classes,
        suffix_classes,
        _smooth_probabilities(counts),
        masses,
    )
    return ClassModel(words, num_tokens, vocab_size, params)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text, and ``unigram_score`` is the same under a unigram model with
    no classes. Empty or null text is scored as a single EOS token. Null or duplicate ids and duplicate rows are allowed.
    """
    chunks = materialize(
        _encode_chunks(docs.select(doc_id(), sanitize_text()), model.classes.frequent)
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, of_counts double, of_classes double"
    )
    doc_totals = _map_encoded(
        chunks, model.words, partial(_score_chunk, classes=model.classes), schema
    )
    smoothed_total = model.tokens + ADDED_COUNT * (model.distinct_tokens + 1)
    return doc_totals.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"of_counts - n_tokens * log10({smoothed_total!r}d) AS unigram_score",
        "of_counts + of_classes AS score",
        "pow(10, -(of_counts + of_classes) / n_tokens) AS perplexity",
    )


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens of a chunk. ``codes`` indexes into ``distinct``, whose last entry is EOS."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> _Tokens:
        words = Words.split(pc.ascii_lower(docs["text"]))
        encoded = words.values.dictionary_encode()
        codes = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
        )
        distinct = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        return cls(distinct, codes, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class _EncodedChunk:
    """A tokenized chunk, with frequent word indices in ``places`` and join results for other words in ``found``."""

    doc_ids: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    endings: np.ndarray
    found: pa.StructArray

    @classmethod
    def of(cls, rows: pa.RecordBatch, i: int) -> _EncodedChunk:
        codes, offsets, indices, suffixes = unpack(rows["tokens"][i].as_py())
        return cls(
            rows["doc_ids"][i].values,
            codes,
            offsets,
            indices - 1,
            suffixes,
            rows["found"][i : i + 1].flatten(),
        )

    def per_word(
        self,
        name: str,
        of_listed: np.ndarray | None = None,
        oov_values: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Look up ``name`` for each distinct token. Frequent words use ``of_listed``, or their index if omitted."""
        values = self.places.copy() if of_listed is None else of_listed[self.places]
        rare_indices = np.flatnonzero(self.places < 0)
        values[rare_indices] = oov_values
        values[rare_indices[self.found.field("pos").to_numpy()]] = self.found.field(
            name
        ).to_numpy()
        return values


def _sum_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return aggregate_by(partial_counts, key, count=F.sum("count"))


def _count_words(docs: pa.RecordBatch) -> Columns:
    tokens = _Tokens.of(docs)
    return {"word": tokens.distinct, "count": np.bincount(tokens.codes)}


def _get_frequent_words(vocabulary: DataFrame, shape: ModelConfig) -> FrequentWords:
    """Return the most frequent words, prefiltering with a coarse count histogram so that few need sorting."""
    short_words = vocabulary.filter(F.octet_length("word") <= _LONGEST_LISTED_WORD)
    bucket = F.floor(F.log2("count") * 8)
    min_bucket = running_total = 0
    for min_bucket, num_words in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) > shape.listed_words:
            break
    candidates = short_words.filter((bucket >= min_bucket) | (F.col("word") == END))
    top = (
        candidates.orderBy(F.col("word") != END, F.desc("count"), "word")
        .limit(1 + shape.listed_words)
        .toArrow()
    )
    if not top.num_rows:
        return FrequentWords(pa.array([END]), np.zeros(1, np.int64), shape)
    return FrequentWords(
        top["word"].combine_chunks().cast(pa.string()), top["count"].to_numpy(), shape
    )


def _assign_word_ids(vocabulary: DataFrame, frequent: FrequentWords) -> DataFrame:
    """Add a unique word id, ``number``, that is independent of partitioning. Frequent words use their list index."""

    def with_frequent_index(words: pa.RecordBatch) -> Columns:
        return {
            "word": words["word"],
            "count": words["count"],
            "place": frequent.places(words["word"]),
        }

    bucket_sql = f"pmod(xxhash64(word), {_NUMBERING_GROUPS})"
    id_sql = f"(row_number() OVER (PARTITION BY {bucket_sql} ORDER BY word) - 1L) * {_NUMBERING_GROUPS} + {bucket_sql}"
    indexed = map_chunks(
        vocabulary, with_frequent_index, "word string, count long, place long", "word"
    )
    return indexed.selectExpr(
        "word",
        "count",
        f"if(place >= 0, place, {len(frequent.words)} + {id_sql}) AS number",
    )


def _encode_chunks(texts: DataFrame, frequent: FrequentWords) -> DataFrame:
    """Encode each chunk of texts as one row. Materialize the result before use to keep the ``chunk`` ids stable."""

    def encode(docs: pa.RecordBatch) -> Columns:
        tokens = _Tokens.of(docs)
        indices = frequent.places(tokens.distinct)
        rare_words = tokens.distinct.filter(indices < 0)
        ids = (
            docs["doc_id"]
            if "doc_id" in docs.column_names
            else pa.array([], pa.int64())
        )
        return {
            "doc_ids": to_list_array(np.array([0, len(ids)]), ids),
            "tokens": [
                pack(
                    tokens.codes,
                    tokens.bounds,
                    indices + 1,
                    _suffix_buckets(rare_words, frequent.shape),
                )
            ],
            "unlisted": to_list_array(np.array([0, len(rare_words)]), rare_words),
        }

    chunks = map_chunks(
        texts, encode, "doc_ids array<long>, tokens binary, unlisted array<string>"
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _map_encoded(
    chunks: DataFrame,
    words: DataFrame,
    func: Callable[[_EncodedChunk], Columns],
    schema: str,
) -> DataFrame:
    """Join each chunk's ``unlisted`` words against ``words``, then apply ``func`` to the chunk."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(_EncodedChunk.of(batch, i))
            for batch in batches
            for i in range(batch.num_rows)
        )

    # Use a shuffle hash join on the vocabulary to avoid sorting the much larger occurrences side.
    occurrences = chunks.select("chunk", F.posexplode("unlisted").alias("pos", "word"))
    matched = occurrences.join(words.hint("shuffle_hash"), "word")
    lookups = aggregate_by(
        matched,
        "chunk",
        found=F.collect_list(F.struct("pos", *words.drop("word").columns)),
    )
    return map_partitions(
        chunks.drop("unlisted").join(lookups, "chunk", "left"),
        process_partition,
        schema,
    )


def _suffix_buckets(words: pa.Array, shape: ModelConfig) -> np.ndarray:
    """Hash each word's trailing bytes to a suffix bucket."""
    data, offsets = utf8_bytes(
        pc.binary_slice(words.cast(pa.binary()), -_ENDING_BYTES, 1 << 31)
    )
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        word_indices = np.flatnonzero(np.diff(offsets) >= i)
        suffixes[word_indices] = (
            suffixes[word_indices] << 8 | data[offsets[1:][word_indices] - i]
        )
    return (mix64(suffixes) % shape.ending_units).view(np.int64)


def _compute_suffix_classes_and_masses(
    words: DataFrame, shape: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most common class per suffix bucket (overall for empty buckets) and each class's smoothed count."""

    def with_suffix_bucket(batch: pa.RecordBatch) -> Columns:
        return {
            "ending": _suffix_buckets(batch["word"], shape),
            "word_class": batch["word_class"],
            "count": batch["count"],
        }

    bucketed = map_chunks(
        words, with_suffix_bucket, "ending int, word_class int, count long", "word"
    )
    totals = aggregate_by(
        bucketed, "ending", "word_class", tokens=F.sum("count"), words=F.count("*")
    ).toArrow()
    buckets, classes, token_counts, word_counts = (
        column.to_numpy() for column in totals.columns
    )
    votes = np.zeros((shape.ending_units, shape.classes))
    votes[buckets, classes] = word_counts
    votes += votes.sum(axis=0) / (votes.sum() + 1)
    masses = (
        np.bincount(classes, token_counts + ADDED_COUNT * word_counts, shape.classes)
        + ADDED_COUNT
    )
    return 1 + votes[:, 1:].argmax(axis=1), masses


def _count_bigrams(chunk: _EncodedChunk, parts: int) -> Columns:
    """Count a chunk's word bigrams. The final EOS token wraps around as the left context of the first text."""
    word_ids = chunk.per_word("number")
    pairs, counts = np.unique(
        np.roll(chunk.codes, 1) * len(word_ids) + chunk.codes, return_counts=True
    )
    left, right = np.divmod(pairs, len(word_ids))
    return bigram_packets(word_ids[left], word_ids[right], counts, parts)


def _count_ngrams(
    chunk: _EncodedChunk, of_listed: np.ndarray, shape: ModelConfig
) -> Columns:
    ngrams = _ngrams(
        chunk.per_word("word_class", of_listed)[chunk.codes],
        chunk.bounds,
        shape.classes,
        shape.order,
    )
    return dict(
        zip(("ngram", "count"), np.unique(ngrams, return_counts=True), strict=True)
    )


def _ngrams(
    symbols: np.ndarray, offsets: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each token as an integer. Texts are left-padded with symbol 0 (EOS)."""
    positions = np.arange(len(symbols)) - offsets[parent_indices(offsets)]
    return sum(
        np.roll(symbols, lag) * (positions >= lag) * base**lag for lag in range(order)
    )


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the class on the last axis, conditioned on the preceding axes."""
    lower_order = (
        _smooth_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    num_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


def _score_chunk(chunk: _EncodedChunk, classes: ClassParameters) -> Columns:
    shape = classes.frequent.shape
    counts = chunk.per_word("count", classes.frequent.counts)
    word_classes = chunk.per_word(
        "word_class", classes.of_listed, classes.of_endings[chunk.endings]
    )
    ngrams = _ngrams(
        word_classes[chunk.codes], chunk.bounds, shape.classes, shape.order
    )
    sum_per_doc = partial(np.add.reduceat, indices=chunk.bounds[:-1])
    return {
        "doc_id": chunk.doc_ids,
        "n_tokens": np.diff(chunk.bounds),
        "n_known": sum_per_doc((counts > 0)[chunk.codes], dtype=np.int64),
        "of_counts": sum_per_doc(np.log10(counts + ADDED_COUNT)[chunk.codes]),
        "of_classes": sum_per_doc(
            np.log10(classes.transitions / classes.masses).ravel()[ngrams]
        ),
    }
