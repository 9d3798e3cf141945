"""Language identification with a string kernel.

The blended spectrum kernel counts the character n-grams that two texts share, of all lengths up to
a limit, normalized so that a text scores 1 against itself. A one-vs-rest kernel ridge regression is
fitted for each language, using a Nystroem approximation based on a few landmark texts. Because the
kernel is an inner product of presence vectors, the landmarks and their coefficients combine into
one weight matrix, and a batch of texts is scored with a single matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, row_number, xxhash64

from wattloom.llm.batches import batched_udf, broadcast_model, sorted_distinct
from wattloom.llm.expressions import null_to_empty
from wattloom.operators.distribution import Lookup
from wattloom.storage.workspace import materialize

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_CHUNK = 1 << 20
_MATMUL_BATCH_SIZE = 64
_FITTING_TASKS = 8


@dataclass(frozen=True)
class KernelConfig:
    """Training settings. ``max_examples`` caps the sample and is split evenly across languages."""

    longest_gram: int = 4
    max_examples: int = 4_000
    landmarks: int = 384
    ridge: float = 0.05


def hash_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return a text's distinct n-gram hashes, ignoring case, digits and ASCII punctuation."""
    normalized = (
        f" {text.lower()} ".encode().translate(_ASCII_NON_LETTERS_TO_SPACE).decode()
    )
    hashes = np.empty(0, np.uint32)
    for start in range(0, len(normalized), _CHARACTERS_PER_CHUNK):
        chunk = normalized[start : start + _CHARACTERS_PER_CHUNK + max_ngram_length - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        ngrams = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, max_ngram_length):
            prefixes = ngrams[-1][:-1]
            ngrams.append(
                ((prefixes ^ (prefixes >> 15)) + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        hashes = sorted_distinct(
            np.append(hashes, np.concatenate(ngrams) >> (32 - _NGRAM_HASH_BITS))
        )
    return hashes.view(np.int32)


class _PresenceMatrixBuilder:
    """Builds presence matrices with one column per observed n-gram, reusing one index buffer."""

    def __init__(self):
        self._column = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)

    def matrix(self, ngram_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary and a matrix with one L2-normalized presence row per n-gram set."""
        vocabulary = sorted_distinct(np.concatenate(ngram_sets))
        self._column[vocabulary] = np.arange(len(vocabulary))
        features = np.zeros((len(ngram_sets), len(vocabulary)), np.float32)
        for row, ngrams in zip(features, ngram_sets):
            row[self._column.take(ngrams)] = len(ngrams) ** -0.5
        return vocabulary, features

    def blocks(
        self, ngram_sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(ngram_sets), _MATMUL_BATCH_SIZE):
            yield self.matrix(ngram_sets[start : start + _MATMUL_BATCH_SIZE])


def kernel_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the pairwise presence kernel between the n-gram sets in ``left`` and ``right``."""
    builder = _PresenceMatrixBuilder()

    def multiply_blocks(left_block: tuple, right_block: tuple) -> np.ndarray:
        _, left_idx, right_idx = np.intersect1d(
            left_block[0], right_block[0], assume_unique=True, return_indices=True
        )
        return (
            left_block[1].take(left_idx, axis=1)
            @ right_block[1].take(right_idx, axis=1).T
        )

    columns = list(builder.blocks(right))
    blocks = [
        [multiply_blocks(row, column) for column in columns]
        for row in builder.blocks(left)
    ]
    return np.block(blocks).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with a weight per landmark n-gram and language, so corpus size does not grow it."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def regressions(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Score each n-gram set per language: about 1 for its own language and 0 for the others."""
        scores = []
        for ngrams, features in _PresenceMatrixBuilder().blocks(ngram_sets):
            indices = np.searchsorted(self.grams, ngrams).clip(max=len(self.grams) - 1)
            in_vocabulary = (self.grams[indices] == ngrams).astype(np.float64)
            scores.append(features @ (self.weights[indices] * in_vocabulary[:, None]))
        return np.concatenate(scores)

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the top-scoring language for each text, with its score clipped to [0, 1]."""
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            index for index, text in enumerate(texts) if _LETTER.search(text)
        ]
        if valid_indices and self.languages:
            scores = self.regressions(
                [hash_ngrams(texts[i], self.longest_gram) for i in valid_indices]
            )
            best_matches = zip(
                scores.argmax(axis=1).tolist(), scores.max(axis=1).clip(0, 1).tolist()
            )
            for index, (language_index, score) in zip(valid_indices, best_matches):
                predictions[index] = (self.languages[language_index], round(score, 6))
        return predictions


def _sample_examples(labelled_docs: DataFrame, config: KernelConfig) -> DataFrame:
    """Return a deterministic sample stratified by language.

    The columns are ``lang``, ``spectrum`` (n-gram hashes) and ``place`` (a pseudorandom sort key
    within the language).
    """
    valid_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    language_counts = Lookup(materialize(valid_docs.groupBy("lang").count()), ["lang"])
    uniform = pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
    ngrams_udf = batched_udf(
        lambda texts: [
            hash_ngrams(text, config.longest_gram) for text in texts.to_pylist()
        ],
        "array<int>",
    )
    sampled = materialize(
        language_counts.join(valid_docs, ["doc_id"], "inner")
        .withColumn("place", uniform * col("count"))
        .filter(col("place") < config.max_examples / max(language_counts.size, 1))
        .select("lang", "place", ngrams_udf(make_valid_utf8("text")).alias("spectrum"))
    )
    return sampled.orderBy("place", "lang").limit(config.max_examples)


def _compute_normal_equations(
    examples: DataFrame, landmarks: list[np.ndarray], languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the example-landmark kernel K, using a fixed number of tasks."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = kernel_matrix(
                [row.values.to_numpy() for row in batch["spectrum"]], landmarks
            )
            targets = [
                [label == lang for lang in languages]
                for label in batch["lang"].to_pylist()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        examples.repartition(_FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partials)
    return total[:, : len(landmarks)], total[:, len(landmarks) :]


def fit_language_model(
    labelled_docs: DataFrame, config: KernelConfig = KernelConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of ``text`` and ``lang``, using ``doc_id`` only for sampling.

    Rows with no label or no letters are skipped. If no rows remain, the returned model has no
    languages.
    """
    examples = _sample_examples(labelled_docs, config)
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), config.longest_gram, np.empty(0, np.int32), np.empty((0, 0))
        )
    rank = row_number().over(Window.partitionBy("lang").orderBy("place"))
    landmark_rows = (
        examples.withColumn("turn", rank)
        .orderBy("turn", "lang")
        .limit(config.landmarks)
    )
    landmarks = [
        row.values.to_numpy()
        for row in landmark_rows.select("spectrum").toArrow()["spectrum"]
    ]

    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    is_stable = eigenvalues > 1e-6 * eigenvalues[-1]
    basis = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    gram_matrix, moments = _compute_normal_equations(examples, landmarks, languages)
    regularized = basis.T @ gram_matrix @ basis + config.ridge * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(regularized, basis.T @ moments)

    vocabulary = sorted_distinct(np.concatenate(landmarks))
    weights = np.zeros((len(vocabulary), len(languages)), np.float32)
    for landmark, landmark_coefs in zip(landmarks, coefficients):
        weights[np.searchsorted(vocabulary, landmark)] += landmark_coefs / np.sqrt(
            len(landmark)
        )
    return LanguageModel(languages, config.longest_gram, vocabulary, weights)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(spark, model)
    predict_udf = batched_udf(
        lambda texts: model_broadcast.value.predict(texts.to_pylist()),
        "lang_pred string, score double",
    )
    return predict_udf(make_valid_utf8(null_to_empty("text")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each input row.

    Predictions use only the text, without truncation. Text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Ties go to the first
    language in code point order. Null and duplicate ids are passed through, other columns are
    ignored, and empty input produces an empty result.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the unchanged rows predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If the model has none, only rows whose
    text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER.pattern))
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.filter(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )
