"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams, of every length up to ``longest_gram``, shared by two
texts, normalized so that self-similarity is 1. A one-vs-rest ridge regression is solved for each language
in the span of a small set of landmark texts (the Nyström method).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.kernels.matrices import to_dense_matrix, chunk_slices, to_vector_array
from nextread.llm.batches import sorted_distinct, text_slices
from nextread.llm.columns import text_or_empty, deterministic_uniform
from nextread.llm.shipping import broadcast_model
from nextread.llm.tables import BROADCAST_ROWS, materialize
from nextread.operators.skew import top_per_group
from nextread.runtime import broadcast_if_small

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
PREDICTION_SCHEMA = "struct<lang: string, score: double>"
# N-grams are hashed to this many bits by Fibonacci hashing (the multiplier is 2^32 / golden ratio).
NGRAM_HASH_BITS = 20
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Limits on the number of texts, bytes and n-grams per matrix multiplication.
PRODUCT_TEXTS = 64
PRODUCT_BYTES = 1 << 17
PRODUCT_GRAMS = 1 << 13
# Very long texts are hashed in overlapping windows to bound memory without losing n-grams.
WINDOW_CHARS = 1 << 19
FITTING_TASKS = 12
# Inverse temperature of the softmax over regression outputs: a margin of 0.1 gives a score ratio of e.
SHARPNESS = 10.0


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    Training samples at most ``stratum_rows`` untruncated texts per language and length class (lengths within
    a factor of four), so that rare languages and short texts are not underrepresented. ``landmarks`` of
    these texts form the model's basis; there must be at least as many landmarks as languages.
    """

    longest_gram: int = 4
    landmarks: int = 384
    stratum_rows: int = 300
    ridge: float = 0.01


def extract_distinct_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes of the distinct n-grams of up to 4,096 texts. ASCII non-letters count as spaces."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        (code_points < ord("a")) | ((code_points > ord("z")) & (code_points < 128)),
        np.uint32(ord(" ")),
        code_points,
    )
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << NGRAM_HASH_BITS,
        list(map(len, padded)),
    )
    distinct_keys = np.empty(0, np.uint32)
    for start in range(0, len(code_points), WINDOW_CHARS):
        window = slice(start, start + WINDOW_CHARS + max_ngram_length - 1)
        distinct_keys = sorted_distinct(
            np.concatenate(
                [
                    distinct_keys,
                    *_iter_ngram_keys(
                        code_points[window], row_bits[window], max_ngram_length
                    ),
                ]
            )
        )
    return distinct_keys >> NGRAM_HASH_BITS, distinct_keys & (
        (1 << NGRAM_HASH_BITS) - 1
    )


def _iter_ngram_keys(
    code_points: np.ndarray, row_bits: np.ndarray, max_ngram_length: int
) -> Iterator[np.ndarray]:
    """Yield n-gram keys for each length (row in the high bits, hash in the low), skipping n-grams that span texts."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_ngram_length):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * NGRAM_HASH_MULTIPLIER
        yield (row_bits[offset:] | (hashes >> (32 - NGRAM_HASH_BITS)))[
            row_bits[: len(hashes)] == row_bits[offset:]
        ]


class SpectrumKernel:
    """Spectrum kernel over binary presence vectors, using the landmarks' n-grams as the vocabulary."""

    def __init__(self, landmarks: list[np.ndarray], max_ngram_length: int):
        self.size = len(landmarks)
        self._longest_gram = max_ngram_length
        self._landmarks = landmarks
        ngrams = sorted_distinct(np.concatenate(landmarks))
        self._width = len(ngrams)
        self._column = np.full(1 << NGRAM_HASH_BITS, self._width, np.int32)
        self._column[ngrams] = np.arange(self._width)
        self._norms = np.sqrt([len(ngrams) for ngrams in landmarks])

    def _landmark_presence(self) -> np.ndarray:
        presence = np.zeros((self._width, len(self._landmarks)), bool)
        for landmark_idx, ngrams in enumerate(self._landmarks):
            presence[self._column[ngrams], landmark_idx] = True
        return presence

    def product(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with one row per landmark n-gram."""
        products = np.zeros((len(texts), matrix.shape[1]))
        for chunk in text_slices(texts, PRODUCT_BYTES, PRODUCT_TEXTS):
            rows, ngrams = extract_distinct_ngrams(texts[chunk], self._longest_gram)
            presence = np.zeros((chunk.stop - chunk.start, self._width + 1), bool)
            presence[rows, self._column[ngrams]] = True
            for columns in chunk_slices(self._width, PRODUCT_GRAMS):
                products[chunk] += presence[:, :-1][:, columns].astype(
                    np.float32
                ) @ matrix[columns].astype(np.float32)
            products[chunk] /= np.sqrt(np.bincount(rows))[:, None]
        return products

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.product(texts, self._landmark_presence()) / self._norms

    def landmark_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        presence = self._landmark_presence()
        shared_counts = np.array(
            [presence[self._column[ngrams]].sum(axis=0) for ngrams in self._landmarks]
        )
        return shared_counts / np.outer(self._norms, self._norms)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights such that ``product(texts, weights)`` equals ``kernel(texts) @ coefficients``."""
        weights = np.zeros((self._width, coefficients.shape[1]))
        for ngrams, row in zip(self._landmarks, coefficients / self._norms[:, None]):
            weights[self._column[ngrams]] += row
        return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``languages`` is empty if there was no usable training data."""

    languages: tuple[str, ...] = ()
    spectrum: SpectrumKernel | None = None
    weights: np.ndarray | None = None

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            outputs = self.spectrum.product(texts, self.weights)[has_letter]
            languages[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``, skipping rows with no label or no letters."""
    sample = materialize(_stratified_sample(labelled_docs, settings.stratum_rows))
    language_rows = (
        sample.select("lang").distinct().limit(settings.landmarks + 1).collect()
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    if len(languages) > settings.landmarks:
        raise ValueError(
            f"there are more languages than the {settings.landmarks} landmarks"
        )
    if not languages:
        return LanguageModel()
    spectrum = SpectrumKernel(
        _collect_landmark_ngrams(sample, settings), settings.longest_gram
    )
    gram_matrix, moments = _compute_normal_equations(sample, spectrum, languages)
    coefficients = np.linalg.lstsq(
        gram_matrix + settings.ridge * spectrum.landmark_kernel(), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, spectrum, spectrum.fold(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text. Does not shuffle.

    Scores range from 0 to 1, and ties are broken alphabetically by language. Texts that are null, empty or
    have no letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    Null and duplicate ids are preserved, and an empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    )
    return predictions.select(
        "doc_id", F.col("prediction.lang").alias("lang_pred"), "prediction.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.55
) -> DataFrame:
    """Filter ``docs`` to rows classified as a known language with a score of at least ``min_score``.

    The default threshold only requires one dominant language, so texts that quote another language are kept.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.classify(texts)

    return classify(text_or_empty())


def _stratified_sample(labelled_docs: DataFrame, rows_per_stratum: int) -> DataFrame:
    """Sample texts with their ``rank`` in each stratum, deduplicating so that repeated texts cannot dominate."""
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    population = valid_docs.select(
        F.col("lang").cast("string"),
        F.floor(F.log(4.0, F.octet_length("text"))).alias("length_class"),
        deterministic_uniform("text").alias("draw"),
        text_or_empty().alias("text"),
    )
    stratum_keys = ["lang", "length_class"]
    stratum_sizes = broadcast_if_small(
        population.groupBy(*stratum_keys).agg(
            F.approx_count_distinct("draw").alias("texts")
        ),
        BROADCAST_ROWS,
    )
    candidates = population.join(stratum_sizes, stratum_keys).filter(
        F.col("draw") * F.col("texts") < 2 * rows_per_stratum
    )
    return top_per_group(
        candidates.drop("texts").distinct(), stratum_keys, ["draw"], rows_per_stratum
    )


def _collect_landmark_ngrams(
    sample: DataFrame, settings: LanguageSettings
) -> list[np.ndarray]:
    """Select landmarks round-robin across languages and their length classes, and collect their n-grams."""
    ranked_by_stratum = sample.withColumnRenamed("rank", "turn")
    ranked_by_language = top_per_group(
        ranked_by_stratum, ["lang"], ["turn", "draw"], settings.landmarks
    )
    landmarks = ranked_by_language.orderBy("rank", "lang").limit(settings.landmarks)

    @F.arrow_udf("array<int>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngrams = [
            extract_distinct_ngrams(texts[row], settings.longest_gram)[1].astype(
                np.int32
            )
            for row in chunk_slices(len(texts), 1)
        ]
        return pa.array(ngrams, pa.list_(pa.int32()))

    return [
        np.asarray(ngrams.values)
        for ngrams in landmarks.select(extract_ngrams("text")).toArrow()[0]
    ]


def _compute_normal_equations(
    sample: DataFrame, spectrum: SpectrumKernel, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute K'K and K'Y from executor partial sums, for the sample-landmark kernel K and one-hot labels Y."""
    spectrum_broadcast = broadcast_model(sample.sparkSession, spectrum)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = spectrum_broadcast.value.kernel(batch["text"])
            targets = np.eye(len(languages))[
                np.asarray(pc.index_in(batch["lang"], pa.array(languages)))
            ]
            yield pa.record_batch(
                {
                    "sums": to_vector_array(
                        (kernel.T @ np.hstack([kernel, targets])).reshape(1, -1)
                    )
                }
            )

    repartitioned = (
        sample.repartition(FITTING_TASKS)
        .sortWithinPartitions("draw")
        .select("text", "lang")
    )
    partial_sums = repartitioned.mapInArrow(
        compute_partial_sums, "sums array<double>"
    ).toArrow()["sums"]
    num_landmarks = spectrum.size
    sums = to_dense_matrix(
        partial_sums, num_landmarks * (num_landmarks + len(languages))
    ).sum(axis=0)
    return np.hsplit(sums.reshape(num_landmarks, -1), [num_landmarks])
