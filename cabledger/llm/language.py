"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram is encoded by rotating its letter vectors by their positions
and multiplying them (binding). A text is the sum of its trigram vectors (bundling), and a language prototype bundles
the trigrams of all its training texts. A text is assigned to the prototype with the highest cosine similarity.

Each trigram is weighted by the square root of its count, so that a few frequent trigrams do not dominate.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from cabledger.llm import corpus
from cabledger.llm.batches import split_batches_by_size
from cabledger.llm.corpus import passthrough_columns, restored, text_or_empty
from cabledger.llm.hashing import splitmix64

UNDETERMINED = "und"

# Prototypes are collected to the driver and sent to every task, so more labels than this raise an error.
MAX_LANGUAGES = 4096

# Long texts are processed in chunks to bound the size of the working arrays.
CHARACTERS_PER_STEP = 1 << 20

TrigramCounts = tuple[np.ndarray, np.ndarray]

_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)
_LETTER_BITS = 21
_SPACE = ord(" ")
_TRIGRAMS_PER_STEP = 128


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in ascending order, each with a unit-norm row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between unrelated vectors."""
        return self.prototypes.shape[1] ** -0.5


def fit_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from ``text``. Rows without a language or without letters are ignored."""
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(dimensions, np.int64)
        )
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                sums[lang] += _sum_trigram_vectors(
                    lang_batch["trigram"].to_numpy(),
                    lang_batch["weight"].to_numpy(),
                    dimensions,
                ).astype(np.int64)
        for lang, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": vector,
                }
            )

    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram bigint, count bigint"
    )
    # Integer weights sum exactly, so the prototypes do not depend on the partitioning.
    weights = counts.groupBy("lang", "trigram").agg(
        F.round(16 * sqrt(F.sum("count"))).alias("weight")
    )
    partial_sums = weights.mapInArrow(
        bundle_partition, "lang string, axis bigint, value bigint"
    )
    axis_sums = partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
    vector = sort_array(collect_list(struct("axis", "value")))["value"]
    fitted = (
        axis_sums.groupBy("lang")
        .agg(vector.alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if fitted.num_rows > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    prototypes = (
        pc.list_flatten(fitted["vector"])
        .to_numpy()
        .reshape(-1, dimensions)
        .astype(np.float64)
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(fitted["lang"].to_pylist()), prototypes.astype(np.float32)
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Predict a whole text's language as a struct of ``lang_pred``, ``score`` and ``margin`` over the runner-up.

    The score is the cosine similarity, clipped to [0, 1]. A text that is null or has no letters gets ``und`` with a
    score of 0, as does every text if the profiles are empty. Ties go to the first language in ascending order. Only
    the text is read, so duplicate rows get the same result.
    """

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normaliser = _TextNormaliser()
        for texts in batches:
            predictions = [
                _find_nearest_language(normaliser.trigrams(value.as_py()), profiles)
                for value in texts
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return predict(text_or_empty(text))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float | None = None,
    min_margin: float | None = None,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages``, which defaults to all fitted languages.

    ``min_score`` defaults to three times the profiles' `noise`, which rejects unknown languages. ``min_margin``
    defaults to the noise itself, which rejects ties and evenly mixed texts. If the profiles are empty and
    ``languages`` is not given, there is no basis for filtering, so every text that contains a letter is kept.
    """
    if languages is None and not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    allowed_langs = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    # The generator stops predicate pushdown from moving the expensive prediction below a caller's repartition.
    scored = docs.select(
        *passthrough_columns(docs), inline(array(detect_language("text", profiles)))
    )
    meets_score = col("score") >= (
        3 * profiles.noise if min_score is None else min_score
    )
    meets_margin = col("margin") >= (
        profiles.noise if min_margin is None else min_margin
    )
    return scored.where(
        col("lang_pred").isin(allowed_langs) & meets_score & meets_margin
    ).select(*restored(docs))


class _TextNormaliser:
    """Lowercases letters and collapses all other characters to single spaces, caching each code point's mapping."""

    def __init__(self) -> None:
        self._letter_of = np.zeros(sys.maxunicode + 1, np.int64)

    def trigrams(self, text: str) -> TrigramCounts:
        """Return the distinct trigrams, each as three code points packed into one integer, and their counts."""
        padded = f" {text} "
        letters = np.empty(0, np.int64)
        partial_counts = []
        for start in range(0, len(padded), CHARACTERS_PER_STEP):
            letters = np.concatenate(
                [
                    letters[-2:],
                    self._letters(padded[start : start + CHARACTERS_PER_STEP]),
                ]
            )
            is_letter = letters != _SPACE
            letters = letters[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
            packed = (
                letters[:-2] << 2 * _LETTER_BITS
                | letters[1:-1] << _LETTER_BITS
                | letters[2:]
            )
            partial_counts.append(np.unique(packed, return_counts=True))
        return _merge_counts(partial_counts)

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = self._letter_of.take(code_points)
        if letters.all():
            return letters
        for code_point in np.unique(code_points[letters == 0]).tolist():
            self._letter_of[code_point] = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
            )
        return self._letter_of.take(code_points)


def _merge_counts(partial_counts: list[TrigramCounts]) -> TrigramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    trigrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_trigrams, inverse_indexes = np.unique(trigrams, return_inverse=True)
    return unique_trigrams, np.bincount(inverse_indexes, counts).astype(np.int64)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normaliser = _TextNormaliser()
    for batch in split_batches_by_size(batches, "text"):
        counts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts_by_lang[lang].append(normaliser.trigrams(text))
        for lang, partial_counts in counts_by_lang.items():
            trigrams, counts = _merge_counts(partial_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(trigrams)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )


def _sum_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors. Signs are stored as bits, so multiplication is XOR."""
    offsets = np.arange(dimensions // 64, dtype=np.uint64)
    letters_by_position = (
        trigrams >> np.arange(3)[:, None] * _LETTER_BITS & (1 << _LETTER_BITS) - 1
    )
    letters = np.unique(letters_by_position)
    vectors = splitmix64(
        letters.astype(np.uint64)[:, None] * np.uint64(len(offsets)) + offsets
    )
    rotated = [np.roll(vectors, position, axis=1) for position in range(3)]
    last, middle, first = np.searchsorted(letters, letters_by_position)
    negative_weights = np.zeros(dimensions, weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAMS_PER_STEP):
        chunk = slice(start, start + _TRIGRAMS_PER_STEP)
        trigram_bits = (
            rotated[2][first[chunk]]
            ^ rotated[1][middle[chunk]]
            ^ rotated[0][last[chunk]]
        )
        negative_weights += weights[chunk] @ np.unpackbits(
            trigram_bits.view(np.uint8), axis=1
        ).astype(weights.dtype)
    return weights.sum() - 2 * negative_weights


def _find_nearest_language(
    trigram_counts: TrigramCounts, profiles: LanguageProfiles
) -> tuple[str, float, float]:
    trigrams, counts = trigram_counts
    if not len(trigrams) or not profiles.languages:
        return UNDETERMINED, 0.0, 0.0
    vector = _sum_trigram_vectors(
        trigrams, np.sqrt(counts, dtype=np.float32), profiles.prototypes.shape[1]
    )
    similarities = profiles.prototypes @ vector / np.linalg.norm(vector)
    *_, second_score, best_score = 0.0, *np.sort(similarities.clip(0, 1)).tolist()
    return (
        profiles.languages[similarities.argmax()],
        best_score,
        best_score - second_score,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, using profiles fitted on the 80% that are not ``held_out``.

    Rows with a null id are held out. Empty input returns no rows.
    """
    docs = corpus.documents(spark, data_dir)
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )
    prediction = detect_language("text", fit_profiles(docs.where(~held_out)))
    return docs.withColumn("guess", prediction).select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    )
