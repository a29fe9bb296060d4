"""Nearest-centroid language identification, using several TF-IDF centroids per language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from quotemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    share,
    sum_over_texts,
    iter_text_slices,
    utf8_bytes,
    with_text_batch_columns,
)
from quotemill.llm.corpus import valid_utf8_text
from quotemill.operators.joins import join_lookup

UNDETERMINED_LANGUAGE = "und"

_HASH_BITS = 14
_N_FEATURES = 2**_HASH_BITS
_MAX_NGRAM_SIZE = 3
# Number of texts converted to dense vectors at a time.
_SLICE_ROWS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized `centroids`, each with a language and a maximum accepted cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 6,
    examples_per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Features are hashed character n-grams of length 1 to 3. Document frequencies use all these rows.
    Centroids come from spherical k-means on at most `examples_per_language` full texts, sampled by
    hash. A language's radius is the midpoint between the `coverage` quantile of its examples'
    cosine distances and 1 (unrelated text). The model is empty if no rows qualify.
    """
    labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    idf = _compute_idf(labelled)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        slices = iter_text_slices(
            examples.sort_by("draw")["text"], max_rows=_SLICE_ROWS
        )
        vectors = np.vstack([_compute_tfidf_vectors(texts, idf) for texts in slices])
        centroids = _spherical_k_means(vectors, centroids_per_language)
        distance_quantile = np.quantile(
            1 - (vectors @ centroids.T).max(axis=1), coverage
        )
        metadata = {
            "lang": examples["lang"][0].as_py(),
            "radius": float(1 + distance_quantile) / 2,
        }
        return pa.Table.from_pylist(
            [metadata | {"centroid": row.tobytes()} for row in centroids]
        )

    examples = _sample_per_language(labelled, examples_per_language).groupBy("lang")
    rows = examples.applyInArrow(
        fit_centroids, "lang STRING, radius DOUBLE, centroid BINARY"
    ).collect()
    rows.sort()
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    languages = [row.lang for row in rows]
    radii = np.array([row.radius for row in rows])
    return LanguageModel(idf, centroids.reshape(-1, _N_FEATURES), languages, radii)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its cosine similarity `score` (0 to 1) and a `rejected` flag.

    Predicts the language of the centroid nearest to the full text, breaking ties by language name.
    The prediction is rejected if the text is outside that centroid's radius, e.g. for an unknown
    language. If the text is null or has no letters, or the model is empty, the result is `und` with
    score 0 and is rejected. All input rows are preserved, existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    shared_model = share(docs.sparkSession, model)

    def predict(texts: pa.LargeStringArray) -> tuple:
        local_model = shared_model.value
        if not local_model.languages:
            return (
                [UNDETERMINED_LANGUAGE] * len(texts),
                [0.0] * len(texts),
                [True] * len(texts),
            )
        vectors = _compute_tfidf_vectors(texts, local_model.idf)
        cosines = vectors @ local_model.centroids.T
        has_letter = vectors.any(axis=1)
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).clip(0, 1).astype(float)
        labels = np.where(
            has_letter,
            np.array(local_model.languages, object)[nearest],
            UNDETERMINED_LANGUAGE,
        )
        return labels, scores, ~has_letter | (1 - scores > local_model.radii[nearest])

    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return with_text_batch_columns(docs, schema, predict, _SLICE_ROWS)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` texts per language, downsampling to about 2x before shuffling."""
    fractions = labelled.groupBy("lang").agg(
        (2 * (sample_size + 20) / count("*")).alias("share")
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53
    candidates = labelled.select("lang", valid_utf8_text(), sample_key.alias("draw"))
    downsampled = (
        join_lookup(candidates, fractions, ["lang"]).filter("draw < share").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return downsampled.withColumn("place", row_number).filter(
        col("place") <= sample_size
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def accumulate(counts: np.ndarray, texts: pa.LargeStringArray) -> None:
        counts[:-1] += np.count_nonzero(_count_char_ngrams(texts), axis=0)
        counts[-1] += len(texts)

    counts = sum_over_texts(docs, _N_FEATURES + 1, accumulate, _SLICE_ROWS)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _compute_tfidf_vectors(texts: pa.LargeStringArray, idf: np.ndarray) -> np.ndarray:
    """Return normalized TF-IDF vectors, using square-root counts so no single n-gram dominates."""
    return _l2_normalize(np.sqrt(_count_char_ngrams(texts).astype(np.float32)) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.vecdot(vectors, vectors)).clip(1e-12)[:, None]


def _count_char_ngrams(texts: pa.LargeStringArray) -> np.ndarray:
    """Count hashed n-grams per text, lowercasing letters and mapping each non-letter to a blank."""
    data, _ = utf8_bytes(lowercased := pc.utf8_lower(texts))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    letters = (alphabet * np.strings.isalpha(alphabet.view("U1"))).take(code_points)

    # Pad with blanks before each text and after the last so n-grams never cross text boundaries.
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    letters = np.insert(letters, np.repeat(offsets, _MAX_NGRAM_SIZE), 0)
    rows = (
        offsets_to_segment_ids(offsets + _MAX_NGRAM_SIZE * np.arange(len(offsets)))
        << _HASH_BITS
    )
    hashes = np.zeros(len(rows), np.uint32)
    bins = np.empty((_MAX_NGRAM_SIZE, len(rows)), np.int64)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (
            hashes + letters[shift : shift + len(rows)] * (2 * shift + 1)
        ) * _HASH_MULTIPLIER
        np.bitwise_or(rows, hashes >> (32 - _HASH_BITS), out=bins[shift])
    counts = np.bincount(bins.ravel(), minlength=len(texts) * _N_FEATURES).reshape(
        len(texts), -1
    )
    counts[:, 0] = 0  # All-blank n-grams hash to zero.
    return counts


def _spherical_k_means(vectors: np.ndarray, k: int, max_iter: int = 20) -> np.ndarray:
    """Return at most `k` L2-normalized centroids, dropping empty clusters."""
    centroids = vectors[:: -(-len(vectors) // k)]
    assignments = None
    for _ in range(max_iter):
        prev_assignments = assignments
        assignments = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
        membership = np.sort(np.unique(assignments))[:, None] == assignments
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
    return centroids
