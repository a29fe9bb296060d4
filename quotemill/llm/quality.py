"""Document quality classifier trained on graded ratings by ordinal regression on hashed text."""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, xxhash64

from quotemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    share,
    utf8_bytes,
    with_text_batch_columns,
)
from quotemill.llm.corpus import text_or_empty
from quotemill.llm.ordinal import SparseRows, fit_ordinal, compute_tail_probabilities
from quotemill.llm.terms import BYTE_KINDS, PUNCTUATION, Terms, hash_terms
from quotemill.workspace import materialize_measured

_TERM_BITS = 22
_STEM_BYTES = 4, 5
# Each style metric activates one binary feature per threshold that it exceeds.
_STYLE_THRESHOLDS = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_N_STYLE_METRICS = 5
N_FEATURES = 2**_TERM_BITS + _N_STYLE_METRICS * len(_STYLE_THRESHOLDS)


@dataclass(frozen=True)
class QualityModel:
    """Feature `weights`, the sorted distinct `grades`, and the `thresholds` between them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `grade`: 0 for low quality, 1 for good but toxic, 2 for usable text.

    The grade is null if a label needed to determine it is missing.
    """
    grade = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END AS grade"
    return labels.selectExpr("doc_id", grade)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    max_entries: int = 10_000_000,
    penalty: float = 0.5,
) -> QualityModel:
    """Train a quality model on the documents that have a numeric `grade` in `ratings`.

    Training uses a hash-based sample of at most `max_examples` whole documents, downsampled further
    if needed to about `max_entries` feature entries in total. Null ids and grades are skipped.
    Duplicate ids use the minimum grade and the minimum text. With fewer than two distinct grades,
    the model always predicts the only grade, or 0 if there is none.
    """
    doc_grades = (
        ratings.dropna(subset=["grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_grades = doc_grades.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_grades = matched_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_grades), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )
    featurized = with_text_batch_columns(
        examples, "features ARRAY<INT>", _extract_feature_lists
    ).drop("text")
    materialized, n_entries = materialize_measured(
        featurized, "examples", F.sum(size("features"))
    )
    sample_fraction = max_entries / (n_entries or 1)
    normalized_hash = pmod(F.hash("doc_id"), lit(2**20)) / 2**20
    sample = (
        materialized.filter(normalized_hash < sample_fraction)
        .toArrow()
        .sort_by("doc_id")
    )

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    lengths = pc.list_value_length(sample["features"]).to_numpy()
    features = pc.list_flatten(sample["features"]).to_numpy()
    rows = SparseRows(features, lengths_to_offsets(lengths))
    weights, thresholds = fit_ordinal(rows, levels, N_FEATURES, penalty)
    return QualityModel(
        weights, thresholds, grades.astype(float) if len(grades) else np.zeros(1)
    )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, the probability of `min_grade` or higher.

    `min_grade` defaults to the model's highest grade. Both column names are prefixed with `prefix`
    and overwrite existing columns of the same name. Each row is scored only on its full text, with
    null treated as empty. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    min_level = (
        len(model.grades) - 1
        if min_grade is None
        else np.searchsorted(model.grades, min_grade)
    )

    def predict(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        local_model = broadcast_model.value
        tail_probs = compute_tail_probabilities(
            extract_text_features(texts).dot(local_model.weights),
            local_model.thresholds,
        )
        return (
            -np.diff(tail_probs, axis=1) @ local_model.grades,
            tail_probs[:, min_level],
        )

    schema = f"{prefix}expected_grade DOUBLE, {prefix}tail_probability DOUBLE"
    return with_text_batch_columns(docs, schema, predict)


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, where P(grade >= `min_grade`) >= `min_probability`."""
    prefix = f"quality_{uuid4().hex}_"
    scored = with_quality(docs, model, min_grade, prefix)
    filtered = scored.filter(col(f"{prefix}tail_probability") >= min_probability)
    return filtered.drop(f"{prefix}expected_grade", f"{prefix}tail_probability")


def extract_text_features(texts: pa.LargeStringArray) -> SparseRows:
    """Extract binary features for each text's hashed terms, stems and exceeded style thresholds."""
    terms = hash_terms(texts)
    row_idx, buckets, _ = terms.with_stems(*_STEM_BYTES).frequencies(_TERM_BITS)
    style_metrics = _compute_style_metrics(texts, terms)
    style_row_idx, style_features = np.nonzero(
        (style_metrics[:, :, None] > _STYLE_THRESHOLDS).reshape(len(texts), -1)
    )
    row_idx = np.concatenate([row_idx, style_row_idx])
    features = np.concatenate([buckets, 2**_TERM_BITS + style_features])[
        np.argsort(row_idx, kind="stable")
    ]
    offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    return SparseRows(features.astype(np.int32), offsets)


def _compute_style_metrics(texts: pa.LargeStringArray, terms: Terms) -> np.ndarray:
    """Compute five style metrics in [0, 1] for each text.

    These are the fractions of uppercase bytes, punctuation bytes, duplicate terms and terms equal
    to the term two positions earlier, followed by a brevity score.
    """
    data, offsets = utf8_bytes(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(BYTE_KINDS), np.uint8)
    hashes = terms.hashes
    row_idx = offsets_to_segment_ids(terms.offsets)
    n_terms = np.diff(terms.offsets)
    n_distinct = np.bincount(terms.frequencies(_TERM_BITS)[0], minlength=len(texts))
    is_lag2_repeat = np.zeros(len(hashes), bool)
    is_lag2_repeat[2:] = (hashes[2:] == hashes[:-2]) & (row_idx[2:] == row_idx[:-2])
    metrics = [
        _fraction_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets),
        _fraction_per_segment(byte_kinds == PUNCTUATION, offsets),
        1 - (n_distinct + 1) / (n_terms + 1),
        _fraction_per_segment(is_lag2_repeat, terms.offsets),
        8 / (8 + n_terms),
    ]
    return np.column_stack(metrics)


def _fraction_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(
        offsets
    ).clip(1)


def _extract_feature_lists(texts: pa.LargeStringArray) -> list[pa.Array]:
    rows = extract_text_features(texts)
    return [pa.ListArray.from_arrays(rows.offsets.astype(np.int32), rows.features)]
