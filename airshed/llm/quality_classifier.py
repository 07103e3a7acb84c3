"""Score document quality with an additive model of count-based features computed over the full text.

The model is fitted on a bounded sample of labelled rows and consists of a few kilobytes of lookup tables.
Scoring takes one pass over the corpus without a shuffle. Features use only the text, not the id, language or source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from airshed.llm.tasks import map_texts
from airshed.llm.texts import CharClass, TextBatch

MAX_TRAINING_ROWS = 50_000

FEATURES = (
    "log_words",
    "word_length",
    "words_per_line",
    "vocabulary_growth",
    "short_word_share",
    "doubled_word_share",
    "repeat_word_share",
    "dup_line_share",
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    batch = TextBatch(texts)
    n_words, n_lines, n_chars = (
        np.maximum(count, 1) for count in (batch.n_words, batch.n_lines, batch.n_chars)
    )
    return np.column_stack(
        [
            np.log1p(batch.n_words),
            batch.word_chars / n_words,
            batch.n_words / n_lines,
            np.log1p(batch.n_distinct_words) / np.log1p(n_words),
            batch.n_words_up_to(3) / n_words,
            batch.n_doubled_words / n_words,
            batch.n_repeat_words / n_words,
            batch.n_dup_lines / n_lines,
            batch.class_counts / n_chars[:, None],
        ]
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURES)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) using at most ``max_rows`` documents, sampled by hash.

    Invalid and null labels, and labels without a matching document, are ignored. Documents and labels are
    deduplicated by ``doc_id``, keeping the lower label on conflict. With no valid labels, the model scores
    every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    features = map_texts("text", _extract_feature_arrays, pa.list_(pa.float64())).alias(
        "features"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features)
    )
    table = (
        examples.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, table["quality"].to_numpy().astype(float), config
    )


def quality_score(model: AdditiveModel, text_col: Column | str = "text") -> Column:
    """Return the probability of label 1. Null texts are scored as empty, and texts are never truncated."""
    return map_texts(
        text_col,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        pa.float64(),
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``) on every row, including duplicates."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)
