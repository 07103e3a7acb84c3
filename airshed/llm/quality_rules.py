"""Reject documents whose character or word distributions do not match any language profile.

A language profile consists of two histograms computed over the whole corpus: character classes, and the most
common words plus one bin for all others. Documents are compared with them by Jensen-Shannon distance.
Base checks apply first: a document that is too short or too repetitive fails regardless of its distances
and is excluded from the profiles. Large groups of duplicates are downweighted so that they cannot dominate
their language's profile.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from airshed.llm.columns import sanitise_text
from airshed.llm.tasks import SLICE_BYTES, Batches, map_batches, map_texts, text_slices
from airshed.llm.texts import CharClass, TextBatch, smallest_window_hashes
from airshed.operators.lookup import join_lookup
from airshed.session import materialize, scratch_space

VERDICT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            pa.int64(),
        ),
        **dict.fromkeys(["base_failed", "kept"], pa.bool_()),
        "closest_lang": pa.string(),
        **dict.fromkeys(["char_distance", "word_distance"], pa.float64()),
    }
)

_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "kind": pa.int8(),
        "key": pa.string(),
        "n": pa.int64(),
        "n_docs": pa.int64(),
    }
)
_ALL_WORDS, _CLASS, _WORD = range(3)
_WORD_STRIP_CHARS = ".,;:!?\"'()"
# Weight of a document outside any dominant duplicate group. Integer weights keep sums independent of order.
_FULL_WEIGHT = 1000

# Per-document weight of each dominant duplicate group, keyed by language and smallest window hash.
GroupWeights = dict[tuple[str | None, int], int]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and building language profiles.

    The two distance limits apply to long texts; shorter texts get extra tolerance for sampling noise. Histograms
    with fewer than ``min_char_sample`` characters or ``min_word_sample`` words are not evaluated. The combined
    weight of one text's duplicates in a profile is capped at about ``max_crowd_share`` of its documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    min_char_sample: int = 100
    min_word_sample: int = 50
    common_words: int = 16
    min_reference_docs: int = 5
    max_languages: int = 2000
    max_crowd_share: float = 0.01

    def base_failed(self, batch: TextBatch) -> np.ndarray:
        repetitive = (
            100 * batch.n_repeat_words > self.max_repeat_percent * batch.n_words
        )
        return (batch.n_words < self.min_words) | repetitive


@dataclass(frozen=True)
class LanguageProfile:
    """A language's counts per ``CharClass`` and per common word in ``words``, with a final bin for other words."""

    lang: str | None
    class_counts: list[int]
    words: list[str]
    word_counts: list[int]


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each ``counts`` row to ``reference``: 0 for equal distributions, 1 for disjoint ones."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed, expected = (
        hist / np.maximum(hist.sum(axis=-1, keepdims=True), 1)
        for hist in (counts, reference)
    )
    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _encode_normalised_words(batch: TextBatch) -> tuple[np.ndarray, pa.Array]:
    """Return word ids and the vocabulary after lowercasing words and stripping surrounding punctuation."""
    encoded = pc.dictionary_encode(
        pc.utf8_lower(pc.utf8_trim(batch.words.values, _WORD_STRIP_CHARS))
    )
    return encoded.indices.to_numpy()[batch.words.ids], encoded.dictionary


def _collect_bounded(
    df: DataFrame, rows_per_language: int, limits: QualityThresholds
) -> list[Row]:
    rows = df.limit(rows_per_language * limits.max_languages + 1).collect()
    if len(rows) > rows_per_language * limits.max_languages:
        raise ValueError(
            f"more than {limits.max_languages} languages; check the lang column or raise max_languages"
        )
    return rows


def _compute_dominant_group_weights(
    texts: DataFrame, limits: QualityThresholds
) -> GroupWeights:
    """Compute weights for duplicate groups above ``max_crowd_share``; each language has at most ``1 / share``."""
    hashed = texts.select(
        "lang", map_texts("text", smallest_window_hashes, pa.int64()).alias("key")
    )
    size_cap = F.greatest(
        F.sum("n") * limits.max_crowd_share, F.lit(limits.min_reference_docs)
    ).alias("allowed")
    with scratch_space(texts.sparkSession):
        groups = materialize(hashed.groupBy("lang", "key").agg(F.count("*").alias("n")))
        duplicate_groups = groups.where(F.col("n") > limits.min_reference_docs)
        dominant_groups = join_lookup(
            duplicate_groups,
            groups.groupBy("lang").agg(size_cap),
            ["lang"],
            nulls_match=True,
        ).where("n > allowed")
        rows = _collect_bounded(
            dominant_groups, math.ceil(1 / limits.max_crowd_share), limits
        )
    return {
        (row.lang, row.key): math.ceil(_FULL_WEIGHT * row.allowed / row.n)
        for row in rows
    }


def _count_text_features(
    limits: QualityThresholds, crowds: GroupWeights, lang: pa.Scalar, texts: pa.Array
) -> Batches:
    batch, lang_code = TextBatch(texts), lang.as_py()
    weights = np.array(
        [
            crowds.get((lang_code, key), _FULL_WEIGHT)
            for key in smallest_window_hashes(texts).to_pylist()
        ]
    )
    weights[limits.base_failed(batch)] = 0
    (ids, vocab), doc_indices = _encode_normalised_words(batch), batch.words.owners
    distinct_doc_words = np.divmod(
        pc.unique(doc_indices * len(vocab) + ids).to_numpy(), len(vocab)
    )

    def sum_weights_by_word(
        row_indices: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        return np.bincount(word_ids, weights[row_indices], len(vocab)).astype(np.int64)

    counts_by_kind = {
        _ALL_WORDS: ([""], [weights @ batch.n_words], [weights.sum()]),
        _CLASS: (
            list(CharClass.__members__),
            weights @ batch.class_counts,
            [weights.sum()] * len(CharClass),
        ),
        _WORD: (
            vocab,
            sum_weights_by_word(doc_indices, ids),
            sum_weights_by_word(*distinct_doc_words),
        ),
    }
    for kind, (keys, counts, n_docs) in counts_by_kind.items():
        group_columns = [pa.repeat(lang, len(keys)), np.full(len(keys), kind, np.int8)]
        yield pa.record_batch(
            [*group_columns, keys, counts, n_docs], _COUNTS_SCHEMA
        ).filter(pa.array(np.asarray(counts) > 0))


def _count_features_by_language(
    limits: QualityThresholds, crowds: GroupWeights, batches: Batches
) -> Batches:
    for batch in batches:
        langs = pc.dictionary_encode(batch["lang"], null_encoding="encode")
        for lang_index, lang in enumerate(langs.dictionary):
            texts = batch["text"].filter(pc.equal(langs.indices, lang_index))
            for text_slice in text_slices(texts, 4 * SLICE_BYTES):
                yield from _count_text_features(limits, crowds, lang, texts[text_slice])


def build_language_profiles(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> list[LanguageProfile]:
    """Build a profile for each ``lang``, including null, with ``min_reference_docs`` documents passing base checks.

    All words in the corpus are counted, with partial aggregation in each task. A language's common words are
    those with the highest document frequency, with ties broken in code point order. Duplicates are all counted,
    but are downweighted when they exceed both ``max_crowd_share`` of their language and ``min_reference_docs``.
    """
    texts = docs.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    partial_counts = map_batches(
        texts,
        partial(
            _count_features_by_language,
            limits,
            _compute_dominant_group_weights(texts, limits),
        ),
        _COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("lang", "kind", "key").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    # Spark applies a limit on this rank in each task before the shuffle, so no task gets a whole vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n_docs"), "key")
    )
    top_features = totals.withColumn("rank", rank).where(
        F.col("rank") <= max(limits.common_words, len(CharClass))
    )
    languages = top_features.groupBy("lang").agg(
        F.max("n_docs").alias("n_docs"),
        F.sort_array(F.collect_list(F.struct("rank", "kind", "key", "n"))),
    )
    language_rows = _collect_bounded(
        languages.where(F.col("n_docs") >= limits.min_reference_docs * _FULL_WEIGHT),
        1,
        limits,
    )

    profiles = []
    for lang, _, feature_rows in sorted(
        language_rows, key=lambda row: (row.lang is None, row.lang)
    ):
        total, classes, words = (
            {row.key: row.n // _FULL_WEIGHT for row in feature_rows if row.kind == kind}
            for kind in range(3)
        )
        common_words = list(words)[: limits.common_words]
        counts = [words[word] for word in common_words]
        class_counts = [classes.get(name, 0) for name in CharClass.__members__]
        profiles.append(
            LanguageProfile(
                lang,
                class_counts,
                common_words,
                [*counts, sum(total.values()) - sum(counts)],
            )
        )
    return profiles


def _compare_histograms(
    counts: np.ndarray, reference: list[int], max_distance: float, min_sample: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance (NaN if the sample is too small) and its ratio to the noise-adjusted limit."""
    sample_size = counts.sum(axis=1)
    distance = np.where(
        sample_size >= max(min_sample, 1),
        jensen_shannon_distance(counts, np.array(reference)),
        np.nan,
    )
    # Chi-squared approximation: sampling n draws into k bins gives an expected squared distance of (k - 1) / (8 n ln 2).
    sampling_noise = (len(reference) - 1) / (
        8 * math.log(2) * np.maximum(sample_size, 1)
    )
    return distance, np.nan_to_num(
        distance / np.sqrt(max_distance**2 + 2 * sampling_noise)
    )


def _evaluate_texts(
    references: list[LanguageProfile], limits: QualityThresholds, texts: pa.Array
) -> pa.Array:
    batch = TextBatch(texts)
    (ids, vocab), class_counts = _encode_normalised_words(batch), batch.class_counts
    closest_lang = np.full(len(batch), None)
    distances = np.full((2, len(batch)), np.nan)
    min_ratio_sum = np.full(len(batch), np.inf)
    within_limits = np.full(len(batch), not references)
    for profile in references:
        bins = (
            pc.index_in(vocab, pa.array(profile.words, pa.string()))
            .fill_null(len(profile.words))
            .to_numpy()
        )
        word_counts = batch.histograms(
            batch.words.owners, bins[ids], len(profile.word_counts)
        )
        char_metrics = _compare_histograms(
            class_counts,
            profile.class_counts,
            limits.max_char_distance,
            limits.min_char_sample,
        )
        word_metrics = _compare_histograms(
            word_counts,
            profile.word_counts,
            limits.max_word_distance,
            limits.min_word_sample,
        )
        profile_distances, distance_ratios = np.stack(
            [char_metrics, word_metrics], axis=1
        )
        within_limits |= distance_ratios.max(axis=0) <= 1
        is_closer = (distance_ratios.sum(axis=0) < min_ratio_sum) & ~np.isnan(
            profile_distances
        ).all(axis=0)
        closest_lang[is_closer], distances[:, is_closer] = (
            profile.lang,
            profile_distances[:, is_closer],
        )
        min_ratio_sum[is_closer] = distance_ratios.sum(axis=0)[is_closer]

    base_failed = limits.base_failed(batch)
    n_symbols = batch.class_counts[:, CharClass.SYMBOL]
    counts = [
        batch.n_words,
        batch.word_chars,
        n_symbols,
        batch.n_dup_lines,
        batch.n_repeat_words,
    ]
    columns = zip(
        [*counts, base_failed, within_limits & ~base_failed, closest_lang, *distances],
        VERDICT_TYPE,
    )
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type, from_pandas=True) for values, field in columns],
        type=VERDICT_TYPE,
    )


def evaluate_documents(
    docs: DataFrame,
    references: list[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add or replace the ``VERDICT_TYPE`` columns in a single pass without a shuffle.

    A document is ``kept`` if it passes the base checks and both distances to at least one profile are within
    their limits, so an incorrect language label does not cause rejection. Without profiles, only the base checks
    apply. Reported distances are to ``closest_lang`` (the first profile on ties) and are null if the text is too
    short to evaluate. Null and empty texts have zero counts and fail. Texts are never truncated, and duplicate
    rows are all evaluated.
    """
    verdict = map_texts(
        "text", partial(_evaluate_texts, references, limits), VERDICT_TYPE
    )
    return docs.withColumns({name: verdict[name] for name in VERDICT_TYPE.names})
