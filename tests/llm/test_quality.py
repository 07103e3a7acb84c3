"""Tests for the quality classifier on held-out data, and for the quality rules against pure-Python counts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.additive_model import BoostingConfig, fit_additive_model
from airshed.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from airshed.llm.quality_rules import (
    QualityThresholds,
    jensen_shannon_distance,
    evaluate_documents,
    build_language_profiles,
)
from airshed.llm.texts import CharClass, TextBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    junk,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def create_labels_df(spark, labels):
    return create_df(
        spark,
        ({"doc_id": doc_id, "quality": quality} for doc_id, quality in labels),
        LABEL_SCHEMA,
    )


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab#😀 \n\r\u00a0", max_size=60), min_size=1, max_size=5))
def test_vectorised_counts_match_reference_implementation(texts):
    batch = TextBatch(pa.array(["skipped", *texts])[1:])
    n_symbols = batch.class_counts[:, CharClass.SYMBOL]
    counts = zip(
        batch.n_words,
        batch.word_chars,
        n_symbols,
        batch.n_dup_lines,
        batch.n_repeat_words,
    )
    assert list(counts) == list(map(plain_counts, texts))


def test_learning_xor_requires_pairwise_interaction_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    additive_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingConfig(n_pairs=n))
        for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    accuracies = [
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in (additive_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.93


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    held_out = [
        (scores[row.doc_id].predicted, row.quality)
        for row in labels_df.collect()
        if scores[row.doc_id].held_out
    ]
    assert all(
        np.mean(
            [
                predicted == label
                for predicted, expected in held_out
                if expected == label
            ]
        )
        >= 0.9
        for label in (0, 1)
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    unlabelled_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    unlabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == scores


def test_classifier_handles_edge_case_rows_and_invalid_labels(spark):
    texts = [
        *map(prose, range(60)),
        *map(junk, range(60)),
        prose(99, 200_000),
        junk(99),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts), "score", "quality", "features"
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(120)]
    model = train_quality_model(docs, create_labels_df(spark, labels))
    noisy_labels_df = create_labels_df(
        spark, [*labels, *labels, (70, 1), (0, None), (1, 7), (None, 0), (999, 0)]
    )
    scored_df = score_quality(docs, model)
    rescored_df = score_quality(
        docs, train_quality_model(docs.union(docs), noisy_labels_df)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "score") == collect_sorted_rows(
        rescored_df, "doc_id", "score"
    )

    scores = collect_by_id(scored_df.drop("text"))
    assert (scores[120].predicted, scores[121].predicted) == (1, 0) and 0 <= scores[
        122
    ].score == scores[123].score <= 1
    filtered_df = drop_low_quality(docs, model, threshold=scores[120].score)
    assert filtered_df.columns == docs.columns and 120 in collect_by_id(
        filtered_df.drop("text")
    )


def test_training_sample_is_capped_and_untrained_model_scores_one_half(spark):
    docs = create_documents_df(spark, map(prose, range(20)))
    model = train_quality_model(
        docs, create_labels_df(spark, [(doc_id, 1) for doc_id in range(20)]), max_rows=4
    )
    assert model.intercept == pytest.approx(np.log(5))
    untrained_model = train_quality_model(docs.limit(0), create_labels_df(spark, []))
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(docs.limit(0), untrained_model).collect() == []


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([2, 0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_language_profiles_aggregate_all_valid_documents(spark, scattered):
    texts = [
        *map(prose, range(20)),
        *(prose(seed, lang="de") for seed in range(9)),
        "too short",
        prose(50),
    ]
    docs = create_documents_df(spark, texts, lang=["en"] * 20 + [None] * 10 + ["rare"])
    profiles = build_language_profiles(
        docs.repartition(5), QualityThresholds(common_words=12)
    )
    assert [profile.lang for profile in profiles] == ["en", None]
    for profile, lang_texts in zip(profiles, [texts[:20], texts[20:29]]):
        words_by_doc = [
            [word.lower().strip(".") for word in split_words(text)]
            for text in lang_texts
        ]
        term_freq, doc_freq = Counter(sum(words_by_doc, [])), Counter(
            word for doc_words in words_by_doc for word in set(doc_words)
        )
        assert (
            profile.words
            == sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:12]
        )
        assert profile.word_counts[:-1] == [term_freq[word] for word in profile.words]
        assert (sum(profile.word_counts), sum(profile.class_counts)) == (
            term_freq.total(),
            sum(map(len, lang_texts)),
        )


def test_rejects_outliers_and_keeps_clean_documents_across_lengths_and_language_labels(
    spark,
):
    langs = ["en", "de"] * 40
    profiles = build_language_profiles(
        create_documents_df(spark, map(prose, range(80), [200] * 80, langs), lang=langs)
    )
    no_common_words = " ".join(
        word for word in prose(7, 900).split() if len(word.strip(".")) > 4
    )
    clean_texts = [prose(100, 50), prose(101, 200_000), prose(102, lang="de")]
    texts = [
        *clean_texts,
        *map(junk, range(3)),
        no_common_words,
        junk(3),
        prose(103, 49),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(create_documents_df(spark, texts), "kept", "n_words")
    evaluated_rows = (
        evaluate_documents(docs.union(docs), profiles)
        .drop("text")
        .sort("doc_id")
        .collect()
    )
    assert evaluated_rows[::2] == evaluated_rows[1::2]
    verdicts = [(row.kept, row.base_failed) for row in evaluated_rows[::2]]
    assert verdicts == [(True, False)] * 3 + [(False, False)] * 4 + [(False, True)] * 9
    assert [row.closest_lang for row in evaluated_rows[:6:2]] == [
        "en",
        "en",
        "de",
    ] and evaluated_rows[-1].char_distance is None


def test_near_duplicate_spam_does_not_dominate_language_profile(spark):
    spam_texts = [junk(0)] * 200 + [f"{junk(0)} offer {i}" for i in range(200)]
    docs = create_documents_df(
        spark,
        [*map(prose, range(200)), *spam_texts, *EDGE_CASE_TEXTS],
        lang=[None] * 607,
    ).repartition(3)

    def get_passing_ids(thresholds: QualityThresholds) -> set[int]:
        return set(
            collect_by_id(
                evaluate_documents(docs, build_language_profiles(docs, thresholds))
                .filter("kept")
                .select("doc_id")
            )
        )

    assert get_passing_ids(QualityThresholds()) == set(range(200))
    assert get_passing_ids(QualityThresholds(max_crowd_share=1)) >= set(range(200, 600))


def test_distance_checks_skip_insufficient_data_and_count_threshold_is_inclusive(spark):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    docs = create_documents_df(spark, [junk(0), half_repeated, "x " + half_repeated])
    profiles = build_language_profiles(create_documents_df(spark, map(prose, range(9))))
    lenient_thresholds = QualityThresholds(min_char_sample=10**6, min_word_sample=10**6)
    for evaluated_df in (
        evaluate_documents(docs, profiles, lenient_thresholds),
        evaluate_documents(docs, []),
    ):
        assert collect_sorted_rows(evaluated_df, "doc_id", "kept") == [
            (0, True),
            (1, True),
            (2, False),
        ]
        assert evaluated_df.dropna(subset="word_distance").isEmpty()
    assert (
        build_language_profiles(docs.limit(0))
        == []
        == evaluate_documents(docs.limit(0), []).collect()
    )


def test_quality_counts_and_verdicts_on_sample_data(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    rows_by_id = collect_by_id(result)
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        assert rows_by_id[row.doc_id][1:6] == plain_counts(row.text)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    eligible_labels = [row for row in labels if not rows_by_id[row.doc_id].base_failed]
    pass_rates = [
        np.mean(
            [
                rows_by_id[row.doc_id].kept
                for row in eligible_labels
                if row.quality == label
            ]
        )
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.2 and pass_rates[1] > 0.99
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("by_slice(") == 1
    )
