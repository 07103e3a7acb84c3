"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations_with_replacement
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airshed.llm import queries, simhash
from airshed.llm.simhash import SimHashConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints: list[int], radius: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def compute_expected_rows(texts: list[str | None]) -> list[tuple]:
    fingerprints = list(map(plain_fingerprint, texts))
    return list(
        zip(
            range(len(texts)),
            (f"{value:016x}" for value in fingerprints),
            brute_force_groups(fingerprints, 3),
        )
    )


def flip_random_bits(
    value: int, n_bits: int, rng: random.Random, places: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(places), n_bits))


def table(spark, fingerprints: list[int]):
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = (
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in enumerate(signed_values)
    )
    return create_df(spark, rows, "doc_id long, fingerprint long")


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(3, 2**20), (3, 2**13), (2, 2**20), (0, 2**20)]
)
def test_groups_match_brute_force_for_chains_and_dense_clusters(
    spark, radius, cell_variants
):
    rng, fingerprints = random.Random(radius), []
    for start in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        fingerprints.append(start)
        for _ in range(8):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.randint(0, 4), rng)
            )
    fingerprints += [
        flip_random_bits(fingerprints[-1], rng.randint(1, 5), rng, places=20)
        for _ in range(150)
    ]
    rng.shuffle(fingerprints)
    groups = simhash.group_fingerprints(
        table(spark, fingerprints),
        SimHashConfig(radius=radius, cell_variants=cell_variants),
    )
    assert collect_sorted_rows(groups, "doc_id", "component_id") == list(
        enumerate(brute_force_groups(fingerprints, radius))
    )


def test_oversized_buckets_are_split_without_losing_variants(spark):
    cluster_df = table(spark, list(range(40))).select("fingerprint")
    bucket_sizes, total = {}, 0
    for depth, bucket, fingerprint in simhash.assign_variant_buckets(
        cluster_df, SimHashConfig(cell_variants=10_000)
    ).collect():
        remaining_flips = 2 - (bucket ^ fingerprint >> (64 - depth)).bit_count()
        free_bits = 64 - depth
        n_variants = sum(
            [1, free_bits, free_bits * (free_bits - 1) // 2][: remaining_flips + 1]
        )
        bucket_sizes[depth, bucket], total = (
            bucket_sizes.get((depth, bucket), 0) + n_variants,
            total + n_variants,
        )
    assert (
        max(bucket_sizes.values()) <= 10_000
        and total == 40 * 2081
        and len({depth for depth, _ in bucket_sizes}) > 2
    )


@pytest.mark.parametrize("size", [1000, 100_000])
def test_shuffles_one_row_per_fingerprint_block_regardless_of_corpus_size(spark, size):
    with patch.object(
        simhash, "map_groups", wraps=simhash.map_groups
    ) as map_groups_spy:
        simhash.link_fingerprints(
            spark.range(size).select(F.xxhash64("id").alias("fingerprint"))
        )
    shuffled_df = map_groups_spy.call_args.args[0]
    assert shuffled_df.count() == 4 * size
    assert shuffled_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_variant_shuffle_uses_aqe_initial_partition_count(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 20})
    with patch.object(
        simhash, "map_groups", wraps=simhash.map_groups
    ) as map_groups_spy:
        simhash.link_fingerprints(table(spark, [1, 2, 3]))
    assert map_groups_spy.call_args.args[0].rdd.getNumPartitions() == 20


@pytest.mark.parametrize(
    ("radius", "cell_variants"),
    [(1, 2**20), (2, 2**20), (3, 2**20), (3, 600), (4, 2**20)],
)
def test_isolated_pairs_within_radius_are_linked_regardless_of_bit_positions(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    fingerprints = []
    expected = []
    for n_bits in range(1, radius + 2):
        for block_offsets in combinations_with_replacement(range(0, 64, 16), n_bits):
            mask = sum(
                flip_random_bits(0, block_offsets.count(offset), rng, places=16)
                << offset
                for offset in set(block_offsets)
            )
            fingerprints += [base := rng.getrandbits(64), base ^ mask]
            if n_bits <= radius:
                expected.append(
                    sorted(
                        np.array(fingerprints[-2:], np.uint64).view(np.int64).tolist()
                    )
                )
    edges = simhash.link_fingerprints(
        table(spark, fingerprints),
        SimHashConfig(radius=radius, cell_variants=cell_variants),
    )
    assert collect_sorted_rows(edges) == collect_sorted_rows(expected)


def test_rotated_masks_cover_entire_hamming_ball():
    masks = simhash._remaining_flip_masks(SimHashConfig(), 16, 0, 64)[0]
    hamming_ball = np.unique(
        [
            simhash._rotate_right(masks, offset)
            for offset in simhash._rotation_offsets(16)
        ]
    )
    assert (
        len(hamming_ball) == 2081
        and np.bitwise_count(hamming_ball.view(np.uint64)).max() == 2
    )


def test_grouping_preserves_rows_with_null_or_duplicate_ids_and_texts(spark):
    docs = create_documents_df(
        spark,
        [prose(1), prose(1), prose(1), prose(2), None, ""],
        doc_id=[7, 7, None, None, 3, 4],
    )
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == collect_sorted_rows(
        [(7, 7), (7, 7), (None, 7), (None, None), (3, 3), (4, 3)]
    )


def test_grouping_handles_edge_cases_long_texts_and_tied_bit_votes(spark):
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of shingles",
        "TWO words",
        long_text,
        long_text.upper() + " more",
        prose(2),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts), "fingerprint", "label", "component_id"
    )
    groups = simhash.find_near_duplicate_groups(docs)
    assert collect_sorted_rows(
        groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))
    ) == compute_expected_rows(texts)
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1),
        prose(2),
        prose(3),
        prose(3),
        prose(4),
        None,
        "",
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, doc_id=[5, 5, 6, 5, None, 9, None, 2, 1]),
        "identity",
        "fingerprint",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = [(5, prose(1)), (5, prose(2)), (9, prose(3)), (None, prose(4)), (1, "")]
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(expected)


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        row.text
        for row in queries.read_table(spark, sample_dir, "documents")
        .sort("doc_id")
        .collect()
    ]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == compute_expected_rows(texts)
