"""Group near duplicates by SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant within ``ceil(radius / 2)`` of both.
Each distinct fingerprint therefore emits that whole Hamming ball (2,081 variants for a radius of 3), and a
shuffle co-locates equal variants.

The shuffle key is a variant's bit prefix, which identifies its bucket. A fingerprint's variants in one bucket
are shuffled as a single row and expanded afterwards. Oversized buckets are split on a longer prefix, down to
single variants if necessary, so no task holds more than ``cell_variants`` variants however dense a group is.

Larger inputs need longer prefixes, and each combination of flipped prefix bits adds a row. However, two
fingerprints within the radius agree on one of ``radius + 1`` bit blocks, as do the variants between them. Each
block is therefore rotated to the front, and only variants that leave it unchanged are emitted. A ball is then
shuffled as one row per block until the prefix grows longer than a block.
"""

import math
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airshed.functions.literals import typed_literal
from airshed.llm.columns import unique_column_name
from airshed.llm.tasks import map_groups, map_texts
from airshed.operators.components import label_components
from airshed.session import materialize, get_shuffle_partitions

BITS = 64
SEED = 42
LINK = pa.schema({"a": pa.int64(), "b": pa.int64()})

# Initial buckets are sized this many times below the limit, so only heavily skewed ones need splitting.
_HEADROOM = 8
_BITS_PER_CUT = 12


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between linked fingerprints, and maximum variants per bucket."""

    shingle_words: int = 3
    radius: int = 3
    cell_variants: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius <= 6:
            raise ValueError(
                "shingle_words must be positive, and radius between 0 and 6"
            )

    @property
    def half_radius(self) -> int:
        return math.ceil(self.radius / 2)

    @property
    def block_bits(self) -> int:
        """The rotation block width, or 0 for no rotation, which would duplicate too many variants at larger radii."""
        return BITS // (self.radius + 1) if 1 <= self.radius <= 3 else 0


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the XXH64 hash of every shingle. A text with fewer than ``width`` words forms a single shingle."""
    # On bytes, lower() and split() only recognise ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        bits = np.unpackbits(
            _hash_shingles(text, width).view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash, the strict bitwise majority of the shingle hashes. Texts without words hash to 0."""
    return map_texts(text, partial(_compute_fingerprints, shingle_words), pa.int64())


def to_hex(fingerprint: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


@cache
def _generate_flip_masks(first: int, stop: int, most: int) -> np.ndarray:
    """Return all masks with up to ``most`` bits set in positions ``[first, stop)``, where 0 is the most significant."""
    bit_values = [1 << (BITS - 1 - position) for position in range(first, stop)]
    masks = [
        sum(subset)
        for count in range(most + 1)
        for subset in combinations(bit_values, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _part(masks: np.ndarray, first: int, stop: int) -> np.ndarray:
    return masks & np.bitwise_or.reduce(_generate_flip_masks(first, stop, 1))


@cache
def _remaining_flip_masks(
    similarity: SimHashConfig, block: int, first: int, stop: int
) -> list[np.ndarray]:
    """Return masks for bits ``[first, stop)`` that preserve the leading ``block`` bits, indexed by prior flip count."""
    masks = _generate_flip_masks(block, BITS, similarity.half_radius)
    if block:
        # In some rotation, a pair agrees on the leading block and differs in the next. The side that needs more flips
        # can always flip that differing bit, so its other variants are left to the other rotations.
        masks = masks[
            (_hamming_distance(masks, 0) <= similarity.radius // 2)
            | (_part(masks, block, 2 * block) != 0)
        ]
    prefix_flips = _hamming_distance(_part(masks, 0, first), 0)
    return [
        np.unique(_part(masks[prefix_flips == n_flips], first, stop))
        for n_flips in range(similarity.half_radius + 1)
    ]


def _flipped_bit_count() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))


def _rotation_offsets(block: int) -> list[int]:
    return list(range(0, BITS - block + 1, block)) if block else [0]


def _explode_rotations(fingerprints: DataFrame, block: int) -> DataFrame:
    """Emit each fingerprint once per block, rotated left by ``turn`` bits to move that block to the front."""
    rotations = fingerprints.select(
        F.explode(F.lit(_rotation_offsets(block))).alias("turn"), "fingerprint"
    )
    rotated = F.expr(
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
    )
    return rotations.withColumn("fingerprint", rotated)


def _rotate_right(fingerprints: np.ndarray, rotation: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return ((bits >> rotation) | (bits << (BITS - rotation))).view(np.int64)


def _expand_variants(
    rows: DataFrame, flip_masks: list[np.ndarray], depth: int
) -> DataFrame:
    """Explode each row into all variants of its ``depth``-bit prefix that its remaining ``flip_masks`` allow."""
    masks = typed_literal(
        [allowed.tolist() for allowed in flip_masks], "array<array<bigint>>"
    )
    exploded = rows.withColumn("mask", F.explode(masks[_flipped_bit_count()]))
    variant = F.col("variant").bitwiseXOR(F.col("mask"))
    bucket = F.shiftrightunsigned(variant, BITS - depth)
    return exploded.withColumns(
        {"variant": variant, "depth": F.lit(depth), "cell": bucket}
    ).drop("mask")


def assign_variant_buckets(
    fingerprints: DataFrame, similarity: SimHashConfig, block: int = 0
) -> DataFrame:
    """Assign each fingerprint to the buckets of its variants, where ``cell`` is a variant's ``depth``-bit prefix.

    The leading ``block`` bits are never flipped. Any extra columns, such as ``turn``, are part of the bucket key.
    """
    get_masks = partial(_remaining_flip_masks, similarity, block)
    extra_cols = fingerprints.drop("fingerprint").columns
    keys = [*extra_cols, "cell"]
    variants_per_rotation = (
        fingerprints.count()
        / len(_rotation_offsets(block))
        * len(get_masks(0, BITS)[0])
    )
    depth = min(
        math.ceil(
            math.log2(
                max(_HEADROOM * variants_per_rotation / similarity.cell_variants, 2)
            )
        ),
        BITS,
    )
    rows = _expand_variants(
        fingerprints.withColumn("variant", F.col("fingerprint")),
        get_masks(0, depth),
        depth,
    )
    finalised = []
    while depth < BITS:
        variants_per_row = F.lit([len(masks) for masks in get_masks(depth, BITS)])[
            _flipped_bit_count()
        ]
        bucket_sizes = rows.groupBy(*keys).agg(F.sum(variants_per_row).alias("load"))
        oversized = materialize(
            bucket_sizes.filter(F.col("load") > similarity.cell_variants).select(*keys)
        )
        if oversized.isEmpty():
            break
        finalised.append(rows.join(oversized, keys, "left_anti"))
        next_depth = min(depth + _BITS_PER_CUT, BITS)
        rows, depth = (
            _expand_variants(
                materialize(rows.join(oversized, keys, "left_semi")),
                get_masks(depth, next_depth),
                next_depth,
            ),
            next_depth,
        )
    return reduce(DataFrame.unionByName, finalised, rows).select(
        *extra_cols, "depth", "cell", "fingerprint"
    )


def _link_within_bucket(similarity: SimHashConfig, rows: pa.Table) -> pa.Table:
    """Link each source fingerprint of a variant to the source nearest that variant, if they are within ``radius``.

    Any two fingerprints within ``radius`` share a variant within ``radius // 2`` of one of them. The nearest source
    is then within ``radius`` of both, so these star graphs yield the same connected components as linking all pairs.
    """
    rotation = rows["turn"][0].as_py()
    depth = rows["depth"][0].as_py()
    fingerprints = rows["fingerprint"].to_numpy()
    base_variants = (rows["cell"].to_numpy() << (BITS - depth)) | (
        fingerprints & ((1 << (BITS - depth)) - 1)
    )
    prefix_flips = _hamming_distance(base_variants, fingerprints)
    variants = []
    sources = []
    for n_flips, masks in enumerate(
        _remaining_flip_masks(similarity, similarity.block_bits, depth, BITS)
    ):
        variants.append((base_variants[prefix_flips == n_flips, None] ^ masks).ravel())
        sources.append(np.repeat(fingerprints[prefix_flips == n_flips], len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)

    order = np.argsort(variants)
    same_as_next = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(same_as_next, False) | np.append(False, same_as_next)
    ]
    variants = variants[collision_indices]
    sources = sources[collision_indices]

    distances = _hamming_distance(variants, sources)
    sources = _rotate_right(sources, rotation)
    sources = sources[np.lexsort([sources, distances, variants])]
    nearest = sources[np.searchsorted(variants, variants)]
    is_match = (nearest != sources) & (
        _hamming_distance(nearest, sources) <= similarity.radius
    )
    endpoints = [
        np.minimum(nearest, sources)[is_match],
        np.maximum(nearest, sources)[is_match],
    ]
    return (
        pa.table(endpoints, LINK).group_by(LINK.names, use_threads=False).aggregate([])
    )


def link_fingerprints(
    fingerprints: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return verified edges ``(a, b)`` that transitively connect all distinct fingerprints within ``radius``."""
    buckets = assign_variant_buckets(
        _explode_rotations(fingerprints, similarity.block_bits),
        similarity,
        similarity.block_bits,
    )
    # Each row expands to hundreds of variants, so coalescing partitions by byte size would leave a few long tasks.
    keys = ["turn", "depth", "cell"]
    n_partitions = get_shuffle_partitions(buckets.sparkSession)
    return map_groups(
        buckets.repartition(n_partitions, *keys),
        keys,
        partial(_link_within_bucket, similarity),
        LINK,
    ).distinct()


def _find_connected_components(
    rows: DataFrame, value: str, similarity: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's component ``label``, and each label's minimum ``value`` as ``smallest``."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    edges = link_fingerprints(fingerprints, similarity).select(
        to_hex("a").alias("a"), to_hex("b").alias("b")
    )
    labelled = materialize(
        label_components(
            fingerprints.withColumn("label", to_hex("fingerprint")), "label", edges
        )
    )
    return labelled, materialize(
        labelled.groupBy("label").agg(F.min("own").alias("smallest"))
    )


def group_fingerprints(
    rows: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component."""
    rows = materialize(rows.select("doc_id", "fingerprint"))
    labelled, min_ids = _find_connected_components(rows, "doc_id", similarity)
    components = rows.join(labelled.join(min_ids, "label"), "fingerprint")
    return components.select(
        "doc_id", "fingerprint", F.col("smallest").alias("component_id")
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Texts are hashed in full after ASCII lowercasing. Null and empty texts have fingerprint zero and are linked
    like any other. Tied bits are 0. Duplicate rows are preserved, ``component_id`` is null only if all ids in
    the group are null, other columns are ignored, and empty input produces empty output.
    """
    fingerprint = simhash("text", similarity.shingle_words)
    return group_fingerprints(
        docs.select("doc_id", fingerprint.alias("fingerprint")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the minimum id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    )
    fingerprint = simhash("text", similarity.shingle_words)
    join_key = unique_column_name(docs, "identity")
    rows = docs.select(row_key.alias("identity"), fingerprint.alias("fingerprint"))
    keys_to_keep = _find_connected_components(rows, "identity", similarity)[1].select(
        F.to_json("smallest").alias(join_key)
    )
    # A flat key lets the join reuse the deduplication shuffle, so the texts are shuffled only once.
    return (
        docs.withColumn(join_key, F.to_json(row_key))
        .dropDuplicates([join_key])
        .join(keys_to_keep, join_key, "left_semi")
        .drop(join_key)
    )
