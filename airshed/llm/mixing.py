"""Mix sources to target weights when a document may belong to several sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow allocates
each pattern's words to its sources' quotas. Each additional pass over a pattern costs more than the previous
one, so shared documents are allocated to minimise repetition. Documents are then sampled in a seeded order
within hash buckets of bounded size, which spreads a large source over many tasks.
"""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from airshed.llm.columns import unique_column_name, split_words
from airshed.llm.tasks import map_groups
from airshed.session import materialize, create_local_df

Source = str | None
SourceSet = tuple[Source, ...]

_ROUTES = "pattern array<string>, n_lots bigint, passes array<double>, source_sizes array<bigint>, targets array<double>"
_CHOICE = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "n_rows": pa.int64(),
        "size": pa.int64(),
        "pattern": pa.list_(pa.string()),
        "copies_by_source": pa.list_(pa.int64()),
    }
)
# Number of times the repetition cost increases during each pass over a pattern.
_COST_STEPS_PER_PASS = 16
# At low sampling rates, buckets grow by up to this factor so that each still yields many documents.
_MAX_LOT_GROWTH = 128


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps each source to its weight (0 if absent), or is a callable that builds that mapping from the
    observed sources. The total word budget is ``volume`` times the corpus word count. Each document is sampled
    at most ``max_passes`` times.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
    volume: float = 1.0
    max_passes: int = 2
    seed: int = 0
    lot_documents: int = 2048
    max_patterns: int = 100_000


def cyclic_weights(*weights: float) -> Callable[[list[Source]], dict[Source, float]]:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=_nulls_last_key), cycle(weights))
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap proportionally to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a source's weight cannot be negative")
    shares = dict.fromkeys(caps, 0.0)
    active_sources = sorted(
        (source for source in caps if weights.get(source)),
        key=lambda src: caps[src] / weights[src],
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(active_sources)]
    )[::-1].tolist()
    for source, remaining_weight in zip(active_sources, remaining_weights):
        shares[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= shares[source]
    return shares


class _FlowNetwork:
    """Bipartite flow network from membership patterns (word supply) to source quotas (demand)."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.wanted = dict(quotas)
        self.flow: dict[Source, dict[SourceSet, int]] = {
            source: defaultdict(int) for source in quotas
        }
        self._dead_ends: set[Source] = set()

    def _path_from(self, start: SourceSet) -> list[tuple[SourceSet, Source]]:
        """Find an augmenting path to a source with unmet demand, rerouting flow at saturated sources."""
        queue = deque([(start, source)] for source in start)
        visited = set(start)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if self.wanted[source]:
                return path
            if source not in self._dead_ends:
                for pattern in (
                    pattern for pattern, n_words in self.flow[source].items() if n_words
                ):
                    queue.extend(
                        [*path, (pattern, neighbour)]
                        for neighbour in pattern
                        if neighbour not in visited
                    )
                    visited.update(pattern)
        self._dead_ends |= visited
        return []

    def push(self, start: SourceSet, supply: int) -> None:
        while supply and (path := self._path_from(start)):
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in pairwise(path)
            ]
            bottleneck = min(
                supply,
                self.wanted[path[-1][1]],
                *(self.flow[source][pattern] for pattern, source in reverse_arcs),
            )
            for pattern, source in path:
                self.flow[source][pattern] += bottleneck
            for pattern, source in reverse_arcs:
                self.flow[source][pattern] -= bottleneck
            self.wanted[path[-1][1]] -= bottleneck
            supply -= bottleneck


def allocate_words(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourceSet, list[int]]:
    """Allocate each pattern's words to its sources using a min-cost max-flow that penalises repetition.

    The convex cost is modelled as parallel arcs of increasing cost into each pattern. All other arcs have zero
    cost, so the successive shortest path algorithm reduces to augmenting along those arcs in cost order.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_passes * _COST_STEPS_PER_PASS):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // _COST_STEPS_PER_PASS
                - size * step // _COST_STEPS_PER_PASS,
            )
    return {
        pattern: [network.flow[source][pattern] for source in pattern]
        for pattern in sizes
    }


def _find_best_swap(
    selected: np.ndarray, skipped: np.ndarray, missing: int
) -> tuple[int, int]:
    """Return indices into ``selected`` (ascending) and ``skipped`` for the swap with gain closest to ``missing``."""
    candidates = (np.searchsorted(selected, skipped - missing) + [[-1], [0]]).clip(
        0, len(selected) - 1
    )
    side, incoming = np.unravel_index(
        np.abs(skipped - selected[candidates] - missing).argmin(), candidates.shape
    )
    return candidates[side, incoming], incoming


def _select_within_budget(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return a selection mask: fill the budget greedily in order, then apply the one swap that gets closest to it."""
    # A zero-size sentinel on each side lets the swap also be a plain addition or a no-op.
    sizes, mask = np.append(sizes, [0, 0]), np.zeros(len(sizes) + 2, bool)
    for row, size in enumerate(sizes[:-1].tolist()):
        if size <= budget:
            mask[row], budget = True, budget - size
    selected = np.flatnonzero(mask)
    skipped = np.flatnonzero(~mask)
    selected = selected[np.argsort(sizes[selected], stable=True)]
    outgoing, incoming = _find_best_swap(sizes[selected], sizes[skipped], budget)
    mask[selected[outgoing]], mask[skipped[incoming]] = False, True
    return mask[:-2]


def _allocate_extra_copies(
    sizes: np.ndarray, existing_copies: np.ndarray, budget: int, max_passes: int
) -> np.ndarray:
    """Allocate extra copies totalling about ``budget`` words, always to the least-sampled documents first."""
    copies = np.zeros_like(existing_copies)
    for pass_index in range(max_passes):
        rows = np.flatnonzero((sizes > 0) & (existing_copies + copies == pass_index))
        if sizes[rows].sum() > budget:
            copies[rows] += _select_within_budget(sizes[rows], budget)
            break
        copies[rows] += 1
        budget -= sizes[rows].sum()
    return copies


def _sample_bucket(max_passes: int, lot: pa.Table) -> pa.Table:
    lot = lot.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    sizes = lot["size"].to_numpy() * lot["n_rows"].to_numpy()
    passes = lot["passes"][0].as_py()
    copies = np.zeros((len(lot), len(passes)), np.int64)
    for source_index, rate in enumerate(passes):
        copies[:, source_index] = _allocate_extra_copies(
            sizes, copies.sum(axis=1), round(rate * sizes.sum()), max_passes
        )
    return (
        lot.select(_CHOICE.names[:-1])
        .append_column(_CHOICE.names[-1], pa.array(copies.tolist()))
        .cast(_CHOICE)
    )


def _source_set(docs: DataFrame, source_col: str) -> Column:
    source_array = (
        F.col(source_col)
        if isinstance(docs.select(source_col).schema[0].dataType, ArrayType)
        else F.array(source_col)
    )
    sources = F.array_sort(F.array_distinct(source_array.cast("array<string>")))
    return F.when(F.size(sources) > 0, sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _row_hash(docs: DataFrame, source_col: str) -> Column:
    return F.xxhash64(F.xxhash64("text"), F.to_json(_source_set(docs, source_col)))


def _build_allocations(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each membership pattern's bucket count and the passes allocated to each of its sources."""
    totals = rows.groupBy("pattern").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("words"), F.count("*").alias("n")
    )
    totals = totals.limit(config.max_patterns + 1).collect()
    if len(totals) > config.max_patterns:
        raise ValueError(
            f"more than {config.max_patterns} membership patterns; merge sources or raise max_patterns"
        )
    totals.sort(key=lambda total: list(map(_nulls_last_key, total.pattern)))
    sizes = {tuple(total.pattern): total.words for total in totals}

    source_sizes = defaultdict(int)
    for pattern, size in sizes.items():
        for source in pattern:
            source_sizes[source] += size
    weights = (
        config.weights(list(source_sizes))
        if callable(config.weights)
        else config.weights
    )
    caps = {source: config.max_passes * size for source, size in source_sizes.items()}
    targets = allocate_capped_shares(config.volume * sum(sizes.values()), weights, caps)
    flows = allocate_words(
        sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_passes,
    )

    def build_row(pattern: list[Source], n_words: int, n_documents: int) -> tuple:
        passes = [flow / max(n_words, 1) for flow in flows[tuple(pattern)]]
        n_buckets = math.ceil(
            n_documents
            * np.clip(sum(passes), 1 / _MAX_LOT_GROWTH, 1)
            / config.lot_documents
        )
        return (
            pattern,
            n_buckets,
            passes,
            [source_sizes[src] for src in pattern],
            [targets[src] for src in pattern],
        )

    return create_local_df(
        rows.sparkSession,
        [build_row(*total) for total in totals],
        StructType.fromDDL(_ROUTES),
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Compute how many times to sample each document. ``source_col`` holds one source or an array of sources.

    Each output row has a ``doc_id``, its ``size`` in words, its ``copies``, and ``credits``, which lists each of
    its sources with that source's size, target and share of the copies. Documents are never split, so a bucket
    misses its budget by at most half the size of an unselected document. If ``max_passes`` prevents overlapping
    sources from all meeting their quotas, as many words as possible are allocated.

    A null source or empty array is treated as a separate null source. Null and empty texts have size 0 and are
    never sampled. Rows with the same id, text and sources (``row_hash``) are collapsed into one row weighted by
    ``n_rows``. Sampling depends only on the rows and the seed. Empty input produces empty output.
    """
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        _row_hash(docs, source_col).alias("row_hash"),
        F.size(split_words("text")).cast("long").alias("size"),
        _source_set(docs, source_col).alias("pattern"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    # Safe to broadcast: one row per pattern, bounded by max_patterns.
    allocations = F.broadcast(_build_allocations(distinct_docs, config))

    bucketed = distinct_docs.join(
        allocations.select("pattern", "n_lots", "passes"), "pattern"
    ).withColumns(
        {
            "draw": (
                sample_hash := F.xxhash64(F.lit(config.seed), "doc_id", "row_hash")
            ),
            "lot": F.pmod(sample_hash, "n_lots"),
        }
    )
    sampled = map_groups(
        bucketed,
        ["pattern", "lot"],
        partial(_sample_bucket, config.max_passes),
        _CHOICE,
    )
    source_details = F.arrays_zip(
        "pattern", "source_sizes", "targets", "copies_by_source"
    ).cast(
        "array<struct<source: string, source_size: bigint, target: double, copies: bigint>>"
    )
    copies = F.aggregate(
        "copies_by_source", F.lit(0).cast("long"), lambda total, count: total + count
    )
    return sampled.join(allocations, "pattern").select(
        *_CHOICE.names[:4], copies.alias("copies"), source_details.alias("credits")
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` samples it, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    sampled = plan_mix(docs, config, source_col).filter(F.col("copies") > 0)
    sampled = materialize(
        sampled.select(
            F.struct("doc_id", "row_hash").alias(key_col),
            F.col("copies").alias(copies_col),
        )
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        _row_hash(docs, source_col).alias("row_hash"),
    )
    joined = docs.withColumn(key_col, join_key).join(sampled, key_col)
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)
