"""Benchmark contamination detection using approximate string matching with a pigeonhole filter.

An item of ``m`` characters may be up to ``k = floor(error_rate * m)`` edits from a match. If it is split into
``k + 1`` pieces, at least one must match exactly, so only the windows around exact piece hits need verifying with
Myers' bit-parallel edit distance. Most hits are spurious and are pruned by applying the same argument
hierarchically (Navarro and Baeza-Yates, "Very fast and simple approximate string matching", 1999): some group
of adjacent pieces must have fewer edits than pieces. No match within the edit budget is missed.

Long items are searched as overlapping passages, each with a proportional edit budget. This also detects
documents that quote only part of an item, and keeps the cost of verifying a hit independent of item length.

Texts are lowercased for comparison, with each run of non-alphanumeric characters collapsed to one space.
The search needs no shuffle because items are broadcast in blocks of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airshed.llm.columns import unique_column_name, sanitise_text
from airshed.llm.tasks import map_texts, slices_by_size
from airshed.llm.texts import (
    CharClass,
    sizes_to_offsets,
    class_of_code_point,
    code_points,
    concat_ranges,
)
from airshed.session import materialize

LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "distance": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

_SPACE = ord(" ")
_WORD_BITS = 64
# The group check hashes characters into this many buckets. Collisions only add false positive candidates.
_FOLDED_CODES = 64
_HIT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Match tolerance and size limits for items, passages and broadcast blocks.

    Items shorter than ``min_item_chars`` after normalisation, including null and empty ones, are skipped because
    they could match any text by chance. Items longer than ``passage_chars`` are split by ``split_into_passages``.
    Each block of ``block_chars`` item characters requires one pass over the corpus.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 4_000_000
    passage_chars: int = 400

    def __post_init__(self):
        if not 0 <= self.error_rate <= 0.25 or self.min_item_chars < 1:
            raise ValueError(
                "error_rate must lie between 0 and 0.25, and min_item_chars be positive"
            )
        if self.passage_chars < 2 * self.min_item_chars:
            raise ValueError("passage_chars must be at least twice min_item_chars")


@cache
def _build_normalisation_table() -> np.ndarray:
    classes = class_of_code_point()
    table = np.where(
        classes <= CharClass.DIGIT, np.arange(len(classes)), _SPACE
    ).astype("<u4")
    for code in np.flatnonzero(classes <= CharClass.UPPER):
        table[code] = ord(chr(code).casefold()[0])
    return table


def _normalise_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and their positions in the original ``text``."""
    codes = _build_normalisation_table().take(code_points(text))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    positions = np.flatnonzero(keep_mask)
    return codes.take(positions), positions


def normalise(text: str) -> str:
    return _normalise_code_points(text)[0].tobytes().decode("utf-32-le").strip()


def split_into_passages(item: str, max_chars: int) -> list[str]:
    """Split an item into distinct passages of at most ``max_chars`` characters, with 50% overlap.

    Alternate passages tile the item, so if the whole item matches within its edit budget, some passage does too.
    Any excerpt of ``1.5 * max_chars`` characters contains a complete passage.
    """
    n_strides = 2 * math.ceil(len(item) / max_chars)
    bounds = [len(item) * i // n_strides for i in range(n_strides + 1)]
    return list(
        dict.fromkeys(item[start:end] for start, end in zip(bounds, bounds[2:]))
    )


def myers_distances(match_masks: Iterable, length):
    """Yield, for each text position, the minimum edit distance from the pattern to a substring ending there.

    ``match_masks`` gives, for each text character, a bit mask of its positions in the pattern. Masks and
    ``length`` are Python integers for one pattern of any length, or uint64 arrays for many short patterns
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    last_bit = length - 1
    all_ones = ((1 << last_bit) - 1) | (1 << last_bit)
    v_pos, v_neg, distance = all_ones, 0, length
    for eq_mask in match_masks:
        vertical = eq_mask | v_neg
        horizontal = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + ((h_pos >> last_bit) & 1) - ((h_neg >> last_bit) & 1)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(vertical | h_pos)) & all_ones
        v_neg = h_pos & vertical
        yield distance


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match for ``pattern`` in ``text``, earliest on ties."""
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    distances = [
        len(pattern),
        *myers_distances(map(masks.__getitem__, text), len(pattern)),
    ]
    return (min_distance := min(distances)), distances.index(min_distance)


class _PieceIndex:
    """An Aho-Corasick index of the pieces in a block of patterns, mapping each to its groups of adjacent pieces."""

    def __init__(self, patterns: list[str], budgets: np.ndarray):
        postings = defaultdict(list)
        groups = []
        masks = []
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, budgets.tolist())):
            bounds = [
                len(pattern) * piece // (budget + 1) for piece in range(budget + 2)
            ]
            for first, stop in pairwise([*range(0, max(budget, 1), 2), budget + 1]):
                for start, end in pairwise(bounds[first : stop + 1]):
                    postings[pattern[start:end]].append(
                        (len(groups), end - bounds[first])
                    )
                # Truncating to one machine word is safe: a match for a long group also matches its prefix.
                prefix = code_points(pattern[bounds[first] : bounds[stop]][:_WORD_BITS])
                masks.append(np.zeros(_FOLDED_CODES, np.uint64))
                np.bitwise_or.at(
                    masks[-1],
                    prefix % _FOLDED_CODES,
                    1 << np.arange(len(prefix), dtype=np.uint64),
                )
                groups.append(
                    (pattern_id, bounds[first], len(prefix), stop - first - 1)
                )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._n_uses = np.array(
            [len(piece_postings) for piece_postings in postings.values()]
        )
        self._first_use = sizes_to_offsets(self._n_uses)
        self._use_group, self._use_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._owner, self._offset, self._length, self._budget = np.array(groups).T
        self._masks = np.concatenate(masks)

    def _group_fits(
        self, groups: np.ndarray, starts: np.ndarray, folded_codes: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[groups]
        budgets = self._budget[groups]
        window_starts = starts - budgets
        mask_offsets = groups * _FOLDED_CODES
        steps = range((lengths + 2 * budgets).max())
        match_masks = (
            self._masks.take(
                mask_offsets + folded_codes.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        return (
            reduce(np.minimum, myers_distances(match_masks, lengths.astype(np.uint64)))
            <= budgets
        )

    def candidates(
        self, text: str, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (pattern ID, inclusive hit end, implied pattern start) for each hit that passes the group check."""
        positions, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        folded_codes = codes.astype(np.uint8) % _FOLDED_CODES
        for batch in slices_by_size(self._n_uses[piece_ids], _HIT_BATCH_SIZE):
            n_postings = self._n_uses[piece_ids[batch]]
            postings = concat_ranges(self._first_use[piece_ids[batch]], n_postings)
            hits = np.repeat(positions[batch], n_postings)
            groups = self._use_group[postings]
            starts = hits + 1 - self._use_end[postings]
            within_budget = self._group_fits(groups, starts, folded_codes)
            yield from np.column_stack(
                [self._owner[groups], hits, starts - self._offset[groups]]
            )[within_budget].tolist()


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class ItemMatcher:
    """Matches a block of normalised items against texts. The index is built lazily in the process that uses it."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_rate: float,
        passage_chars: int = MatchConfig.passage_chars,
    ):
        self.item_ids = [item_id for item_id, _ in items]
        passages = [split_into_passages(text, passage_chars) for _, text in items]
        self.patterns = list(chain.from_iterable(passages))
        self.item_of = np.repeat(np.arange(len(items)), list(map(len, passages)))
        self.budgets = np.array(
            [int(error_rate * len(pattern)) for pattern in self.patterns]
        )

    @cached_property
    def _index(self) -> _PieceIndex:
        return _PieceIndex(self.patterns, self.budgets)

    def _closest(
        self, pattern_id: int, text: str, start: int, end: int
    ) -> tuple[int, int, int]:
        """Return the edit distance, start and end of a pattern's best match within a window of ``text``."""
        pattern = self.patterns[pattern_id]
        distance, end_offset = find_best_match_end(pattern, text[start:end])
        length = (
            find_best_match_end(pattern[::-1], text[start : start + end_offset][::-1])[
                1
            ]
            if distance
            else len(pattern)
        )
        return distance, start + end_offset - length, start + end_offset

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        codes, positions = _normalise_code_points(" ".join(raw_texts))
        joined_text = codes.tobytes().decode("utf-32-le")
        raw_offsets = sizes_to_offsets([len(text) + 1 for text in raw_texts])
        bounds = np.searchsorted(positions, raw_offsets)

        windows = defaultdict(set)
        for pattern_id, hit, start in self._index.candidates(joined_text, codes):
            row = bounds.searchsorted(hit, "right") - 1
            budget = self.budgets[pattern_id]
            end = start + len(self.patterns[pattern_id])
            windows[row, pattern_id].add(
                (max(start - budget, bounds[row]), min(end + budget, bounds[row + 1]))
            )

        matches = defaultdict(list)
        for (row, pattern_id), hit_windows in sorted(windows.items()):
            distance, start, end = min(
                self._closest(pattern_id, joined_text, *window)
                for window in _merge_windows(hit_windows)
            )
            if distance <= self.budgets[pattern_id]:
                matches[row, self.item_of[pattern_id]].append((distance, start, end))

        leaks = [[] for _ in raw_texts]
        for (row, item_idx), item_matches in matches.items():
            distance, best_start, _ = min(item_matches)
            start, end = next(
                span
                for span in _merge_windows(match[1:] for match in item_matches)
                if best_start < span[1]
            )
            first, last = positions[[start, end - 1]] - raw_offsets[row]
            leaks[row].append(
                (
                    self.item_ids[item_idx],
                    distance,
                    first,
                    min(last + 1, len(raw_texts[row])),
                )
            )
        return pa.array(leaks, LEAKS_TYPE)


def _iter_item_blocks(
    items_df: DataFrame, config: MatchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    distinct_df = items_df.select(
        F.col("item_id").cast("long"), sanitise_text("text").alias("text")
    ).distinct()
    block, size = [], 0
    for item_id, text in distinct_df.toLocalIterator():
        pattern = normalise(text)
        if len(pattern) < config.min_item_chars:
            continue
        if block and size + len(pattern) > config.block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, pattern))
        size += len(pattern)
    if block:
        yield block


def _find_leaks_by_block(items_df: DataFrame, config: MatchConfig) -> Iterator[Column]:
    sc = items_df.sparkSession.sparkContext
    for block in _iter_item_blocks(items_df, config):
        broadcast_matcher = sc.broadcast(
            ItemMatcher(block, config.error_rate, config.passage_chars)
        )
        yield map_texts(
            "text",
            lambda texts, matcher=broadcast_matcher: matcher.value(texts),
            LEAKS_TYPE,
        )


def _with_leaks(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig, output_col: str
) -> DataFrame:
    """Add leaks as ``output_col``. The last block is searched lazily; each earlier one materializes only its matches."""
    *earlier_leaks, leaks = list(_find_leaks_by_block(items_df, config)) or [
        F.array().cast(from_arrow_type(LEAKS_TYPE))
    ]
    if not earlier_leaks:
        return docs_df.withColumn(output_col, F.sort_array(leaks))
    text_hash = F.sha2(sanitise_text("text"), 256)
    join_key = unique_column_name(docs_df, "key")
    stored_col = unique_column_name(docs_df, "stored")
    block_dfs = (
        materialize(
            docs_df.select(
                text_hash.alias(join_key), F.explode(block_leaks).alias("leak")
            )
        )
        for block_leaks in earlier_leaks
    )
    matches_df = materialize(
        reduce(DataFrame.union, block_dfs)
        .groupBy(join_key)
        .agg(F.collect_set("leak").alias(stored_col))
    )
    joined_df = docs_df.withColumn(join_key, text_hash).join(
        matches_df, join_key, "left"
    )
    return joined_df.withColumn(
        output_col, F.sort_array(F.concat(F.coalesce(stored_col, F.array()), leaks))
    ).drop(join_key, stored_col)


def mark_leaks(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each item of ``items_df`` (``item_id``, ``text``) in a text.

    Each leak has the ``item_id``, the edit ``distance`` and the match's ``start`` and ``end`` as code point offsets
    in the original text. Ties go to the earliest match. For a long item, the span is extended over matches of its
    other passages that overlap or adjoin the best one.

    ``leaks`` is empty for null or empty texts, and for all texts if there are no items. Texts and items are
    never truncated, duplicate rows are each marked, duplicate items count once, and an existing ``leaks`` column
    is replaced.
    """
    return _with_leaks(docs_df, items_df, config, "leaks")


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, in which ``mark_leaks`` finds no leaks."""
    leaks_col = unique_column_name(docs_df, "leaks")
    return (
        _with_leaks(docs_df, items_df, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
