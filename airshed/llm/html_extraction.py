"""Main text extraction from HTML pages using maximum subsequence segmentation.

Words score positive and tags negative, and one linear scan finds the contiguous region with the highest sum
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation", 2009).
A word's score is its probability of being content, and a tag's penalty is proportional to its probability of
being boilerplate. Probabilities are estimated per feature from labelled pages, whose markup identifies the article.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import sanitise_text
from airshed.llm.html_tokens import Token, tokenize
from airshed.llm.tasks import Batches, map_batches, map_texts

MAX_TRAINING_PAGES = 5000

Feature = tuple[str, str]

_FEATURE_COUNT_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "kind": pa.string(),
        "inside": pa.int64(),
        "total": pa.int64(),
    }
)
# Prior probability of being content, by zone. Determines the score of token kinds unseen in labelled pages.
_ZONE_PRIORS = {
    "article": 0.99,
    "beside article": 0.01,
    "prose": 0.97,
    "beside prose": 0.2,
}
# On unlabelled pages, links tend to be navigation. Outside the prose, words tend to be comments and headings its title.
_FEATURE_PRIORS = {
    ("prose", "link"): 0.05,
    ("beside prose", "word"): 0.04,
    ("beside prose", "link"): 0.01,
    ("beside prose", "heading"): 0.9,
    ("beside prose", "<h1>"): 0.97,
    ("beside prose", "<inline>"): 0.8,
}
_PRIOR_PSEUDOCOUNT = 20


@dataclass(frozen=True)
class FeatureWeights:
    """Token scoring weights, stored per feature as (tokens inside labelled content, total tokens)."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 3.0

    def score(self, feature: Feature) -> float:
        zone, kind = feature
        inside, total = self.counts.get(feature, (0, 0))
        content_prob = (
            inside
            + _PRIOR_PSEUDOCOUNT * _FEATURE_PRIORS.get(feature, _ZONE_PRIORS[zone])
        ) / (total + _PRIOR_PSEUDOCOUNT)
        return (
            -self.tag_cost * (1 - content_prob)
            if kind.startswith("<")
            else content_prob
        )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), earliest on ties and empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def _extract_region_text(tokens: list[Token], region: slice) -> str:
    """Return the full text of every block that overlaps ``region``, one block per line."""
    start, stop = region.start, region.stop
    while 0 < start and not tokens[start - 1].breaks:
        start -= 1
    while 0 < stop < len(tokens) and not tokens[stop].breaks:
        stop += 1
    blocks = [[]]
    for token in tokens[start:stop]:
        if token.breaks:
            blocks.append([])
        blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def main_texts(weights: FeatureWeights, pages: pa.Array) -> pa.Array:
    score, texts = cache(weights.score), []
    for html in pages.to_pylist():
        tokens = tokenize(html).tokens
        texts.append(
            _extract_region_text(
                tokens,
                find_best_region(
                    token.count * score(token.feature) for token in tokens
                ),
            )
        )
    return pa.array(texts, pa.string())


def _count_features(batches: Batches) -> Batches:
    inside_counts, total_counts = Counter(), Counter()
    for batch in batches:
        for tokens, is_labelled in (tokenize(html.as_py()) for html in batch["html"]):
            for token in tokens if is_labelled else ():
                inside_counts[token.feature] += token.count * token.in_focus
                total_counts[token.feature] += token.count
    rows = [
        (*feature, inside_counts[feature], count)
        for feature, count in total_counts.items()
    ]
    yield pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_FEATURE_COUNT_SCHEMA))
    )


def learn_weights(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> FeatureWeights:
    """Learn feature weights from the labelled pages in a sample of the ``max_pages`` lowest ``page_id`` hashes.

    If the sample has no labelled pages, the weights fall back to the built-in priors.
    """
    hashed_df = pages.select(
        F.xxhash64("page_id").alias("draw"), sanitise_text("html").alias("html")
    )
    hash_threshold = (
        hashed_df.select("draw")
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    counts_df = map_batches(
        hashed_df.filter(F.col("draw") <= F.lit(hash_threshold)),
        _count_features,
        _FEATURE_COUNT_SCHEMA,
    )
    totals = counts_df.groupBy("zone", "kind").sum("inside", "total").collect()
    return FeatureWeights(
        {(zone, kind): (inside, total) for zone, kind, inside, total in totals}
    )


def extract_main_text(pages: DataFrame, weights: FeatureWeights) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from ``html``, in one pass without a shuffle.

    Blocks are joined by newlines, with internal whitespace collapsed to one space. Scripts, styles and boilerplate
    such as adverts are excluded even inside the selected region. Null, empty and boilerplate-only pages produce
    an empty string. Pages are never truncated, and duplicate rows are preserved.
    """
    return pages.withColumn(
        "text", map_texts("html", partial(main_texts, weights), pa.string())
    )
