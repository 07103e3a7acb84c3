"""Detect credentials in text using three base regex patterns and formats inferred from labelled credentials.

Every long run of credential characters is a candidate. A candidate is reported if it is far more likely under
a format's automaton than under the background model, a character bigram model of the whole corpus excluding
the patterns' matches. This detects keys by their format, even without a prefix such as ``password =``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.automata import ALPHABET, Automaton, infer_automaton
from airshed.llm.columns import sanitise_text
from airshed.llm.tasks import Batches, map_batches, map_texts, text_slices
from airshed.llm.texts import sizes_to_offsets, concat_ranges

# Maps kind to (regex, minimum value length). Each regex ends with its only capture group, the secret value.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
INFERRED_KIND = "format"
SECRET_KINDS = [*BASE_PATTERNS, INFERRED_KIND]

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "like": pa.string(),
            "bits": pa.float64(),
            "value_start": pa.int64(),
        }
    )
)

_CREDENTIALS_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_BIGRAM_COUNT_SCHEMA = pa.schema({"pair": pa.int64(), "n": pa.int64()})
# A candidate is a maximal run of alphabet characters, or a segment of one between path and name separators (+/.).
_CANDIDATE_ALPHABETS = [ALPHABET, re.sub("[+/.]", "", ALPHABET)]
_MEMBERSHIP_TABLES = [
    bytes(chr(code) in alphabet for code in range(256))
    for alphabet in _CANDIDATE_ALPHABETS
]


@dataclass(frozen=True)
class ScanConfig:
    """Detection thresholds and training limits for secret scanning.

    A candidate needs at least ``min_length`` characters, and is reported if its log-likelihood ratio is at least
    ``min_bits``. Each format is fitted on at most ``max_examples`` credentials of at most ``max_example_length``
    characters.
    """

    min_length: int = 16
    min_bits: float = 20.0
    max_examples: int = 1000
    max_example_length: int = 256
    max_formats: int = 1000


@dataclass(frozen=True)
class SecretModel:
    """One automaton per credential kind, plus a background model of log2 ASCII transition probabilities."""

    formats: dict[str, Automaton]
    ordinary: np.ndarray
    scanning: ScanConfig


def _find_base_spans(texts: pa.Array) -> list[list[tuple[int, int, str, int]]]:
    """Return ``(start, end, kind, value_start)`` for every base pattern match in each text."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        # Arrow's regex matcher is much faster but returns no offsets, so use it to prefilter the texts.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row].extend(
                (*match.span(), kind, match.start(1))
                for match in matches
                if len(match[1]) >= min_length
            )
    return spans


class _ConcatenatedTexts:
    """Texts in one buffer, each surrounded by newlines, with one ASCII byte per code point and a matched-value mask."""

    def __init__(self, texts: pa.Array):
        self.text = "\n".join(["", *texts.to_pylist(), ""]).encode("ascii", "replace")
        self.codes = np.frombuffer(self.text, np.uint8)
        self.pairs = (self.codes[:-1].astype(np.uint16) << 7) | self.codes[1:]
        self.origins = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        self.spans, self.covered = _find_base_spans(texts), np.zeros(
            len(self.codes), bool
        )
        for offset, text_spans in zip(self.origins, self.spans):
            for _, end, _, value_start in text_spans:
                self.covered[offset + value_start : offset + end] = True


def _find_candidates(text: bytes, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    spans = set()
    for table in _MEMBERSHIP_TABLES:
        alphabet_mask = text.translate(table)
        min_run = b"\1" * min_length
        end = 0
        while (start := alphabet_mask.find(min_run, end)) >= 0:
            end = alphabet_mask.find(b"\0", start)
            candidate = text[start:end]
            if len(candidate.strip(b".")) >= min_length:
                spans.add(
                    (
                        end - len(candidate.lstrip(b".")),
                        start + len(candidate.rstrip(b".")),
                    )
                )
    return np.array(sorted(spans), np.int64).reshape(-1, 2).T


def _find_likely_candidates(
    model: SecretModel, joined: _ConcatenatedTexts
) -> Iterator[tuple[int, int, str, float]]:
    """Yield (start, end, best format, log-likelihood ratio) for candidates that reach ``min_bits``, highest first."""
    starts, ends = _find_candidates(joined.text, model.scanning.min_length)
    background_log_probs = model.ordinary.take(
        joined.pairs[concat_ranges(starts - 1, ends - starts)]
    )
    ratios = np.array(
        [
            automaton.log_likelihood(joined.codes, starts, ends)
            for automaton in model.formats.values()
        ]
    )
    ratios -= np.add.reduceat(
        background_log_probs, sizes_to_offsets(ends - starts)[:-1]
    )
    scores = ratios.max(axis=0)
    format_names = list(model.formats)
    for index in sorted(
        np.flatnonzero(scores >= model.scanning.min_bits),
        key=lambda index: -scores[index],
    ):
        yield starts[index], ends[index], format_names[
            ratios[:, index].argmax()
        ], scores[index]


def find_secrets(model: SecretModel, texts: pa.Array) -> pa.Array:
    joined = _ConcatenatedTexts(texts)
    spans = [
        [(*span, None, None, value_start) for *span, value_start in text_spans]
        for text_spans in joined.spans
    ]
    for start, end, format_name, score in (
        _find_likely_candidates(model, joined) if model.formats else ()
    ):
        if not joined.covered[start:end].all():
            joined.covered[start:end] = True
            row = joined.origins.searchsorted(start, "right") - 1
            offset = joined.origins[row]
            spans[row].append(
                (
                    start - offset,
                    end - offset,
                    INFERRED_KIND,
                    format_name,
                    score,
                    start - offset,
                )
            )
    return pa.array(
        [
            sorted(
                text_spans,
                key=lambda span: (span[0], SECRET_KINDS.index(span[2]), span[1]),
            )
            for text_spans in spans
        ],
        SPANS_TYPE,
    )


def _extract_credentials(texts: pa.Array) -> pa.Array:
    matches = zip(texts.to_pylist(), _find_base_spans(texts))
    values = [
        [(kind, text[start:end]) for _, end, kind, start in spans if kind != "hex"]
        for text, spans in matches
    ]
    return pa.array(values, _CREDENTIALS_TYPE)


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Extract the ``kind`` and ``value`` of secret assignments and access keys, excluding bare hex strings."""
    return docs.select(
        F.inline_outer(map_texts("text", _extract_credentials, _CREDENTIALS_TYPE))
    )


def _count_background_bigrams(batches: Batches) -> Batches:
    counts = np.zeros(128 * 128, np.int64)
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            joined = _ConcatenatedTexts(batch["text"][row_slice])
            counts += np.bincount(
                joined.pairs[~joined.covered[1:]], minlength=len(counts)
            )
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], _BIGRAM_COUNT_SCHEMA
    )


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    partial_counts = map_batches(
        docs.select(sanitise_text("text").alias("text")),
        _count_background_bigrams,
        _BIGRAM_COUNT_SCHEMA,
    )
    counts = np.ones((128, 128))
    for bigram, count in partial_counts.groupBy("pair").sum("n").collect():
        counts.flat[bigram] += count
    # Ordinary text includes foreign words and names, so smooth the model to avoid near-zero bigram probabilities.
    return np.log2(
        0.95 * counts / counts.sum(axis=1, keepdims=True) + 0.05 / len(ALPHABET)
    )


def _sample_examples(
    credentials: DataFrame, config: ScanConfig
) -> dict[str, list[str]]:
    trimmed = credentials.select(
        F.col("kind").cast("string"), F.btrim("value", F.lit(".=")).alias("value")
    )
    value_pattern = f"\\A[{re.escape(ALPHABET)}]{{{config.min_length},{config.max_example_length}}}\\z"
    valid_credentials = trimmed.filter(
        F.isnotnull("kind") & F.col("value").rlike(value_pattern)
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    )
    sample = valid_credentials.withColumn("rank", rank).filter(
        F.col("rank") <= config.max_examples
    )

    examples = defaultdict(list)
    for kind, value, _ in sample.limit(
        config.max_formats * config.max_examples + 1
    ).collect():
        examples[kind].append(value)
    if len(examples) > config.max_formats:
        raise ValueError(
            f"more than {config.max_formats} kinds of credentials; merge some or raise max_formats"
        )
    return examples


def learn_secret_model(
    docs: DataFrame, credentials: DataFrame, config: ScanConfig = ScanConfig()
) -> SecretModel:
    """Infer a format per ``kind`` from the values in ``credentials``, and fit the background model on all ``docs``.

    Credentials are deduplicated. Nulls and values that are not valid candidates are ignored. If none remain,
    no formats are inferred and only the base patterns apply.
    """
    formats = {
        kind: infer_automaton(values)
        for kind, values in sorted(_sample_examples(credentials, config).items())
    }
    return SecretModel(formats, _fit_background_model(docs), config)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace the ``secrets`` column with detected spans, sorted by start and then in ``SECRET_KINDS`` order.

    Offsets are in code points, end exclusive. Each base pattern yields its leftmost non-overlapping matches.
    A span covers the whole match, so an assignment's span starts at its keyword; the secret value always runs
    from ``value_start`` to ``end``. An inferred span is added unless the values of other spans already cover it,
    with its best-matching format in ``like`` and its log-likelihood ratio in ``bits``. Null and empty texts have
    no spans. All texts, including duplicate rows, are scanned in full in a single pass without a shuffle.
    """
    return docs.withColumn(
        "secrets", map_texts("text", partial(find_secrets, model), SPANS_TYPE)
    )
