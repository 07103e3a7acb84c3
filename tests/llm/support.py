"""Synthetic text and document generators for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Null, empty and blank texts, unusual whitespace, letters with special case mappings, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bwords",
    "a\u00a0b c\u2003d \x1c e\x00f",
    "İ ß ǅ ΟΔΟΣ e\u0301 😀 𝔘",
]

_COMMON_WORDS = {
    "en": "the of and to in a is that".split(),
    "de": "der die und zu den von mit im".split(),
}
_SYLLABLES = "ba ke li mo nu pra ste vor win tal gri hes dom fey".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 200, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, with stop words of ``lang`` making up about a third."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        is_common = rng.random() < 0.35
        word = (
            rng.choice(_COMMON_WORDS[lang])
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        separator = ".\n" if i % 60 == 59 else ". " if i % 12 == 11 else " "
        words.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(words).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed, 300).split()
    return [
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[:10] for _ in range(30)),
    ][seed % 4]


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with ids from 0, lang "en" and source "web", unless overridden by ``columns``."""
    rows = [
        {"doc_id": i, "text": text, "lang": "en", "source": "web"}
        | {name: values[i] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns, and one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
