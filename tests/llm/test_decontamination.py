"""Test pigeonhole matching against a reference dynamic programming implementation of edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.decontamination import (
    ItemMatcher,
    MatchConfig,
    find_best_match_end,
    drop_contaminated,
    mark_leaks,
    normalise,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def items(spark, *texts):
    return create_df(
        spark,
        [{"item_id": i, "text": text} for i, text in enumerate(texts)],
        ITEM_SCHEMA,
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text)[0] == substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_rate", "alphabet"),
    [(0, "ab"), (0.02, "abc"), (0.1, "abá字"), (0.25, "abcd")],
)
def test_finds_exactly_the_matches_within_max_edit_distance(error_rate, alphabet):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices(alphabet, k=length)) for length in (9, 20, 33, 70, 101)
    ]
    texts = []
    for pattern in patterns * 12:
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 25]))) for _ in range(2)
        )
        n_edits = int(error_rate * len(pattern) * rng.uniform(1, 3))
        texts.append(
            prefix + apply_random_edits(pattern, n_edits, rng, alphabet) + suffix
        )

    matches = ItemMatcher(list(enumerate(patterns)), error_rate)(
        pa.array(texts)
    ).to_pylist()
    for text, leaks in zip(texts, matches):
        distances = [substring_edit_distance(pattern, text) for pattern in patterns]
        expected = [
            (i, dist)
            for i, dist in enumerate(distances)
            if dist <= int(error_rate * len(patterns[i]))
        ]
        assert [(leak["item_id"], leak["distance"]) for leak in leaks] == expected
    assert any(matches)


def test_splitting_item_into_passages_preserves_full_item_matches():
    rng = random.Random(2)
    item = "".join(rng.choices("abcdef", k=173))
    texts = [
        apply_random_edits(item, rng.randint(14, 26), rng, "abcdef") for _ in range(80)
    ]
    matching_texts = [
        text for text in texts if substring_edit_distance(item, text) <= 17
    ]
    matches = ItemMatcher([(0, item)], 0.1, passage_chars=40)(
        pa.array(matching_texts)
    ).to_pylist()
    assert len(matching_texts) > 20 and [len(leaks) for leaks in matches] == [1] * len(
        matching_texts
    )


def test_detects_long_item_in_full_and_from_long_excerpts(spark):
    item = normalise(prose(1, 20_000))
    excerpts = [
        f"{prose(2)} {item[start : start + 600]} {prose(3)}"
        for start in (0, 12_345, len(item) - 600)
    ]
    texts = [item, *excerpts, item[5000:5100], prose(4, 2000)]
    marked = collect_by_id(
        mark_leaks(create_documents_df(spark, texts), items(spark, item)).drop("text")
    )
    assert [len(marked[doc_id].leaks) for doc_id in range(6)] == [1, 1, 1, 1, 0, 0]
    assert tuple(marked[0].leaks[0]) == (0, 0, 0, len(item))


def test_matches_do_not_cross_document_boundaries():
    pattern = normalise(prose(1, 30))
    halves = pa.array([pattern[: len(pattern) // 2], pattern[len(pattern) // 2 :]])
    assert ItemMatcher([(0, pattern)], 0.1)(halves).to_pylist() == [[], []]


def test_spans_index_original_text_regardless_of_case_and_whitespace(spark):
    item = prose(1, 30).rstrip(".")
    reformatted = item.upper().replace(" ", " ,\n ")
    texts = [
        f"😀  {prose(2)} {reformatted}!! {prose(3)}",
        f"{prose(4, 300_000)} {item}",
    ]
    texts += [item.replace("a", "", 3), prose(5)]
    marked = collect_by_id(
        mark_leaks(create_documents_df(spark, texts), items(spark, item)).drop("text")
    )
    passages = [
        [texts[doc_id][leak.start : leak.end] for leak in marked[doc_id].leaks]
        for doc_id in range(4)
    ]
    assert passages == [[reformatted], [item], [texts[2]], []]
    assert [marked[doc_id].leaks[0].distance > 0 for doc_id in range(3)] == [
        False,
        False,
        True,
    ]


def test_blockwise_matching_equals_single_pass(spark):
    passages = [prose(seed, 20) for seed in range(3)]
    docs = create_documents_df(spark, [" ".join(passages), passages[1], prose(9)])
    single_pass, blockwise = (
        mark_leaks(docs, items(spark, *passages), MatchConfig(block_chars=size))
        for size in (10**6, 1)
    )
    assert collect_sorted_rows(single_pass) == collect_sorted_rows(blockwise)
    assert [len(row.leaks) for row in single_pass.sort("doc_id").collect()] == [3, 1, 0]
    assert collect_sorted_rows(
        drop_contaminated(docs, items(spark, *passages), MatchConfig(block_chars=1)),
        "doc_id",
    ) == [(2,)]


def test_handles_edge_case_documents_and_items(spark):
    item = prose(1, 30)
    docs = add_conflicting_columns(
        create_documents_df(spark, [item, *EDGE_CASE_TEXTS]), "leaks", "item_id"
    )
    benchmark = items(spark, item, None, "", "one", "?!" * 30)
    docs, benchmark = docs.union(docs), benchmark.union(benchmark)
    assert sorted(len(row.leaks) for row in mark_leaks(docs, benchmark).collect()) == [
        0
    ] * 2 * len(EDGE_CASE_TEXTS) + [1, 1]
    assert sorted(drop_contaminated(docs, benchmark).collect()) == sorted(
        docs.filter("doc_id > 0").collect()
    )
    assert drop_contaminated(docs, items(spark)).count() == docs.count()
    assert mark_leaks(docs.limit(0), benchmark).collect() == []


def test_detects_contamination_in_sample_data_without_shuffle(spark, sample_dir):
    passages = [
        row.text.upper()
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = collect_by_id(queries.read_table(spark, sample_dir, "documents"))
    result = queries.benchmark_leaks(spark, sample_dir)
    expected_ids = {
        doc_id
        for doc_id, row in docs.items()
        if np.any([passage in row.text.upper() for passage in passages])
    }
    assert (
        expected_ids
        and {row.doc_id for row in result.collect() if row.contaminated} == expected_ids
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("by_slice(") == 1
    )
