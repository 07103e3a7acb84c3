"""Tests that token files match the tokenizer's output and the documented file layout."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm import queries, token_files
from airshed.llm.token_files import (
    Encoder,
    Vocabulary,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def load_vocabulary(name: str = queries.TOKENIZER_FILE, end_id: int = 1) -> Vocabulary:
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name), end_id)


def compute_expected_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHED_WORDS", 20)
    encoder = Encoder(load_vocabulary())
    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    fragments = st.sampled_from(
        [" ", "\n", "\u0301", "'s", "Σ", "<|endoftext|>", "\u00a0", "\x1c"]
    ) | st.text(max_size=4)

    @settings(deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        tokens, token_counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert tokens.tolist() == sum(expected, []) and token_counts.tolist() == list(
            map(len, expected)
        )

    assert_matches_tokenizer()


def test_added_token_can_span_multiple_words():
    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    tokenizer.add_tokens(["fine dust"])
    vocabulary = Vocabulary(tokenizer.to_str(), 1)
    texts = ["less fine dust today"]
    assert [
        Encoder(vocabulary).encode(pa.array(texts))[0].tolist()
    ] == compute_expected_token_ids(vocabulary, texts)


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [(queries.TOKENIZER_FILE, 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_contain_all_documents_in_id_order(
    spark, scattered, tmp_path, name, end_id, dtype
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0, 30_000)]
    vocabulary = load_vocabulary(name, end_id)
    write_token_files(
        add_conflicting_columns(
            create_documents_df(spark, texts), "ids", "start"
        ).repartition(5),
        str(tmp_path),
        vocabulary,
    )
    expected = compute_expected_token_ids(vocabulary, texts)
    stored = read_token_files(spark, str(tmp_path)).sort("start").collect()
    token_counts = list(map(len, expected))
    assert list(map(tuple, stored)) == list(
        zip(
            range(len(texts)),
            accumulate(token_counts, initial=0),
            token_counts,
            expected,
        )
    )

    shards = pq.read_table(tmp_path / "manifest").sort_by("base").to_pylist()
    all_tokens = np.concatenate(
        [
            np.memmap(tmp_path / f"{shard['name']}.tokens", dtype, "r")
            for shard in shards
        ]
    )
    start_offsets = [
        shard["base"] + np.fromfile(tmp_path / f"{shard['name']}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1 and all_tokens.tolist() == sum(expected, [])
    assert np.concatenate(start_offsets).tolist() == [row.start for row in stored]


def test_shard_rollover_preserves_duplicate_and_null_ids(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    docs = create_documents_df(
        spark, ["a", "a", "b b", "c", "d"], doc_id=[7, 7, 7, None, -3]
    )
    layouts = []
    for i, df in enumerate([docs, docs.sort("text", ascending=False)]):
        write_token_files(df, str(tmp_path / str(i)), load_vocabulary(), shard_tokens=1)
        layouts.append(
            read_token_files(spark, str(tmp_path / str(i))).sort("start").collect()
        )
    assert layouts[0] == layouts[1] and [row.doc_id for row in layouts[0]] == [
        None,
        -3,
        7,
        7,
        7,
    ]
    assert len(list(tmp_path.glob("0/*.tokens"))) == 3


def test_orphan_files_are_ignored_and_truncated_file_raises(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, ["some words"]), str(tmp_path), load_vocabulary()
    )
    (shard_path,) = tmp_path.glob("*.tokens")
    (tmp_path / "0000000-00000-stray.tokens").write_bytes(b"\0\0")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ["other words"]),
            str(tmp_path),
            load_vocabulary(),
        )
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_tokens(spark):
    assert (
        queries.write_and_index_tokens(create_documents_df(spark, [])).collect() == []
    )


def test_token_index_checksums_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").sort("doc_id").collect()
    token_ids = compute_expected_token_ids(
        load_vocabulary(), [row.text for row in docs]
    )
    expected = [
        (row.doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, start, doc_tokens in zip(
            docs, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert collect_sorted_rows(queries.token_index(spark, sample_dir)) == expected
