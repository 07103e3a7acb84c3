"""End-to-end tests for the five pipeline stages on synthetic cases, edge cases and empty tables."""

from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from airshed.llm import token_files
from airshed.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support import Stopped, create_df, collect_sorted_rows

BENCHMARK_TEXT = prose(1000, 40)


def write_tables(folder, docs, labelled: int) -> str:
    spark = docs.sparkSession
    labels = (
        {"doc_id": doc_id, "quality": int(doc_id < 90)} for doc_id in range(labelled)
    )
    tables = {
        "documents": docs,
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(
            spark, [{"item_id": 0, "text": BENCHMARK_TEXT}], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [prose(seed, 150 + 10 * seed) for seed in range(90)]
    texts = [
        *clean_texts,
        *map(junk, range(40)),
        clean_texts[0],
        clean_texts[89] + " more",
        f"{prose(500)} {BENCHMARK_TEXT.lower()} {prose(501)}",
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, source=list("abc" * 50)),
        "score",
        "fingerprint",
        "leaks",
        "copies",
    )
    data_dir = write_tables(tmp_path, docs, labelled=120)
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_df.columns or stage is corpus_pipeline.write_tokens
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    quality_filtered, deduplicated, decontaminated, mixed, stored = stage_id_counts
    assert quality_filtered == Counter([*range(90), 130, 131, 132])
    assert deduplicated == Counter([*range(90), 132]) and decontaminated == Counter(
        range(90)
    )
    assert [
        {mixed[doc_id] for doc_id in range(offset, 90, 3)} for offset in range(3)
    ] == [{2}, {1, 2}, {0, 1}]
    assert stored == mixed


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, prose(1, 100_000)], []], ids=["odd", "empty"]
)
def test_run_handles_nulls_duplicates_and_empty_input(spark, tmp_path, texts):
    docs = create_documents_df(
        spark, texts, source=[None] * 8, lang=[None] * 8, doc_id=[*range(7), None]
    )
    stored = (
        corpus_pipeline.run(spark, write_tables(tmp_path, docs.union(docs), labelled=0))
        .sort("start")
        .collect()
    )
    assert {row.doc_id for row in stored} == ({3, 4, 5, 6, None} if texts else set())
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]


def test_interrupted_build_resumes_from_first_incomplete_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        create_documents_df(spark, [prose(1), prose(2), prose(1), BENCHMARK_TEXT]),
        labelled=0,
    )
    output_dir = str(tmp_path / "corpus")
    original_write = token_files.write_token_files

    def fail_after_partial_write(docs, folder, vocabulary):
        original_write(docs.limit(1), folder, vocabulary)
        raise Stopped

    with patch.object(
        token_files, "write_token_files", fail_after_partial_write
    ), pytest.raises(Stopped):
        corpus_pipeline.build(spark, data_dir, output_dir)
    with patch.object(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    ):
        tokens_dir = corpus_pipeline.build(spark, data_dir, output_dir)
        assert corpus_pipeline.build(spark, data_dir, output_dir) == tokens_dir
    stored = collect_sorted_rows(
        token_files.read_token_files(spark, tokens_dir), "doc_id"
    )
    assert len(stored) == 3 and set(stored) == {(0,), (1,)}
    with pytest.raises(ValueError, match="begun from"):
        corpus_pipeline.build(spark, str(tmp_path / "other tables"), output_dir)
