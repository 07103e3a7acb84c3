"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the directory of the ``labels`` and ``benchmark`` tables. Every stage but the last preserves the columns of
``docs``, including extra ones. Each stage's operator defines how nulls, empty and long texts, ties and
duplicate rows are handled. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import (
    decontamination,
    mixing,
    quality_classifier,
    queries,
    simhash,
    storage,
    token_files,
)
from airshed.session import build_session, new_work_folder, scratch_space
from airshed.sources.editions import Editions
from airshed.sources.files import Folder
from airshed.sources.tables import write_and_read_back


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled ones. Keep all if there are no labels."""
    return quality_classifier.drop_low_quality(
        docs, queries.fit_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Texts without words are dropped."""
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids, and return each row's location, length and checksum."""
    return queries.write_and_index_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in the shared directory for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_and_read_back(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def build(spark: SparkSession, sf_dir: str, home: str) -> str:
    """Like :func:`run`, but checkpoint each stage under ``home`` and return the directory of the token files.

    A stage is committed only once it is fully written. An interrupted build resumes from the first missing stage,
    so the input tables must not have changed. Raises ``ValueError`` if ``home`` was started from another ``sf_dir``.
    """
    vocabulary = queries.load_vocabulary()
    home_dir = Folder(spark, home)
    input_uri = storage.resolve_uri(spark, sf_dir)
    if not home_dir.holds("tables.txt"):
        home_dir.publish_text("tables.txt", input_uri)
    if (recorded_uri := home_dir.read_text("tables.txt")) != input_uri:
        raise ValueError(f"{home} was begun from {recorded_uri}, not from {input_uri}")

    def materialize_stage(name: str, write: Callable[[str], None]) -> str:
        store = Editions(spark, f"{home}/{name}")
        if not store.exists():
            with scratch_space(spark), store.replacing() as path:
                write(path)
        return store.current()

    *selection_stages, (last_stage_name, _) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in selection_stages:
        docs = spark.read.parquet(
            materialize_stage(
                name, lambda path: stage(spark, docs, sf_dir).write.parquet(path)
            )
        )
    return materialize_stage(
        last_stage_name,
        lambda path: token_files.write_token_files(docs, path, vocabulary),
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--home",
        required=True,
        help="where the stages are kept; give it again to resume",
    )
    args = parser.parse_args()
    print(build(build_session("corpus"), args.data_dir, args.home))


if __name__ == "__main__":
    main()
