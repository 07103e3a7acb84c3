"""Store a corpus as flat token id files that a training job can memory-map.

Documents are sorted by ascending ``doc_id`` and split into shards. Each shard has three little-endian files:

    <name>.tokens    concatenated token ids of its documents: uint16, or uint32 for a larger vocabulary
    <name>.offsets   uint64: the start offset of each document in the shard, plus the final end offset
    <name>.docs      int64: the id of each document

The ``manifest`` Parquet table lists each shard with its ``base``, the total token count of all preceding shards,
so ``base + offset`` is a document's position in the corpus. The manifest is written last and commits the dataset.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import storage
from airshed.llm.columns import sanitise_text
from airshed.llm.tasks import Batches, map_batches, slices_by_size, text_slices
from airshed.llm.texts import sizes_to_offsets

SHARD = pa.schema(
    {
        "name": pa.string(),
        "dtype": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

# Sentinel for a null id in a ``.docs`` file.
NO_DOC_ID = np.iinfo(np.int64).min

_SLICE_BYTES = 8 * 2**20
_TOKENS_PER_BATCH = 2**21
_CACHED_WORDS = 2_000_000
# The tokenizers library uses over 100 bytes of memory per token and 1,000 per text.
_BYTES_PER_CALL, _BYTES_PER_TEXT = 2**16, 32
_SPACING_PROBE = " It's  a\ttest ,\nof 12 34 spaces \r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, in the ``tokenizers`` format, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> "Vocabulary":
        """Load the definition from a local file. Its content is sent to executors, so they do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Tokenizes texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace and no added token contains any, a text's token ids are the concatenation of
    its words' token ids. In that case each distinct word is tokenized once and cached, which is several times
    faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A Spark task gets one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self.dtype = np.dtype(
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        text_token_ids, word_token_ids = (
            self._encode_each(pa.array(parts))
            for parts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._drops_white_space = text_token_ids.flatten().equals(
            word_token_ids.flatten()
        ) and not any(map(str.isspace, added_token_chars))
        self._known_words = pa.array([""])
        self._known_ids = self._encode_each(self._known_words)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self.dtype))
        encoded = [pa.array([], list_type)]
        for chunk in slices_by_size(
            pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT, _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(encoded)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct ``words``. The hash table is built on ``words``, as the cache is much larger."""
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        known_words = pa.concat_arrays([self._known_words, words.take(misses)])
        known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(words.take(misses))]
        )
        # Frequent words tend to appear first, so evict the newer half when the cache is full.
        retained = slice(_CACHED_WORDS // 2 if len(known_ids) > _CACHED_WORDS else None)
        self._known_words, self._known_ids = known_words[retained], known_ids[retained]
        return known_ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.flatten())
        word_token_ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            word_token_ids.offsets.take(words.offsets), word_token_ids.values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with the end token appended to each text."""
        token_ids = (
            self._encode_by_word(texts)
            if self._drops_white_space
            else self._encode_each(texts)
        )
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        return (
            np.insert(token_ids.values.to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )


# Python workers are reused across tasks, so each keeps its encoder and word cache.
_get_encoder = lru_cache(maxsize=1)(Encoder)


def _encode_slices(
    encoder: Encoder, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(NO_DOC_ID).to_numpy()
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            yield doc_ids[chunk], *encoder.encode(batch["text"][chunk])
            pa.default_memory_pool().release_unused()


def _write_shards(
    vocabulary: Vocabulary, folder: str, shard_tokens: int, batches: Batches
) -> Batches:
    encoder = _get_encoder(vocabulary)
    slices = _encode_slices(encoder, batches)
    for shard_index, first_slice in enumerate(slices):
        name = storage.task_attempt_file_name(shard_index)
        n_docs = 0
        n_tokens = 0
        with (
            storage.create_file(f"{folder}/{name}.tokens") as tokens_file,
            storage.create_file(f"{folder}/{name}.offsets") as offsets_file,
            storage.create_file(f"{folder}/{name}.docs") as docs_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for doc_ids, tokens, token_counts in chain([first_slice], slices):
                tokens_file.write(tokens.astype(encoder.dtype, copy=False))
                offsets_file.write(
                    (n_tokens + sizes_to_offsets(token_counts)[1:]).astype("<u8")
                )
                docs_file.write(doc_ids.astype("<i8"))
                n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(tokens)
                if n_tokens >= shard_tokens:
                    break
        yield pa.record_batch(
            [[name], [encoder.dtype.str], [n_docs], [n_tokens]], SHARD
        )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_tokens: int = 2**27
) -> None:
    """Tokenize each document without truncation and write the shards to ``folder``, which must be new or empty.

    A null or empty text produces only the end token. Rows with duplicate ``doc_id`` values, such as documents
    upsampled in a data mix, are all written, ordered by text hash; null ids sort first. Empty input produces an
    empty manifest, and extra columns are ignored. A shard is closed soon after it reaches ``shard_tokens``.
    """
    spark = docs.sparkSession
    folder = storage.create_folder(spark, folder)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    write_partition = partial(_write_shards, vocabulary, folder, shard_tokens)
    shards = (
        map_batches(texts.orderBy("doc_id", F.xxhash64("text")), write_partition, SHARD)
        .toArrow()
        .sort_by("name")
    )
    base_offsets = pa.array(sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    spark.createDataFrame(shards.append_column("base", base_offsets)).write.parquet(
        f"{folder}/manifest"
    )


def memory_map_file(uri: str, dtype: str) -> np.ndarray:
    """Return an entire file as a read-only array, memory-mapped if it is on a mounted filesystem."""
    with storage.open_file(uri) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _read_shards(folder: str, result: pa.Schema, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        tokens = memory_map_file(f"{stem}.tokens", shard["dtype"])
        doc_ids = memory_map_file(f"{stem}.docs", "<i8")
        offsets = memory_map_file(f"{stem}.offsets", "<u8").astype(np.int64)
        if (len(tokens), len(doc_ids), len(offsets) - 1) != (
            shard["n_tokens"],
            shard["n_docs"],
            shard["n_docs"],
        ):
            raise ValueError(f"the files of {stem} do not match the manifest")
        for chunk in slices_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            values = tokens[bounds[0] : bounds[-1]].astype("<u4")
            relative_offsets = (bounds - bounds[0]).astype(np.int32)
            if result.field("ids").type == pa.binary():
                buffers = [
                    None,
                    pa.py_buffer(relative_offsets * values.itemsize),
                    pa.py_buffer(values),
                ]
                token_ids = pa.Array.from_buffers(
                    pa.binary(), len(relative_offsets) - 1, buffers
                )
            else:
                token_ids = pa.ListArray.from_arrays(
                    relative_offsets, values.astype(np.int32)
                )
            chunk_doc_ids = pa.array(doc_ids[chunk], mask=doc_ids[chunk] == NO_DOC_ID)
            yield pa.record_batch(
                [
                    chunk_doc_ids,
                    shard["base"] + bounds[:-1],
                    np.diff(bounds),
                    token_ids,
                ],
                result,
            )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, binary little-endian uint32 values regardless of the stored dtype.
    """
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    output_schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": ids_type,
        }
    )
    shards = storage.repartition_by_file(
        spark.read.parquet(f"{folder}/manifest"), "name"
    )
    return map_batches(
        shards,
        partial(_read_shards, storage.resolve_uri(spark, folder), output_schema),
        output_schema,
    )
