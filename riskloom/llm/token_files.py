"""Store token ids as Arrow stream files of fixed-length sequences for training data loaders.

Documents are range-partitioned by id into sorted shards. Each task tokenizes its shard, concatenates the documents
and splits them into sequences, so the corpus needs only one shuffle. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list that is false for the padding in a file's last sequence;
- ``document_end``: a fixed-size list that marks each document's last token, since ``end_id`` may also occur in a text;
- ``doc_ids``: the ids of the documents that end in the sequence.

The stream format has no footer. The Parquet table ``manifest`` records the file order and the byte offset of each
batch, so any sequence can be memory-mapped without a scan or a copy. Every task attempt writes its own files and
the manifest lists only those of successful attempts, so a lost executor cannot corrupt the output.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from riskloom.functions.frames import extend
from riskloom.llm.arrays import Ragged, WordCache, chunk_bounds, split_words
from riskloom.session import share
from riskloom.sources.storage import Location

MANIFEST = "manifest"
_FILE_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file_no": pa.int32(),
        "file_name": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "sequences_per_batch": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)

Documents = tuple[pa.Array, Ragged]


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout settings. Files roll over at a document boundary soon after ``tokens_per_file`` tokens."""

    end_id: int
    sequence_length: int = 2048
    pad_id: int = 0
    sequences_per_batch: int = 512
    tokens_per_file: int = 1 << 28


class TextEncoder:
    """Encode text with a ``tokenizers`` tokenizer file, without special tokens, truncation or padding.

    Use ``by_word`` for tokenizers that discard whitespace, where encoding word by word gives the same token ids.
    Frequent words are then tokenized once per worker instead of once per occurrence, which is several times faster.
    """

    def __init__(self, path: str | Path, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._by_word = by_word
        self._cache = WordCache()
        sample_text = " One,  two\n3\tfour's "
        if by_word and not np.array_equal(
            self._each([sample_text]).values, self._each(sample_text.split()).values
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce no tokens."""
        if not self._by_word:
            return self._each(texts.fill_null("").to_pylist())
        words, offsets = split_words(texts)
        return self._cache.ids_of(words, self._each).joined(offsets)

    def _each(self, texts: list[str]) -> Ragged:
        return Ragged.of(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    layout: TokenFileLayout,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, ordered by integer id, and return the manifest.

    ``folder`` must be accessible to Spark and to PyArrow on every executor. A null or empty text produces only
    ``end_id``, and a long text spans multiple sequences. Ids sort ascending with nulls first, ties are broken by
    text, and duplicate rows are kept. Empty input produces an empty manifest. Other columns are ignored. A rerun
    overwrites the manifest, and files that it no longer lists are never read.
    """
    location = Location(docs.sparkSession, folder)
    output_path = location.qualified_path()
    broadcast_encoder = share(docs.sparkSession.sparkContext, encoder)
    token_dtype = (
        np.uint16
        if max(encoder.n_ids - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_bounds(batch["text"], 4 << 20)
        )
        encoded = (
            (chunk["doc_id"], broadcast_encoder.value.encode(chunk["text"]))
            for chunk in chunks
        )
        shard = TaskContext.get().partitionId()
        for file_no, first_chunk in enumerate(encoded):
            file_name = (
                f"tokens-{shard:06d}-{file_no:04d}-{uuid.uuid4().hex[:12]}.arrows"
            )
            stats = _write_file(
                f"{output_path}/{file_name}",
                chain([first_chunk], encoded),
                layout,
                token_dtype,
            )
            row = {"shard": shard, "file_no": file_no, "file_name": file_name, **stats}
            yield pa.RecordBatch.from_pylist([row], _FILE_ROW_SCHEMA)

    text_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    sorted_df = text_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = sorted_df.mapInArrow(write_shard, from_arrow_schema(_FILE_ROW_SCHEMA))
    # The unpartitioned window processes only one row per file.
    manifest_df = extend(
        files_df,
        first_token="sum(n_tokens) OVER (ORDER BY shard, file_no) - n_tokens",
        first_sequence="sum(n_sequences) OVER (ORDER BY shard, file_no) - n_sequences",
    )
    return (location / MANIFEST).write_table(manifest_df)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global token offset) and ``token_ids``.

    ``token_ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    location = Location(spark, folder)
    input_path = location.qualified_path()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(
                f"{input_path}/{entry['file_name']}", entry["first_token"], as_bytes
            )

    files_df = (location / MANIFEST).read_table().select("file_name", "first_token")
    partitioned_df = files_df.repartitionByRange(
        max(files_df.count(), 1), "first_token"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_df.mapInArrow(
        read_files, f"doc_id long, start long, token_ids {ids_type}"
    )


class TokenSequences:
    """Random access to the written sequences without Spark. Local files are memory-mapped and never copied."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve_uri(f"{folder}/{MANIFEST}")
        self._folder = folder
        self._files = pq.read_table(path, filesystem=file_system).sort_by(
            "first_sequence"
        )
        self._ends = np.cumsum(self._files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        (entry,) = self._files.slice(
            np.searchsorted(self._ends, index, side="right"), 1
        ).to_pylist()
        batch_idx, row_idx = divmod(
            index - entry["first_sequence"], entry["sequences_per_batch"]
        )
        with _open_input_file(f"{self._folder}/{entry['file_name']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_idx])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return {name: batch[name][row_idx].values for name in schema.names}


def _resolve_uri(uri: str) -> tuple[pafs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return pafs.LocalFileSystem(), str(Path(uri.removeprefix("file:")).absolute())
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, pafs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _write_file(
    uri: str, documents: Iterable[Documents], layout: TokenFileLayout, token_dtype: type
) -> dict[str, Any]:
    """Write documents until the input is exhausted or the file is full, and return its manifest statistics."""
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    batches = _pack_documents(documents, layout, token_dtype)
    first_batch = next(batches)
    stats = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0, "batch_offsets": []}
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            stats["batch_offsets"].append(
                sink.tell() - pa.ipc.get_record_batch_size(batch)
            )
            stats["n_documents"] += len(batch["doc_ids"].values)
            stats["n_tokens"] += batch["attention_mask"].values.true_count
            stats["n_sequences"] += len(batch)
    return {**stats, "sequences_per_batch": layout.sequences_per_batch}


def _pack_documents(
    documents: Iterable[Documents], layout: TokenFileLayout, token_dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack documents into the record batches of one file. Only the last batch may be partial."""
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, token_dtype)
    is_end = np.empty(0, bool)
    doc_ids = pa.array([], pa.int64())
    n_tokens = 0
    for new_doc_ids, encoded in documents:
        ids = np.concatenate(
            [
                ids,
                np.insert(
                    encoded.values.astype(token_dtype),
                    encoded.offsets[1:],
                    layout.end_id,
                ),
            ]
        )
        is_end = np.concatenate(
            [
                is_end,
                np.insert(
                    np.zeros(len(encoded.values), bool), encoded.offsets[1:], True
                ),
            ]
        )
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= tokens_per_batch:
            n_completed = np.count_nonzero(is_end[:tokens_per_batch])
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                is_end[:tokens_per_batch],
                doc_ids[:n_completed],
                layout,
            )
            ids = ids[tokens_per_batch:]
            is_end = is_end[tokens_per_batch:]
            doc_ids = doc_ids[n_completed:]
        n_tokens += len(encoded.values) + len(encoded)
        if n_tokens >= layout.tokens_per_file:
            break
    if len(ids):
        yield _build_sequence_batch(ids, is_end, doc_ids, layout)


def _build_sequence_batch(
    ids: np.ndarray, is_end: np.ndarray, doc_ids: pa.Array, layout: TokenFileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    padded = {
        "input_ids": np.pad(ids, padding, constant_values=layout.pad_id),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
        "document_end": np.pad(is_end, padding),
    }
    doc_offsets = np.searchsorted(
        np.flatnonzero(is_end), np.arange(0, len(padded["input_ids"]) + 1, length)
    )
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
        for name, values in padded.items()
    }
    return pa.record_batch(
        {
            **columns,
            "doc_ids": pa.ListArray.from_arrays(doc_offsets.astype(np.int32), doc_ids),
        }
    )


def _read_documents(uri: str, start: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, np.int32)
    with _open_input_file(uri) as source:
        for batch in pa.ipc.open_stream(source):
            end_positions = np.flatnonzero(
                batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            )
            offsets = np.concatenate([[0], len(pending_ids) + end_positions + 1])
            ids = np.concatenate(
                [pending_ids, batch["input_ids"].flatten().to_numpy()], dtype=np.int32
            )
            complete_docs = Ragged(ids[: offsets[-1]], offsets)
            serialized = (
                doc_tokens.astype("<u4").tobytes() for doc_tokens in complete_docs
            )
            token_ids = (
                pa.array(serialized, pa.binary())
                if as_bytes
                else complete_docs.to_lists()
            )
            doc_ids = batch["doc_ids"].flatten()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
            pending_ids, start = ids[offsets[-1] :], start + offsets[-1]
