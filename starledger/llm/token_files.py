"""Read and write token ids as seekable Zstandard files with random access by document.

Tasks write directly to shared storage, using file names that are unique to each task attempt. A
manifest listing the files from successful attempts is committed atomically at the end. A lost
executor can therefore leave an orphaned file, but never a partial dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from pyspark.taskcontext import TaskContext

from starledger.llm import tokens
from starledger.llm.documents import select_id_and_text
from starledger.llm.ragged import RaggedArray
from starledger.llm.seekable import FrameReader, FrameWriter
from starledger.llm.tasks import BLOCK_BYTES, iter_row_blocks
from starledger.operators.running import RunningAggregate, with_running_aggregates
from starledger.scratch import materialize, working_tables
from starledger.session import get_shuffle_partitions
from starledger.sources import folders

TOKENS_PER_FILE = 1 << 26

_MANIFEST_SCHEMA = """name string, ordinal bigint, id_bytes bigint, n_tokens bigint,
    first_doc_id bigint, last_doc_id bigint"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_Document = tuple[int, int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to ``path`` in ``doc_id`` order.

    Each file holds about ``file_tokens`` ids, stored as two bytes each if the vocabulary fits and
    four otherwise. A null or empty text produces only the end id. Every row is written: null
    document ids sort last, and duplicate ids are ordered by text hash. Other columns are ignored.
    Empty input produces an empty manifest. ``path`` must be on a file system that Arrow supports,
    such as local disk, HDFS, S3 or GCS.

    Raises:
        FileExistsError: If ``path`` already contains a dataset.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    tokenizer_config = tokens.read_tokenizer(tokenizer_path)
    get_encoder = tokens.make_library_encoder(spark, tokenizer_config)
    max_token_id = max(end_id, tokens.get_token_bytes(tokenizer_config).size - 1)
    storage_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    folders.create(spark, path)
    base_uri = folders.get_qualified_uri(spark, path)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        tokens_written = 0
        for block in iter_row_blocks(batches, "text"):
            token_ids = tokens.append_end_id(get_encoder()(block["text"]), end_id)
            stored_ids = RaggedArray(
                token_ids.values.astype(storage_dtype), token_ids.offsets
            )
            for doc_id, row in zip(block["doc_id"].to_pylist(), stored_ids.rows()):
                yield tokens_written // file_tokens, doc_id, row
                tokens_written += len(row)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, documents in groupby(
            tokenize_documents(batches), itemgetter(0)
        ):
            yield _write_file(base_uri, partition_id, file_index, documents)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with working_tables(spark):
        file_entries = materialize(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        manifest = with_running_aggregates(
            file_entries,
            ["ordinal"],
            {"end_token": RunningAggregate("sum", "n_tokens", ())},
        )
        folders.write_once(spark, manifest.write.format("parquet"), f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents written by ``write_token_files``, optionally filtered to ``doc_ids``.

    The output columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Files are pruned by their document id
    range, and only the requested frames are read. Unknown ids are ignored. A frame checksum
    mismatch fails the job.
    """
    base_uri = folders.get_qualified_uri(spark, path)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                if requested_ids is None or _may_contain_ids(entry, requested_ids):
                    yield from _read_file(base_uri, entry, requested_ids)

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, end_token bigint").parquet(
        f"{path}/manifest"
    )
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _resolve_path(base_uri: str, file_name: str) -> tuple[FileSystem, str]:
    file_system, folder = FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return file_system, f"{folder}/{file_name}"


def _write_file(
    base_uri: str, partition_id: int, file_index: int, documents: Iterator[_Document]
) -> pa.RecordBatch:
    """Write one token file and return its manifest entry."""
    file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
    file_system, file_path = _resolve_path(base_uri, file_name)
    n_tokens, non_null_doc_ids = 0, []
    with file_system.open_output_stream(file_path, None, BLOCK_BYTES) as sink:
        writer = FrameWriter(sink)
        for _, doc_id, token_ids in documents:
            writer.add(doc_id, token_ids.tobytes())
            n_tokens += len(token_ids)
            if doc_id is not None:
                non_null_doc_ids.append(doc_id)
        writer.finish()
    file_stats = {
        "ordinal": partition_id << 32 | file_index,
        "id_bytes": token_ids.itemsize,
        "n_tokens": n_tokens,
        "first_doc_id": min(non_null_doc_ids, default=None),
        "last_doc_id": max(non_null_doc_ids, default=None),
    }
    columns = {
        column: pa.array([value], pa.int64()) for column, value in file_stats.items()
    }
    return pa.record_batch({"name": [file_name], **columns})


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and requested_ids.searchsorted(
        min_id
    ) < requested_ids.searchsorted(max_id, "right")


def _read_file(
    base_uri: str, entry: dict, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, file_path = _resolve_path(base_uri, entry["name"])
    storage_dtype = np.dtype(f"<u{entry['id_bytes']}")
    with file_system.open_input_file(file_path) as source:
        reader = FrameReader(source)
        doc_ids = reader.documents["doc_id"]
        is_null = reader.documents["is_null"]
        lengths = reader.sizes // storage_dtype.itemsize
        start_offsets = (
            entry["end_token"] - entry["n_tokens"] + np.cumsum(lengths) - lengths
        )
        frame_indices = np.arange(len(lengths))
        if requested_ids is not None:
            frame_indices = frame_indices[np.isin(doc_ids, requested_ids) & ~is_null]
        block_ids = np.cumsum(reader.sizes[frame_indices]) // BLOCK_BYTES
        for block in np.split(frame_indices, np.flatnonzero(np.diff(block_ids)) + 1):
            token_ids = np.frombuffer(
                b"".join(map(reader.content, block)), storage_dtype
            )
            columns = {
                "doc_id": pa.array(doc_ids[block], mask=is_null[block]),
                "start": start_offsets[block],
                "n_tokens": lengths[block],
                "ids": RaggedArray.of_lengths(
                    token_ids.astype(tokens.TOKEN_ID_DTYPE), lengths[block]
                ).to_bytes(),
            }
            yield pa.record_batch(columns)
