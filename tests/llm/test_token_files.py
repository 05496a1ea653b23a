"""Test reading and writing seekable token files."""

import io
import zlib

import numpy as np
import pytest
import zstandard

from starledger.llm import queries
from starledger.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from starledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)

CONTENTS = [b"first document", b"", b"third document"]


@pytest.fixture
def file_bytes() -> bytes:
    sink = io.BytesIO()
    writer = FrameWriter(sink)
    for doc_id, content in enumerate(CONTENTS):
        writer.add(doc_id, content)
    writer.finish()
    return sink.getvalue()


def test_standard_zstd_decompressor_reads_file(file_bytes):
    reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert reader.read() == b"".join(CONTENTS)


def test_only_corrupt_frame_fails_checksum(file_bytes):
    reader = FrameReader(io.BytesIO(file_bytes.replace(b"first", b"worst")))
    assert reader.content(2) == CONTENTS[2]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.content(0)


@pytest.mark.parametrize("kept", [slice(0, 4), slice(0, -1), slice(5, None)])
def test_rejects_truncated_file(file_bytes, kept):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(file_bytes[kept]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_and_by_id(spark, tmp_path, ids_of, end_id):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(-3, len(EDGE_CASE_TEXTS) - 3), 50, 50, None]
    path = str(tmp_path / "token files")
    docs = add_conflicting_columns(documents(spark, texts, doc_ids))
    write_token_files(docs, path, end_id, file_tokens=10)

    expected, start = [], 0
    for doc_id, text in zip(doc_ids, texts):
        tokens = np.array(ids_of(text) + [end_id], "<u4")
        expected.append((doc_id, start, len(tokens), tokens.tobytes()))
        start += len(tokens)
    assert read_token_files(spark, path).orderBy("start").collect() == expected
    selected_rows = (
        read_token_files(spark, path, [0, 50, 1234]).orderBy("start").collect()
    )
    assert selected_rows == [row for row in expected if row[0] in (0, 50)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, path)


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_returns_all_documents(spark, samples, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(samples).items()):
        tokens = np.array(ids_of(text) + [2], "<u4")
        expected.append((doc_id, start, len(tokens), zlib.crc32(tokens)))
        start += len(tokens)
    result = queries.token_file_contents(spark, str(samples / "sf0.001"))
    assert sorted(result.collect()) == expected
