"""Test the Avro codec, record hashing and Avro files against reference implementations."""

import io
import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starledger.operators import frames
from starledger.plans import splitting
from starledger.queries import (
    records,
    statistics_sql,
    streams,
)
from starledger.schemas import REVIEW_FIELDS, REVIEW_AVRO_SCHEMA, STATISTIC_COLUMNS
from starledger.sources import avro_files
from tests.support import (
    EPOCH,
    MICROSECOND,
    NOW,
    make_arrow_table,
    assert_same,
    make_df,
    encode_framed_review,
    make_review_log,
    read_rows,
    make_record,
    collect_rows,
    run_sql,
    make_statistic,
    collect_sorted_values,
    encode_varint,
)


def reference_murmur2(data):
    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    aligned_length = len(data) // 4 * 4
    for start in range(0, aligned_length, 4):
        word = multiply(int.from_bytes(data[start : start + 4], "little"))
        state = multiply(state) ^ multiply(word ^ word >> 24)
    if data[aligned_length:]:
        state = multiply(state ^ int.from_bytes(data[aligned_length:], "little"))
    state = multiply(state ^ state >> 13)
    return state ^ state >> 15


def reference_decode(payload):
    """Decode a frame byte by byte and return its status and fields."""
    if payload is None:
        return "empty", None
    if len(payload) < 5 or payload[0]:
        return "bad_header", None
    if payload[1:5] != b"\x00\x00\x00\x01":
        return "unknown_schema", None
    stream = io.BytesIO(payload[5:])

    def read_long():
        value = 0
        for shift in range(0, 70, 7):
            byte = stream.read(1)[0]
            value |= (byte & 127) << shift
            if byte < 128 and value < 2**64:
                return value >> 1 ^ -(value & 1)
        raise ValueError("too long")

    def read_str():
        length = read_long()
        if not 0 <= length <= len(payload) - 5 - stream.tell():
            raise ValueError("impossible length")
        return stream.read(length).decode()

    def read_nullable_str():
        return {0: lambda: None, 1: read_str}[read_long()]()

    def read_timestamp():
        return EPOCH + timedelta(milliseconds=read_long())

    readers = (
        read_long,
        read_nullable_str,
        read_nullable_str,
        read_str,
        read_timestamp,
        read_timestamp,
        read_str,
        read_str,
        read_str,
        read_long,
        read_str,
        read_str,
    )
    try:
        fields = dict(zip(REVIEW_FIELDS, [read() for read in readers]))
    except (LookupError, ValueError, OverflowError):
        return "bad_record", None
    return ("bad_record", None) if stream.read() else ("ok", fields)


EDGE_CASE_RECORDS = [
    make_record(1, content=""),
    make_record(2, content=None, review_id=1),
    make_record(3, title="é" * 64, content="👍🏽\n" * 9000),
    make_record(4, review_id=-(2**63), course_id=2**63 - 1),
    make_record(5, "", created=EPOCH - MICROSECOND, author=""),
]


def test_avro_library_reads_encoded_records(spark):
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(REVIEW_AVRO_SCHEMA))
    )
    for row in collect_rows(
        make_review_log(spark, EDGE_CASE_RECORDS).withColumn(
            "frame", frames.encode_review_frame()
        )
    ):
        source = spark._jvm.java.io.ByteArrayInputStream(row["frame"][5:])
        decoder = avro.io.DecoderFactory.get().binaryDecoder(source, None)
        decoded = json.loads(reader.read(None, decoder).toString())
        assert decoder.isEnd()
        assert (decoded["id"], decoded["content"]) == (row["review_id"], row["content"])
        assert decoded["course"] == {"id": row["course_id"], **row["course"]}


def test_decoded_frames_match_reference_decoder(spark, data_dir):
    expected = []
    for frame in read_rows(data_dir, "review_frames"):
        status, fields = reference_decode(frame["payload"])
        fields = fields or dict.fromkeys(REVIEW_FIELDS)
        expected.append({"frame_id": frame["frame_id"], "status": status, **fields})
    assert len({row["status"] for row in expected}) == 5
    assert_same(records.decode_review_frames(spark, data_dir), expected)


@pytest.fixture
def decoded_dir(data_dir, tmp_path):
    """Return a directory with a review log built from valid frames by the reference decoder."""
    rows = []
    for frame in read_rows(data_dir, "review_frames"):
        if fields := reference_decode(frame["payload"])[1]:
            reviewer = {
                name: fields[f"user_{name}"]
                for name in ("title", "name", "display_name")
            }
            course = {name: fields[f"course_{name}"] for name in ("title", "url")}
            log_fields = {
                "record_id": frame["frame_id"],
                "reviewer": reviewer,
                "course": course,
            }
            rows.append(frame | fields | log_fields)
    pq.write_table(make_arrow_table("reviews", rows), tmp_path / "reviews.parquet")
    return tmp_path


def test_statistics_count_only_valid_frames(spark, data_dir, decoded_dir):
    expected = run_sql(statistics_sql.LIFETIME_STATS, decoded_dir)
    assert_same(streams.stream_frames_to_stats(spark, data_dir), expected)


def test_corrupt_frames_are_quarantined_with_raw_payload(spark, tmp_path):
    # The corrupt payloads are synthetic test data.
    valid = encode_framed_review(make_record(1))
    header = b"\x00\x00\x00\x00\x01"
    corrupt = [valid[:length] for length in range(5, len(valid))] + [
        valid + b"\x00",
        header + b"\xff" * 11 + valid[6:],
        header + encode_varint(1) + encode_varint(2) + valid[7:],
        header + encode_varint(1) + encode_varint(1) + encode_varint(-1) + valid[7:],
        header
        + encode_varint(1)
        + encode_varint(1)
        + encode_varint(2**63 - 1)
        + valid[7:],
        encode_framed_review(make_record(1, content=b"\xed\xa0\x80")),
        encode_framed_review(make_record(1, modified=253_402_300_800_000)),
        encode_framed_review(make_record(1, modified=-(2**63))),
    ]
    rows = [
        {
            "frame_id": frame_id,
            "source_partition": 0,
            "arrived_at": NOW,
            "payload": payload,
        }
        for frame_id, payload in enumerate([*corrupt, valid])
    ]
    splitting.write_decoded(
        make_df(spark, "review_frames", rows).coalesce(1), f"{tmp_path}/out"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/output=quarantine")
    assert collect_sorted_values(quarantine_df, "frame_id", "payload", "status") == [
        (frame_id, payload, "bad_record") for frame_id, payload in enumerate(corrupt)
    ]


def test_statistic_frames_round_trip_with_defaults_for_nulls(spark):
    rows = [make_statistic(-7, 3, 12.25), make_statistic(8, 0, 0, course_title=None)]
    encoded_df = make_df(spark, "served_lifetime", rows).select(
        frames.encode_statistic_frame(300).alias("payload")
    )
    decoded_df = frames.decode_statistics(encoded_df, 300).select(*STATISTIC_COLUMNS)
    assert_same(
        decoded_df, [rows[0], rows[1] | {"course_title": "", "average_rating": 0.0}]
    )


@pytest.mark.parametrize("write", [avro_files.write_reviews, splitting.write_encoded])
def test_records_violating_schema_are_quarantined(spark, tmp_path, write):
    invalid_rows = [
        make_record(2, None),
        make_record(3, author=None),
        make_record(4, course=None),
    ]
    write(
        make_review_log(spark, [make_record(1), *invalid_rows]),
        f"{tmp_path}/fit",
        f"{tmp_path}/unfit",
    )
    assert_same(spark.read.parquet(f"{tmp_path}/unfit"), invalid_rows)


def test_statistic_file_schema_includes_defaults(spark, tmp_path):
    stats_df = make_df(spark, "served_lifetime", [make_statistic(1, 0, 0)])
    avro_files.write_statistics(stats_df, f"{tmp_path}/stats")
    file_bytes = next((tmp_path / "stats").glob("*.avro")).read_bytes()
    assert b'{"name":"course_id","type":"long","default":-1}' in file_bytes
