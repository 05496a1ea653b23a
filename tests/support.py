"""Test data builders, reference implementations and result comparison helpers.

All names, texts and addresses in these tests are synthetic.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starledger.schemas import TABLE_SCHEMAS

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOW = datetime(2025, 6, 30, 12, tzinfo=UTC)
DAY = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)


def make_record(
    record_id,
    rating="5.0",
    *,
    course_id=1,
    course_title="Knots",
    author="Vey",
    **fields,
):
    """Build a review log record. By default, review_id is record_id and arrived_at is created."""
    created = fields.get("created", NOW - DAY)
    return {
        "record_id": record_id,
        "source_partition": 0,
        "arrived_at": created or NOW,
        "review_id": record_id,
        "title": None,
        "content": None,
        "rating": rating,
        "created": created,
        "modified": created,
        "reviewer": {"title": author, "name": author, "display_name": author},
        "course_id": course_id,
        "course": {"title": course_title, "url": f"/course-{course_id}/"},
        **fields,
    }


def make_api_review(review_id, **fields):
    """Build a review in the API response format."""
    return {
        "_class": "course_review",
        "id": review_id,
        "title": "Short title",
        "content": "Longer text",
        "rating": 4.0,
        "created": "2025-03-30T20:13:54Z",
        "modified": "2025-03-31T21:23:04Z",
        "user": {"id": 9, "title": "A. Vey", "name": "Ada", "display_name": "Vey"},
        "course": {"_class": "course", "id": 1, "title": "Knots", "url": "/knots/"},
        **fields,
    }


def make_page(results, **fields):
    return json.dumps(
        {"count": len(results), "next": None, "results": results, **fields}
    )


def make_fetch(
    fetch_id,
    body,
    *,
    crawl_id=1,
    page_no=1,
    http_status=200,
    course_id=1,
    fetched_at=NOW,
):
    return dict(locals())


def make_statistic(course_id, count, total, **fields):
    rating_buckets = (
        "five_stars",
        "four_stars",
        "three_stars",
        "two_stars",
        "one_star",
        "zero_star",
    )
    return {
        "course_id": course_id,
        "course_title": f"Course {course_id}",
        "average_rating": total / count if count else None,
        "count_reviews": count,
        **{f"count_{name}": 0 for name in rating_buckets},
        "last_review_time": NOW,
        "sum_rating": float(total),
        **fields,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows using the named input table's schema."""
    ddl = TABLE_SCHEMAS[table_name].replace("<", "(").replace(">", ")").replace(":", "")
    ddl = ddl.replace("timestamp", "timestamptz")
    empty_relation = duckdb.sql(f"SELECT unnest(NULL::STRUCT({ddl})) LIMIT 0")
    return pa.Table.from_pylist(rows, empty_relation.to_arrow_table().schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_review_log(spark, rows):
    return make_df(spark, "reviews", rows)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_stream_file(source_dir, table_name, rows):
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir = Path(source_dir)
    source_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(source_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), source_dir / "_landing")
    (source_dir / "_landing").rename(source_dir / f"part-{part_number:04d}.parquet")


def split(rows, num_batches):
    batch_size = math.ceil(len(rows) / num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def collect_rows(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring row order. Accepts DataFrames, Arrow tables or lists."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        for name, value in row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                matches = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = value == expected_row[name]
            assert matches, f"{name} differs:\n{row}\n{expected_row}"


def _normalize_rows(rows):
    if not isinstance(rows, list):
        rows = rows.to_pylist() if isinstance(rows, pa.Table) else collect_rows(rows)
    normalized = [{name: _to_utc(value) for name, value in row.items()} for row in rows]
    return sorted(normalized, key=_sort_key_without_floats)


def _sort_key_without_floats(row):
    return _sort_key(value for value in row.values() if not isinstance(value, float))


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(values):
    return [
        (
            type(value).__name__,
            str(value) if isinstance(value, dict | list | None) else value,
        )
        for value in values
    ]


def encode_varint(value):
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag & 127 | 128)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_avro_review(row):
    """Encode a log record's review as Avro binary, field by field."""

    def encode_string(value):
        data = value if isinstance(value, bytes) else value.encode()
        return encode_varint(len(data)) + data

    def encode_nullable_string(value):
        return b"\x00" if value is None else b"\x02" + encode_string(value)

    def encode_timestamp(value):
        return encode_varint(
            value if isinstance(value, int) else (value - EPOCH) // MILLISECOND
        )

    return b"".join(
        [
            encode_varint(row["review_id"]),
            encode_nullable_string(row["title"]),
            encode_nullable_string(row["content"]),
            encode_string(row["rating"]),
            encode_timestamp(row["created"]),
            encode_timestamp(row["modified"]),
            *map(encode_string, row["reviewer"].values()),
            encode_varint(row["course_id"]),
            *map(encode_string, row["course"].values()),
        ]
    )


def encode_framed_review(row, schema_id=1):
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_avro_review(row)
