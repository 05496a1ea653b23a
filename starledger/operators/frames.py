"""Binary message framing: a zero magic byte, a four-byte big-endian schema id, then one Avro record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from starledger.functions import avro_binary
from starledger.functions.records import NESTED_REVIEW_COLUMNS
from starledger.functions.sql import compute_once
from starledger.schemas import (
    REVIEW_FIELDS,
    REVIEW_AVRO_SCHEMA,
    STATISTIC_COLUMNS,
    STATISTIC_AVRO_SCHEMA,
)

REVIEW_SCHEMA_ID = 1
HEADER_BYTES = 5
IS_DECODED = "status = 'ok'"

# The statistic schema has no nullable fields, so nulls are replaced with the field's default.
STATISTIC_OR_DEFAULTS = {
    field["name"]: (
        f"coalesce({field['name']}, {field['default']!r})"
        if "default" in field
        else field["name"]
    )
    for field in STATISTIC_AVRO_SCHEMA["fields"]
}


def encode_review_frame(schema_id: int = REVIEW_SCHEMA_ID) -> Column:
    """Encode a log record's review as a frame, or null if a required field is missing."""
    return avro_binary.encode(
        list(REVIEW_FIELDS.values()), REVIEW_AVRO_SCHEMA, _build_header(schema_id)
    )


def encode_statistic_frame(schema_id: int) -> Column:
    """Encode a statistic row as a frame."""
    field_exprs = list(STATISTIC_OR_DEFAULTS.values())
    return avro_binary.encode(
        field_exprs, STATISTIC_AVRO_SCHEMA, _build_header(schema_id)
    )


def decode_reviews(frames: DataFrame, schema_id: int = REVIEW_SCHEMA_ID) -> DataFrame:
    """Decode each ``payload``, adding a ``status`` and, if it is ``ok``, the twelve flat review fields.

    A malformed frame never fails the job. Its status is ``empty``, ``bad_header``,
    ``unknown_schema`` or ``bad_record``.
    """
    return _decode(frames, list(REVIEW_FIELDS), REVIEW_AVRO_SCHEMA, schema_id)


def to_review_log(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded frames to a review log in frame order. Malformed frames become empty records."""
    return decoded_df.selectExpr(
        "frame_id AS record_id",
        "source_partition",
        "arrived_at",
        *NESTED_REVIEW_COLUMNS,
    )


def decode_statistics(frames: DataFrame, schema_id: int) -> DataFrame:
    """Decode statistic frames, with the same error handling as ``decode_reviews``."""
    return _decode(frames, STATISTIC_COLUMNS, STATISTIC_AVRO_SCHEMA, schema_id)


def _build_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(HEADER_BYTES - 1, "big")


def _decode(
    frames: DataFrame, field_names: Sequence[str], schema: Mapping, schema_id: int
) -> DataFrame:
    has_header = f"length(payload) >= {HEADER_BYTES} AND substr(payload, 1, 1) = X'00'"
    is_known_schema = (
        f"substr(payload, 1, {HEADER_BYTES}) = X'{_build_header(schema_id).hex()}'"
    )
    status_expr = f"""
        CASE
            WHEN payload IS NULL THEN 'empty'
            WHEN NOT ({has_header}) THEN 'bad_header'
            WHEN NOT {is_known_schema} THEN 'unknown_schema'
            WHEN {avro_binary.is_sound("decoded", field_names, schema)} THEN 'ok'
            ELSE 'bad_record'
        END
    """
    body_expr = f"IF({is_known_schema}, substr(payload, {HEADER_BYTES + 1}), NULL)"
    return (
        frames.withColumn("decoded", avro_binary.decode(body_expr, field_names, schema))
        .selectExpr("*", compute_once(status=status_expr))
        .selectExpr("*", f"IF({IS_DECODED}, decoded, NULL) AS sound")
        .selectExpr(
            *frames.columns,
            "status",
            *avro_binary.typed_fields("sound", field_names, schema),
        )
    )
