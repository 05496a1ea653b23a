"""Input helpers for text operators, which expect nullable ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr


def sanitized_text() -> Column:
    """Return ``text`` for Python tasks, with nulls as empty strings and invalid UTF-8 replaced."""
    return expr("coalesce(make_valid_utf8(text), '')")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and the full sanitized text."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Return a sortable key that identifies documents, even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text have the same key.
    """
    return expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent filter pushdown from evaluating the expression twice."""
    return df.withColumn(name, explode(array(value)))
