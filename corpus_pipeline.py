"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve the input schema and update ``n_chars`` when the text changes.
Null and empty texts pass through every stage, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from starledger.llm import (
    line_dedup,
    near_duplicates,
    packing,
    queries,
    secret_scan,
    toxicity,
)
from starledger.scratch import materialize, working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5, using a model trained on the labels in ``sf_dir``."""
    scored = toxicity.score(
        _pack_passthrough_columns(docs), queries.toxicity_model(spark, sf_dir)
    )
    return _unpack_passthrough_columns(scored.where("toxicity < 0.5"), "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents left blank as a result."""
    cleaned = line_dedup.remove_repeated_lines(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        cleaned.where(r"size(removed_lines) = 0 OR text RLIKE '\\S'"), "text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact text that matches a secret pattern or a format learned from those matches."""
    formats = secret_scan.learn_formats(secret_scan.label_credentials(docs))
    return _unpack_passthrough_columns(
        secret_scan.scan_secrets(_pack_passthrough_columns(docs), formats), "redacted"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 2,048-token sequences and return the segments."""
    return packing.pack_documents(docs, capacity=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output between stages."""
    docs = queries.read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in a struct so operators can't overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_passthrough_columns(packed: DataFrame, text_col: str) -> DataFrame:
    """Restore the original columns, taking the text from ``text_col`` and updating ``n_chars``."""
    row = col("rest").withField("text", col(text_col))
    original_schema = packed.schema["rest"].dataType
    if "n_chars" in original_schema.names:
        row = row.withField(
            "n_chars", length(text_col).cast(original_schema["n_chars"].dataType)
        )
    return packed.select(row.alias("row")).select("row.*")
