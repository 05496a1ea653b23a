"""Predefined queries that run the corpus operators on a directory of tables.

Every query takes ``(spark, data_dir)`` and returns one compact row per document or vector, so that
large results can be compared and audited. The directory contains ``documents`` (doc_id, text),
``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding, label) as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.llm import (
    backoff,
    bpe,
    line_dedup,
    near_duplicates,
    packing,
    secret_scan,
    similar_vectors,
    token_files,
    top_k,
    toxicity,
)
from starledger.session import new_run_folder
from starledger.sources.tables import table_path

# Selects the 20% holdout set, whose labels must not be used for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    train_labels = read(spark, data_dir, "labels").where(f"NOT ({IS_HELD_OUT})")
    return toxicity.train(read(spark, data_dir, "documents"), train_labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and report the removed line numbers."""
    deduplicated = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "concat_ws(',', CAST(removed_lines AS array<string>)) AS removed_lines",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by quantized inner product."""
    quantized = top_k.quantize(read(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k(quantized, k=5, is_query="vec_id % 50 = 0")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return backoff.score_documents(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), capacity=2048, end_id=1
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, read them back, and summarize each document."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts, a hash of pattern matches, and spans as kind:start:end."""
    docs = read(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.learn_formats(secret_scan.label_credentials(docs))
    )

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    def build_concat_expr(spans_expr: str) -> str:
        return f"concat_ws(',', transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    matches_expr = f"filter(secrets, s -> s.kind <> '{secret_scan.LEARNED_KIND}')"
    return scanned.selectExpr(
        "doc_id",
        *map(build_count_expr, secret_scan.PATTERNS),
        f"sha2({build_concat_expr(matches_expr)}, 256) AS base_sha256",
        f"{build_concat_expr('secrets')} AS spans",
        build_count_expr(secret_scan.LEARNED_KIND),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs, shingle_words=3, threshold=0.85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and component within its label at a cosine threshold of 0.98."""
    embeddings = read(spark, data_dir, "embeddings")
    return similar_vectors.similar_vector_classes(
        embeddings, threshold=0.98, within="label"
    )
