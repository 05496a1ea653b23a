"""Deterministic, bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest hashes of ``key``, which must be unique.

    Rows are prefiltered by hash so that each task does not send its own top ``sample_size`` rows.
    """
    key_hash = pmod(xxhash64(key), lit(1 << 62))
    candidates = df.where(
        key_hash / (1 << 62) < (2 * sample_size + 64) / max(df.count(), 1)
    )
    return candidates.orderBy(key_hash).limit(sample_size)
