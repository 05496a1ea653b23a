"""Passage deduplication using sliding windows of lines, as in C4 (Raffel et al., 2020).

Only window hashes are compared across the corpus. The texts are shuffled once, to join them with
the line numbers to remove. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    sequence,
    size,
    transform,
    when,
)

from starledger.functions.sql import compute_once, aliased_columns
from starledger.llm.documents import document_key, get_unused_column_name
from starledger.session import get_shuffle_partitions

_LINES = r"split(text, '\n')"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` each run of ``window`` lines that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the document. Lines are
    compared after trimming spaces, tabs and carriage returns. Blank lines do not count towards a
    window, and are removed only if they fall inside a removed window.

    All rows and other columns are preserved. ``removed_lines`` is added or replaced with the sorted,
    zero-based numbers of the removed lines. Null texts and texts with too few lines are unchanged.
    Rows with the same id and text are treated as one document and get the same result. Rows with
    the same id but different texts are ordered by text hash.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    key_col = get_unused_column_name(docs, "_key")
    removed_col = get_unused_column_name(docs, "_lost")
    lines_to_remove = (
        _find_duplicate_windows(_hash_line_windows(docs, window))
        .groupBy("key")
        .agg(
            *aliased_columns(
                lines="flatten(collect_set(sequence(first_line, last_line)))"
            )
        )
        .selectExpr(
            f"key AS {key_col}", f"array_sort(array_distinct(lines)) AS {removed_col}"
        )
    )
    joined = docs.withColumn(key_col, document_key()).join(
        lines_to_remove, key_col, "left"
    )
    output_columns = {
        "text": when(isnull(removed_col), col("text")).otherwise(
            _remove_lines(col(removed_col))
        ),
        "removed_lines": coalesce(removed_col, expr("CAST(array() AS array<int>)")),
    }
    return joined.withColumns(output_columns).drop(key_col, removed_col)


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its document key, first and last line, and 128-bit hash."""
    trimmed_expr = rf"transform({_LINES}, (raw, number) -> struct(number, btrim(raw, ' \t\r') AS line))"
    hashed_expr = f"""transform(
        filter({trimmed_expr}, it -> it.line <> ''),
        it -> struct(it.number, xxhash64(it.line) AS high, xxhash64(1, it.line) AS low))"""
    high_args, low_args = (
        ", ".join(f"lines[place + {offset}].{field}" for offset in range(window))
        for field in ("high", "low")
    )
    windows_expr = f"""transform(sequence(0, size(lines) - {window}), place -> struct(
        xxhash64({high_args}) AS high, xxhash64({low_args}) AS low,
        lines[place].number AS first_line, lines[place + {window - 1}].number AS last_line))"""
    return (
        docs.select(document_key().alias("key"), expr(compute_once(lines=hashed_expr)))
        .where(f"size(lines) >= {window}")
        .selectExpr("key", f"inline({windows_expr})")
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all occurrences of each window except the first.

    To avoid skew, occurrences are first ranked within salted partitions. Only the first of each is
    then ranked globally, so a window found in every document is still spread over all tasks.
    """
    num_salts = get_shuffle_partitions(windows.sparkSession)

    def build_duplicate_predicate(salt_expr: str) -> str:
        return f"rank() OVER (PARTITION BY high, low, {salt_expr} ORDER BY key, first_line) > 1"

    return (
        windows.selectExpr(
            "*", f"pmod(xxhash64(key, first_line), {num_salts}) AS share"
        )
        .selectExpr("*", f"{build_duplicate_predicate('share')} AS lost_in_share")
        .selectExpr(
            "*",
            f"{build_duplicate_predicate('IF(lost_in_share, share, -1)')} AS lost_overall",
        )
        .where("lost_in_share OR lost_overall")
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once, rather than once per remaining line.
    return transform(array(expr(_LINES)), join_remaining_lines)[0]
