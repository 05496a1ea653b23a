"""Test deduplication of repeated line windows."""

import duckdb

from starledger.llm import queries, queries_sql
from starledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import assert_same


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    long_text = "\n".join(f"line {n % 20_000}" for n in range(40_000))
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("new\na\nb\nc\nd\nend", "new\nend"),
        ("a\nb\nother\nc\nd", "a\nb\nother\nc\nd"),
        ("top\n\n  b\r\n\nc\nd\n\nbottom", "top\n\n\nbottom"),
        ("x\ny\nz\nmiddle\nx\ny\nz", "x\ny\nz\nmiddle"),
        ("a\nb\nc", ""),
        ("a\nb", "a\nb"),
        ("\n\n\n\n\n", "\n\n\n\n\n"),
        ("", ""),
        (None, None),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    docs = add_conflicting_columns(documents(spark, [text for text, _ in cases]))
    result = remove_repeated_lines(docs)
    rows = result.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert rows[1].removed_lines == [1, 2, 3, 4]
    assert result.columns == [*docs.columns, "removed_lines"]
    assert {row._key for row in rows} == {"mine"}


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    docs = documents(spark, ["a\nb\nc"] * 4 + ["a\nb\nc\nd"], [None, 7, 7, 9, None])
    actual = [(row.doc_id, row.text) for row in remove_repeated_lines(docs).collect()]
    expected = [(7, "a\nb\nc"), (7, "a\nb\nc"), (9, ""), (None, ""), (None, "d")]
    assert sorted(actual, key=str) == expected


def test_keeps_first_occurrence_of_passage_shared_by_all_documents(spark):
    docs = documents(spark, [f"own {n}\np\nq\nr" for n in range(500)])
    assert remove_repeated_lines(docs).where("text LIKE '%q%'").select(
        "doc_id"
    ).collect() == [(0,)]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, samples):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{samples}/sf0.01/documents.parquet'"
    )
    result = queries.deduplicated_lines(spark, str(samples / "sf0.01")).toArrow()
    assert any(result["n_removed"].to_pylist())
    assert_same(result, connection.sql(queries_sql.DEDUPLICATED_LINES).to_arrow_table())
