"""Test the corpus pipeline end to end and stage by stage."""

import numpy as np
import pytest

import corpus_pipeline
from starledger.scratch import materialize
from tests.llm.corpus import documents, generate_random_words, add_conflicting_columns


def prose(seed, num_words=60):
    return " ".join(generate_random_words(num_words, seed, vocabulary=400))


# The toxic term and the credential are synthetic test data.
TEXTS = {
    **{n: f"{prose(n)} {'blorg' * (n % 2)}" for n in range(80)},
    100: f"{prose(100)}\nsame\nthree\nlines",
    101: f"{prose(101)}\nsame\nthree\nlines",
    102: "same\nthree\nlines",
    103: prose(103, 200),
    104: prose(103, 200) + " more",
    105: f"{prose(105)} password=opensesame",
    106: None,
    107: "",
    None: prose(108),
}
EXPECTED_TEXTS = {
    **{n: TEXTS[n] for n in [*range(0, 80, 2), 100, 103, 106, 107, None]},
    101: prose(101),
    105: f"{prose(105)} password=[REDACTED]",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = add_conflicting_columns(documents(spark, list(TEXTS.values()), list(TEXTS)))
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "1 AS toxicity", "2 AS secrets"
    )
    docs.union(docs.where("doc_id = 2")).write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id < 80").selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_packed_sequences_reflect_all_cleaning_stages(spark, folder, ids_of):
    chunks = corpus_pipeline.run(spark, folder).collect()
    tokens_by_doc = {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    }
    assert len(chunks) == len(tokens_by_doc)
    assert tokens_by_doc == {
        doc_id: ids_of(text) + [1] for doc_id, text in EXPECTED_TEXTS.items()
    }


def test_cleaning_stages_preserve_input_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        assert docs.where(
            "NOT n_chars <=> length(text) OR toxicity <> 1 OR secrets <> 2"
        ).isEmpty()


def test_empty_table(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, folder).collect() == []
