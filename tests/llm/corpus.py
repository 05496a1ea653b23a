"""Small test corpora. All words, insults and credentials in them are synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

# Texts chosen to exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "I'll say they've   gone,\tisn't it?  \n next",
    "end<|endoftext|>start  <|endoftext|> <|endoftext|><|endof",
    "wide\u00a0 space\u3000 \u2003 \u0085\n here\x1c \x00 \x7f",
    "naïve 日本語 テキスト 🙂🙂 e\u0301 \u088f\U00011de0 ٣٤",
    "aaaaaaa ......... ------- 0000000 \r\n\r\n",
    "x" * 5000,
]


def documents(spark, texts, doc_ids=None):
    """Create a DataFrame of documents, numbered from 0 unless ``doc_ids`` is given."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = [
        "key",
        "_key",
        "_lost",
        "_found",
        "lines",
        "node",
        "bucket",
        "start",
        "length",
        "rank",
    ]
    names += ["block", "vector", "scope", "root", "rest", "row", "`a.b`"]
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in names))


def generate_random_words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def load_sample_texts(samples_dir, scale="sf0.001"):
    table = pq.read_table(samples_dir / scale / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def find_connected_components(node_ids, has_edge):
    """Map each node to the smallest id in its connected component, by brute force."""
    roots = {node: node for node in node_ids}
    for left, right in combinations(node_ids, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
