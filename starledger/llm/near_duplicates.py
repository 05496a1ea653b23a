"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Nodes that share a band are candidates. Each is compared with its buckets' leaders by odd sketch,
   then verified against the closest leader on the full shingle sets. This takes linear time and
   connects a dense cluster of any size.
3. A bucket that still spans several components is assigned to the largest one. Nodes outside that
   component are compared with all members in tiles, again by band, then sketch, then full sets. No
   bucket is capped and no candidate is skipped, yet pairs within that component are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starledger.functions.sql import compute_once, aliased_columns
from starledger.llm.classes import assign_node_ids, with_component_root
from starledger.llm.documents import (
    document_key,
    get_unused_column_name,
    sanitized_text,
)
from starledger.llm.minhash import SIGNATURE_SCHEMA, MinHasher
from starledger.llm.ragged import RaggedArray
from starledger.llm.tasks import dictionary_encode, map_in_blocks
from starledger.llm.tiles import compare_in_tiles
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize, working_tables

# Approximate number of shingles on each side of a tile. Each set's weight includes a fixed
# overhead, which also bounds the number of sets per tile.
TILE_SHINGLES = 1 << 17
SET_OVERHEAD = 512


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents share an edge if their
    shingle sets have a Jaccard similarity of at least ``threshold``. Each connected component is
    identified by its smallest ``doc_id``, and that document is kept.

    A text shorter than a shingle counts as one shingle. A null, empty or blank text has no shingles
    and forms its own component. Null ids sort last. Rows with the same id and text get the same
    result, and rows that share only the id are ordered by text hash. Other columns are ignored.
    """
    return _assign_representatives(
        docs, MinHasher(shingle_words, threshold)
    ).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row, with all columns, for each document kept by ``near_duplicate_classes``."""
    key_col = get_unused_column_name(docs, "_key")
    assignments = _assign_representatives(docs, MinHasher(shingle_words, threshold))
    representative_keys = assignments.where("key = keeper").select(
        col("key").alias(key_col)
    )
    representative_docs = docs.withColumn(key_col, document_key()).join(
        representative_keys, key_col, "left_semi"
    )
    return representative_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_representatives(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (its component's minimum key)."""
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    with working_tables(docs.sparkSession) as materialize_result:
        signature = map_in_blocks(hasher.sign, col("text"), SIGNATURE_SCHEMA).alias(
            "signature"
        )
        signatures = materialize(
            texts.select("key", signature).select("key", "signature.*")
        )
        signature_aggs = {
            name: f"first({name})" for name in ("n_shingles", "bands", "sketch")
        }
        nodes = assign_node_ids(
            signatures.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(*aliased_columns(key="min(key)", **signature_aggs))
        )
        buckets = materialize(_find_candidate_buckets(nodes))
        shingle_sets = materialize(_build_shingle_sets(texts, nodes, buckets, hasher))
        leader_edges = materialize(_find_leader_edges(buckets, shingle_sets, hasher))
        initial_components = materialize(
            with_component_root(shingle_sets.select("node", "n_shingles"), leader_edges)
        )
        cross_edges = _find_cross_component_edges(
            materialize(_find_unresolved_buckets(buckets, initial_components)),
            shingle_sets,
            hasher,
        )

        components = with_component_root(
            initial_components.selectExpr("node AS member", "root AS node"),
            materialize(cross_edges),
        ).selectExpr("member AS node", "root")
        members = materialize(
            components.join(nodes.select("node", "fingerprint", "key"), "node")
        )
        with_min_key = lookup_join(
            members,
            members.groupBy("root").agg(*aliased_columns(least="min(key)")),
            ["root"],
        )
        representatives = (
            with_min_key.selectExpr("fingerprint", "least AS key")
            .unionByName(nodes.select("fingerprint", "key"))
            .groupBy("fingerprint")
            .agg(*aliased_columns(keeper="min(key)"))
        )
        assignments = lookup_join(
            signatures.drop("bands", "sketch"), representatives, ["fingerprint"], "left"
        )
        return materialize_result(
            assignments.selectExpr(
                "key", "n_shingles", "coalesce(keeper, key) AS keeper"
            )
        )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members and leader of each LSH bucket with several nodes. Leaders vary by band."""
    members = nodes.selectExpr("explode(bands) AS bucket", "node")
    leaders = (
        members.groupBy("bucket")
        .agg(
            *aliased_columns(
                leader="min_by(node, xxhash64(bucket, node))", members="count(*)"
            )
        )
        .where("members > 1")
    )
    return lookup_join(members, leaders.drop("members"), ["bucket"])


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the signature and ``shingles`` of each node that has at least one candidate."""
    candidates = nodes.join(buckets.select("node").distinct(), "node")
    shingles = map_in_blocks(
        lambda block: hasher.shingles(block).to_lists(), col("text"), "array<long>"
    )
    return (
        candidates.join(texts, "key")
        .dropDuplicates(["key"])
        .select("node", "n_shingles", "bands", "sketch", shingles.alias("shingles"))
    )


def _find_leader_edges(
    buckets: DataFrame, shingle_sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return at most one verified edge per node, to the leader with the closest sketch."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        leader_values = shingle_sets.selectExpr("node AS leader", f"{column} AS other")
        return lookup_join(
            pairs.join(shingle_sets.select("node", column), "node"),
            leader_values,
            ["leader"],
        )

    pairs = buckets.where("node <> leader").select("node", "leader").distinct()
    hamming_expr = "aggregate(zip_with(sketch, other, (x, y) -> bit_count(x ^ y)), 0, (n, m) -> n + m)"
    closest_leaders = (
        join_pair_values(pairs, "sketch")
        .selectExpr("node", "leader", compute_once(odd_bits=hamming_expr))
        .where(f"odd_bits <= {hasher.max_odd_bits}")
        .groupBy("node")
        .agg(*aliased_columns(leader="min(struct(odd_bits, leader)).leader"))
    )
    sizes_expr = compute_once(
        shared="bigint(size(array_intersect(shingles, other)))",
        total="size(shingles) + size(other)",
    )
    numerator, denominator = hasher.threshold.as_integer_ratio()
    return (
        join_pair_values(closest_leaders, "shingles")
        .selectExpr("node AS a", "leader AS b", sizes_expr)
        .where(f"shared * {denominator} >= (total - shared) * {numerator}")
        .select("a", "b")
    )


def _find_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets spanning several components, regrouped by the largest one.

    The buckets of one near-duplicate cluster share the same largest component, so a node that
    belongs to many of them appears only once.
    """
    with_sizes = lookup_join(
        components,
        components.groupBy("root").agg(*aliased_columns(part_size="count(*)")),
        ["root"],
    )
    members = materialize(buckets.select("bucket", "node").join(with_sizes, "node"))
    largest_components = (
        members.groupBy("bucket")
        .agg(
            *aliased_columns(
                home="max(struct(part_size, root)).root",
                is_split="min(root) < max(root)",
            )
        )
        .where("is_split")
    )
    regrouped = lookup_join(members, largest_components, ["bucket"])
    return regrouped.selectExpr(
        "home AS bucket", "node", "root", "n_shingles"
    ).distinct()


def _find_cross_component_edges(
    unsettled: DataFrame, shingle_sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return enough verified edges between roots to merge all components with a matching pair."""
    members = unsettled.selectExpr(
        "bucket",
        "node",
        f"n_shingles + {SET_OVERHEAD} AS weight",
        "root <> bucket AS is_left",
        "true AS is_right",
    )
    payloads = shingle_sets.join(
        unsettled.groupBy("node").agg(*aliased_columns(root="first(root)")), "node"
    )
    return compare_in_tiles(
        members,
        payloads,
        lambda tile: _build_spanning_forest(tile, hasher),
        "a long, b long",
        TILE_SHINGLES,
    )


def _build_spanning_forest(tile: pa.RecordBatch, hasher: MinHasher) -> pa.Table:
    """Build a spanning forest over the tile's components, skipping already connected pairs."""
    bands, sketches = (
        tile[name].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )
    vocabulary, shingle_ids = dictionary_encode(tile["shingles"].flatten())
    sizes = tile["n_shingles"].to_numpy()
    roots = tile["root"].to_numpy()
    shingle_sets = RaggedArray.of_lengths(shingle_ids, sizes)
    in_left_set = np.zeros(len(vocabulary), bool)
    numerator, denominator = hasher.threshold.as_integer_ratio()

    merged_roots = roots.copy()
    right_rows = np.flatnonzero(tile["on_right"])
    for left_row in np.flatnonzero(tile["on_left"]):
        candidates = right_rows[merged_roots[right_rows] != merged_roots[left_row]]
        candidates = candidates[(bands[candidates] == bands[left_row]).any(axis=1)]
        hamming_distances = np.bitwise_count(
            sketches[candidates] ^ sketches[left_row]
        ).sum(axis=1)
        candidates = candidates[hamming_distances <= hasher.max_odd_bits]
        if not len(candidates):
            continue
        left_set = shingle_sets.values[
            shingle_sets.offsets[left_row] : shingle_sets.offsets[left_row + 1]
        ]
        candidate_sets = shingle_sets.take(candidates)
        in_left_set[left_set] = True
        intersection_sizes = np.add.reduceat(
            in_left_set[candidate_sets.values],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        in_left_set[left_set] = False
        matches = candidates[
            intersection_sizes * denominator
            >= (sizes[left_row] + sizes[candidates] - intersection_sizes) * numerator
        ]
        roots_to_merge = np.append(merged_roots[matches], merged_roots[left_row])
        merged_roots[np.isin(merged_roots, roots_to_merge)] = roots_to_merge.min()
    changed_roots, first_indices = np.unique(
        roots[merged_roots != roots], return_index=True
    )
    return pa.table(
        {"a": changed_roots, "b": merged_roots[merged_roots != roots][first_indices]}
    )
