"""Connected components of a graph with 64-bit node IDs, using per-partition contraction."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.arrays import mix64
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.skew import salted_left_join, coalesce_by_row_count
from shopmill.sources.scratch import materialize

EDGES_PER_STEP = 1_000_000


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes, nodes[roots]


def _contract_to_stars(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the node with the smallest seeded hash (`lot`) in its local component."""
    nodes = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    hashes = mix64(mix64(nodes.view(np.uint64) + np.uint64(seed))).view(np.int64)
    unique_hashes, min_hashes = find_local_components(*np.split(hashes, 2))
    unique_nodes = np.empty_like(unique_hashes)
    unique_nodes[np.searchsorted(unique_hashes, hashes)] = nodes
    roots = unique_nodes[np.searchsorted(unique_hashes, min_hashes)]
    return pa.record_batch({"node": unique_nodes, "root": roots, "lot": min_hashes})


def _contract_partition(batches: Batches, seed: int, links_per_step: int) -> Batches:
    edge_buffer = pa.schema({"src": pa.int64(), "dst": pa.int64()}).empty_table()
    for batch in batches:
        edge_buffer = pa.concat_tables(
            [edge_buffer, pa.table(batch).cast(edge_buffer.schema)]
        )
        while len(edge_buffer) >= links_per_step:
            yield _contract_to_stars(edge_buffer[:links_per_step], seed)
            edge_buffer = edge_buffer[links_per_step:]
    if len(edge_buffer):
        yield _contract_to_stars(edge_buffer, seed)


def find_connected_components(
    edges: DataFrame, links_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Label each `node` in `edges` (`src`, `dst`) with its `component`, the ID of a member node.

    Each task contracts its edges to star graphs. A node in multiple stars connects their roots,
    producing a much smaller edge set for the next iteration. Roots are chosen pseudorandomly, so
    long chains also shrink geometrically. High-degree nodes produce only one row per task.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    max_edges = total_edges = edges.count()
    while max_edges or not mappings:
        contract = partial(
            _contract_partition, seed=len(mappings), links_per_step=links_per_step
        )
        rebalanced = coalesce_by_row_count(edges.hint("rebalance", "dst"), max_edges)
        stars = materialize(
            map_batches(rebalanced, contract, "node bigint, root bigint, lot bigint")
        )
        mappings.append(
            stars.groupBy("node").agg(F.min_by("root", "lot").alias("component"))
        )
        cross_edges = stars.join(mappings[-1], "node").where(
            F.col("root") != F.col("component")
        )
        edges = cross_edges.select(
            F.col("root").alias("src"), F.col("component").alias("dst")
        )
        (max_edges,) = stars.agg(F.count("*") - F.count_distinct("node")).first()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_left_join(
            mapping, labels.toDF("component", "final"), ["component"], ["node"]
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(coalesce_by_row_count(labels, total_edges))
