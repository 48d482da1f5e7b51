"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random node order and merges every node into the lowest-ordered
node it is known to be connected to. This shrinks any graph by a constant factor, so even a long
chain converges in O(log n) iterations. Connectivity is resolved over a task's whole chunk of edges,
not just direct neighbours, which further reduces the iteration count. Edges are never grouped by
node, so high-degree nodes cause no skew.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.operators.joins import Lookup, join_lookup
from scansift.scratch import materialize

# Arrow batches processed as one chunk, and the edges per chunk at Spark's default batch size.
BATCHES_PER_RUN, EDGES_PER_RUN = 100, 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component`` (the minimum node ID)."""
    edges = edges.toDF("node", "root")
    mappings = []
    while True:
        star_edges = materialize(_contract_local_components(edges, seed=len(mappings)))
        mapping = Lookup.of(
            star_edges.groupBy("node").agg(F.min_by("root", "order").alias("into"))
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(star_edges, "node", mapping), "root", mapping
        ).select("node", "root")
        edges = materialize(
            relabelled.filter(F.col("node") != F.col("root")).distinct()
        )
        if not (edge_count := edges.count()):
            break
        # A few full chunks contract the graph further than many nearly empty ones.
        edges = edges.coalesce(math.ceil(edge_count / EDGES_PER_RUN))

    final_mapping = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_mapping = Lookup.of(
            _relabel_nodes(previous_mapping.table, "into", final_mapping)
        )
    component_ids = final_mapping.table.groupBy("into").agg(
        F.min("node").alias("component")
    )
    return join_lookup(final_mapping.table, component_ids, ["into"]).select(
        "node", "component"
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    lookup = mapping.select(F.col("node").alias(column), F.col("into").alias("_moved"))
    joined = lookup.join(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-``order`` ``root`` reachable within its chunk of edges."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_RUN)):
            endpoints = pa.concat_arrays([batch[i] for i in (0, 1) for batch in chunk])
            hashes = np.concatenate(
                [batch[i].to_numpy() for i in (2, 3) for batch in chunk]
            )
            sort_indices = np.argsort(hashes)
            # Local IDs follow hash order, so the lowest ID in a component is its root.
            encoded = endpoints.take(sort_indices).dictionary_encode()
            local_ids = np.empty_like(sort_indices)
            local_ids[sort_indices] = encoded.indices.to_numpy()
            src, dst = np.split(local_ids, 2)

            roots = np.arange(len(encoded.dictionary))
            while (roots[src] != roots[dst]).any():
                src_root, dst_root = roots[src], roots[dst]
                np.minimum.at(
                    roots,
                    np.maximum(src_root, dst_root),
                    np.minimum(src_root, dst_root),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]

            node_hashes = np.empty_like(roots)
            node_hashes[local_ids] = hashes
            nodes = encoded.dictionary
            columns = {
                "node": nodes,
                "root": nodes.take(roots),
                "order": node_hashes[roots],
            }
            yield pa.record_batch(columns)

    node_type = edges.schema["node"].dataType.simpleString()
    hash_cols = (
        F.xxhash64(F.lit(seed), name).alias(f"{name}_order")
        for name in ("node", "root")
    )
    return edges.select("node", "root", *hash_cols).mapInArrow(
        contract_batches, f"node {node_type}, root {node_type}, order bigint"
    )
