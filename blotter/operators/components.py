"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.schemas import build_schema
from blotter.session import checkpoint_with_metric

EDGES_PER_CHUNK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame,
    locality: Sequence[str] = (),
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with a representative of its `component`.

    The graph is contracted until no edges remain. In each iteration, tasks reduce chunks of about
    `edges_per_chunk` edges to one root per local component. Roots that share a node are linked to form
    the next iteration's graph. Edges are partitioned by both endpoints and roots are chosen by a hash
    reseeded on each iteration, so even a long chain shrinks by a constant factor every time, and the
    number of iterations is logarithmic.

    `locality` optionally names columns whose values connected edges tend to share, such as a map tile.
    The first iteration then partitions by those columns, greatly reducing the work in later ones.
    """
    label_history = []
    partitioned_edges = (
        _rebalance_and_sort(edges, locality)
        if locality
        else _partition_by_endpoints(edges, edges_per_chunk)
    )
    while True:
        component = array_min("roots")
        has_multiple_roots = size("roots") > 1
        roots, shared_node_count = checkpoint_with_metric(
            _contract_graph(partitioned_edges, len(label_history), edges_per_chunk),
            count_if(has_multiple_roots),
        )
        label_history.append(roots.select("node", component.alias("component")))
        if not shared_node_count:
            break
        root_edges = roots.filter(has_multiple_roots).select(
            component, explode(array_remove("roots", component))
        )
        partitioned_edges = _partition_by_endpoints(
            root_edges.toDF("source", "target").distinct(), edges_per_chunk
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        relabeled = lookup_join(
            previous_labels,
            labels.toDF("component", "merged_into"),
            ["component"],
            "left",
        )
        labels = relabeled.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _rebalance_and_sort(edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    return edges.hint("rebalance", *columns).sortWithinPartitions(*columns)


def _partition_by_endpoints(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Co-locate edges that share a node. A graph that fits in one chunk is coalesced to finish in one iteration."""
    edges, edge_count = checkpoint_with_metric(edges, count("*"))
    if edge_count < edges_per_chunk:
        return edges.coalesce(1)
    return _rebalance_and_sort(
        edges.withColumn("end", explode(array("source", "target"))), ["end"]
    )


def _contract_graph(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return each `node` with its assigned `roots`: at most one per chunk, even for high-degree nodes."""
    node_type = edges.schema["source"].dataType
    return (
        edges.select(
            "source",
            "target",
            xxhash64(lit(seed), "source"),
            xxhash64(lit(seed), "target"),
        )
        .toDF("a", "b", "a_rank", "b_rank")
        .mapInArrow(
            _make_chunk_contractor(edges_per_chunk),
            build_schema(node=node_type, root=node_type),
        )
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


def _make_chunk_contractor(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` contraction function as a closure, so executors do not need this package installed."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        parent = np.arange(len(ranks))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch([nodes, nodes.take(parent)], names=["node", "root"])

    def contract_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield contract_chunk(pa.Table.from_batches(chunk))

    return contract_partition
