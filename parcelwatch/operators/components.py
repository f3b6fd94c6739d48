"""Find connected components of orders that are linked, directly or transitively, by shared values.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each iteration maps every node to the lowest-hash node in its neighborhood. This removes at least a quarter of the
nodes on average, so the number of iterations is logarithmic even for one long chain. Fully contracted components
drop out of later iterations. Each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.operators.skew import join_many_to_one
from parcelwatch.sources import storage

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def group_linked_orders(memberships: DataFrame) -> DataFrame:
    """Return one row per order with its ``group_id`` (the smallest order id in the group) and ``group_size``.

    Args:
        memberships: Rows of ``order_id`` and ``link``. Orders with the same link are connected; null links create
            no edges.
    """
    memberships = storage.materialize_if_large(memberships)
    linked = memberships.dropna(subset=["link"])
    # Connect each order to its link's smallest order id, so a link shared by n orders gives O(n) edges, not O(n^2).
    link_bounds = linked.groupBy("link").agg(
        F.min("order_id").alias("low"), F.max("order_id").alias("last")
    )
    star_edges = join_many_to_one(
        linked, storage.materialize_if_large(link_bounds.filter("low < last")), ["link"]
    )
    roots = connected_components(
        star_edges.filter("low < order_id").selectExpr("low", "order_id AS high")
    )

    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    order_groups = join_many_to_one(roots, groups, ["root"]).withColumnRenamed(
        "node", "order_id"
    )
    return (
        memberships.select("order_id")
        .distinct()
        .join(order_groups, "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(group_id, order_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Given edges ``(low, high)``, label each ``node`` with a ``root`` that identifies its connected component.

    The result is materialized under ``output_dir``, or in its own working directory if none is given.
    """
    with storage.scratch_dir(edges.sparkSession, "components") as scratch:
        edges = storage.materialize(edges.distinct(), scratch)
        mappings = []
        while 2 * edges.count() > EDGES_PER_CHUNK:
            candidates = _propose_roots(
                _symmetrize_edges(edges).hint("rebalance", "node"), seed=len(mappings)
            )
            mapping = candidates.groupBy("node").agg(
                F.min_by("root", "root_hash").alias("root")
            )
            mappings.append(storage.materialize(mapping, scratch))
            edges = storage.materialize(_contract_edges(edges, mappings[-1]), scratch)

        # The remaining edges fit in one chunk, so a single task can resolve every component.
        roots = _propose_roots(_symmetrize_edges(edges).coalesce(1), seed=0).drop(
            "root_hash"
        )
        while mappings:
            roots = _relabel_nodes(
                mappings.pop(), "root", storage.materialize(roots, scratch)
            )
        return storage.materialize(roots, output_dir)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")


def _propose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return candidate roots for each node: the lowest-hash node connected to it within each chunk of edges."""
    hashed = edges.selectExpr(
        "node",
        "other",
        f"xxhash64({seed}, node) AS node_hash",
        f"xxhash64({seed}, other) AS other_hash",
    )
    return hashed.mapInArrow(
        _make_local_root_finder(EDGES_PER_CHUNK),
        "node bigint, root bigint, root_hash bigint",
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = _relabel_nodes(
        _relabel_nodes(edges, "low", mapping), "high", mapping, like=edges
    )
    return (
        mapped.filter("low != high")
        .selectExpr("least(low, high) AS low", "greatest(low, high) AS high")
        .distinct()
    )


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root from ``mapping``. Unmapped nodes are unchanged."""
    targets = mapping.selectExpr(f"node AS {column}", "root AS target")
    joined = join_many_to_one(rows, targets, [column], "left", like)
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _make_local_root_finder(edges_per_chunk: int):
    """Build the ``mapInArrow`` function. Closures are serialized by value, so executors do not need this package."""

    def find_roots(batches):
        import numpy as np
        import pyarrow as pa

        node, other, node_hash, other_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        # Hashing a 64-bit id is collision-free, so sorting by hash gives each node a unique index, lowest hash first.
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([node_hash, other_hash]),
            return_index=True,
            return_inverse=True,
        )
        ids = np.concatenate([node, other])[first_indices]
        left, right = np.split(endpoints, 2)

        parent = np.arange(len(ids))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        sources = np.unique(left)
        return pa.record_batch(
            {
                "node": ids[sources],
                "root": ids[parent[sources]],
                "root_hash": hashes[parent[sources]],
            }
        )

    def process_partition(batches):
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_chunk:
                yield find_roots(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield find_roots(chunk)

    return process_partition
