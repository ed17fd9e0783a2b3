"""Connected components and PageRank using iterative joins, checkpointed to the shared directory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from gondola.operators.batches import look_up
from gondola.workspace import broadcast_if_small, materialize, stage

ROWS_PER_TASK = 1_000_000

_NODE_KEY = ["graph", "node"]
_ITERATIONS_PER_CHECKPOINT = 12


def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Within each chunk of edges, replace every component with a star graph rooted at its smallest node."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = nodes != nodes[root]
        return pa.record_batch(
            [nodes[is_child], nodes[root][is_child]], ["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            buffer = table if buffer is None else pa.concat_tables([buffer, table])
            while buffer.num_rows >= edges_per_task:
                yield contract_chunk(buffer.slice(0, edges_per_task))
                buffer = buffer.slice(edges_per_task)
        if buffer:
            yield contract_chunk(buffer)

    return materialize(
        edges.distinct()
        .mapInArrow(contract_partition, "node bigint, parent bigint")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return look_up(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return look_up(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, is_child)")
    node_flags = endpoints.groupBy("member").agg(
        expr("sum(is_child) > 0 AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def connected_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return (node, component) for edges given as two bigint columns. A component's id is its smallest node.

    That node itself is omitted. Alternating large-star and small-star steps (Kiveris et al., 2014) halve
    long chains in each iteration, and high-degree nodes are processed only by aggregations and joins.
    """
    forest = _contract_local_components(edges, edges_per_task)
    while not _is_star_forest(forest):
        forest = _contract_local_components(
            _small_star(_large_star(forest)), edges_per_task
        )
    return forest.toDF("node", "component")


def _index_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their degrees and a globally unique ``id``, and each id's adjacency list (``targets``)."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, node, 0, 1, target, 1, 0) AS (node, links_in, links_out)"
    )
    indexed_nodes = stage(
        nodes.selectExpr(*_NODE_KEY, "0 AS links_in", "0 AS links_out")
        .unionByName(endpoints)
        .groupBy(*_NODE_KEY)
        .agg(F.sum("links_in").alias("links_in"), F.sum("links_out").alias("links_out"))
        .withColumn("id", monotonically_increasing_id())
    )
    targets = indexed_nodes.selectExpr("graph", "node AS target", "id AS target_id")
    indexed_edges = edges.join(targets, ["graph", "target"]).join(
        indexed_nodes, _NODE_KEY
    )
    return indexed_nodes, stage(
        indexed_edges.groupBy("id").agg(collect_list("target_id").alias("targets"))
    )


def _page_rank_small_graphs(
    indexed_nodes: DataFrame, adjacency: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return (id, score) for graphs of bounded size, running all iterations in memory after one shuffle."""

    def compute_scores(graph: pa.Table) -> pa.Table:
        graph = graph.sort_by("id")
        ids = graph["id"].to_numpy()
        target_lists = graph["targets"].combine_chunks()
        sources = target_lists.value_parent_indices().to_numpy()
        targets = np.searchsorted(ids, target_lists.flatten().to_numpy())
        edge_weights = damping / np.bincount(sources)[sources]
        mass, delta = np.ones(len(ids)), np.ones(len(ids))
        # The relative error in any node's mass is bounded by the largest delta of the last iteration.
        while delta.max() > tolerance * (1 - damping):
            delta = np.bincount(targets, delta[sources] * edge_weights, len(ids))
            mass += delta
        return pa.table({"id": ids, "score": mass / mass.sum()})

    nodes_with_targets = indexed_nodes.select("graph", "id").join(
        adjacency, "id", "left"
    )
    return nodes_with_targets.groupBy("graph").applyInArrow(
        compute_scores, "id bigint, score double"
    )


def _scores_by_joins(
    indexed_nodes: DataFrame, adjacency: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return (id, score) for graphs of any size. Edges are partitioned once, so iterations shuffle only the sums."""
    num_partitions = int(
        indexed_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    adjacency = adjacency.join(indexed_nodes, "id", "left_semi")
    adjacency = (
        adjacency.repartition(num_partitions, "id").sortWithinPartitions("id").persist()
    )
    mass = 1 + coalesce("inflow", lit(0.0))

    def propagate(inflows: DataFrame) -> DataFrame:
        shares = (
            adjacency.hint("merge")
            .join(inflows, "id", "left")
            .withColumn("share", mass / size("targets"))
        )
        contributions = shares.select(explode("targets").alias("id"), "share")
        return contributions.groupBy("id").agg(
            (damping * F.sum("share")).alias("inflow")
        )

    # Mass in a closed cycle converges slowest, by exactly this factor per checkpoint, so its limit can be
    # extrapolated (Haveliwala et al., 2003).
    decay = damping**_ITERATIONS_PER_CHECKPOINT
    extrapolated_mass = ((mass - decay * col("mass")) / (1 - decay)).alias("limit")
    state = indexed_nodes.selectExpr("graph", "id", "1D AS mass", "1D AS `limit`")
    try:
        while True:
            inflows = state.selectExpr("id", "mass - 1 AS inflow")
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                inflows = propagate(inflows)
            updated = state.join(inflows, "id", "left")
            state = stage(
                updated.select(
                    "graph",
                    "id",
                    col("limit").alias("before"),
                    extrapolated_mass,
                    mass.alias("mass"),
                )
            )
            totals = state.groupBy("graph").agg(
                F.sum("limit").alias("total"), F.sum("before").alias("total_before")
            )
            scores = look_up(state, totals, ["graph"]).withColumn(
                "score", col("limit") / col("total")
            )
            if scores.filter(
                expr("abs(before / total_before / score - 1)") > tolerance
            ).isEmpty():
                break
    finally:
        adjacency.unpersist()
    return scores.select("id", "score")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute PageRank per graph from distinct nodes (graph, node) and edges (graph, node, target).

    Returns graph, node, score, links_in and links_out. Dangling nodes distribute their score uniformly,
    which makes scores proportional to a mass of 1 per node plus ``damping`` times the inflow from incoming
    edges. Iteration stops once no score has a relative change above ``tolerance``. Graphs with up to
    ``rows_per_task`` nodes and edges each run in a single task; larger ones are distributed across all tasks,
    at the cost of one shuffle per iteration. ``edges`` is read twice.
    """
    indexed_nodes, adjacency = _index_graph(nodes, edges)
    size_flags = indexed_nodes.groupBy("graph").agg(
        (F.sum(col("links_out") + 1) > rows_per_task).alias("is_large")
    )
    flagged_nodes = look_up(indexed_nodes, broadcast_if_small(size_flags), ["graph"])
    scores = _page_rank_small_graphs(
        flagged_nodes.filter("NOT is_large"), adjacency, damping, tolerance
    )
    large_graphs = flagged_nodes.filter("is_large")
    if not large_graphs.isEmpty():
        scores = scores.unionByName(
            _scores_by_joins(large_graphs, adjacency, damping, tolerance)
        )
    return indexed_nodes.join(scores, "id").select(
        *_NODE_KEY, "score", "links_in", "links_out"
    )
