"""Graph operators on edge tables. Each step is checkpointed to shared storage, so a lost executor costs one step."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.operators.joins import look_up
from riskloom.operators.skew import SALT, HotKeys
from riskloom.session import partitions_for
from riskloom.sources.storage import Workspace

# Limits both the number of source values a task looks up and the number of targets it aggregates.
LINKS_PER_TASK = 4_000_000


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint_expr = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS end"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_expr)
    return endpoints.groupBy("node").agg(
        expr(f"min_by(end, xxhash64(end, {seed})) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = look_up(
        edges, a=leaders.toDF("a", "leader_a"), b=leaders.toDF("b", "leader_b")
    ).filter("leader_a != leader_b")
    return leader_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, component`` for each node of the undirected edges ``a, b``; a component's ID is its smallest node.

    Each iteration merges every node into its leader, which shrinks any graph by a constant factor on average. Even a
    long chain therefore takes O(log n) iterations, each cheaper than the last (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges = workspace.keep(edges)
    leader_mappings = []
    for seed in count():
        leader_mappings.append(workspace.keep(_leaders(edges, seed)))
        edges = workspace.keep(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    roots = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        with_roots = look_up(mapping, leader=roots.toDF("leader", "root"))
        roots = workspace.keep(
            with_roots.selectExpr("node", "coalesce(root, leader) AS leader")
        )
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return look_up(roots, leader=component_ids).select("node", "component")


def group_by_shared_link(
    memberships: DataFrame, member_col: str, link_col: str, workspace: Workspace
) -> DataFrame:
    """Return ``member_col`` and ``component``, grouping members transitively connected by a shared ``link_col`` value.

    Members that share a value are connected only to the smallest of them, which avoids generating all pairs.
    """
    min_members = memberships.groupBy(link_col).agg(F.min(member_col).alias("a"))
    edges = (
        look_up(memberships.select(member_col, link_col), **{link_col: min_members})
        .selectExpr("a", f"{member_col} AS b")
        .distinct()
    )
    return connected_components(edges, workspace).withColumnRenamed("node", member_col)


class Adjacency:
    """A cached edge table, partitioned once for repeated message passing from its ``source`` nodes.

    Edges are partitioned by source, with hot keys salted, so only the node values are shuffled. Broadcasting the
    values would collect them on the driver in every iteration. The partition count is kept as low as the edge count
    allows, to maximise map-side aggregation per target. Use it as a context manager to unpersist the cache on exit.
    """

    def __init__(self, edges: DataFrame, source: str):
        self.hubs = HotKeys(edges, source)
        self._keys = [source, SALT] if self.hubs else [source]
        num_partitions = partitions_for(
            edges.sparkSession, edges.count(), LINKS_PER_TASK
        )
        salted_edges = self.hubs.scatter(edges) if self.hubs else edges
        self._links = salted_edges.repartition(num_partitions, *self._keys).persist()
        self._links.count()

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._links.unpersist()

    def sources(self) -> DataFrame:
        """Return the distinct source nodes without shuffling the edges."""
        return self._links.select(self.hubs.key).distinct()

    def attach(self, total: Column) -> None:
        """Add the per-source aggregate ``total`` to every edge, so that it need not be shuffled with the values."""
        prev_edges = self._links
        try:
            self._links = self._joined(
                prev_edges.groupBy(self.hubs.key).agg(total)
            ).persist()
            self._links.count()
        finally:
            prev_edges.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join the edges with ``node_values``, which must have at most one row per source."""
        return self._joined(node_values).drop(SALT)

    def _joined(self, node_values: DataFrame) -> DataFrame:
        salted_values = self.hubs.replicate(node_values) if self.hubs else node_values
        return self._links.join(salted_values.hint("shuffle_hash"), self._keys).drop(
            "pieces"
        )
