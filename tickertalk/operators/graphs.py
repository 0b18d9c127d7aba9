"""Graph algorithms on an edge table with `source` and `target` columns.

Each iteration is a join and an aggregation whose result is checkpointed, so losing an executor costs
one iteration. `LookupJoin` handles skew from high-degree nodes, and adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, lit

from tickertalk.operators.joins import LookupJoin, lookup_join
from tickertalk.sources.scratch import materialize, materialize_step
from tickertalk.sources.tables import single_row_df

_HOPS_PER_MERGE = 8


def _node_degrees(links: DataFrame) -> DataFrame:
    """Return the out-degree (`count`), `out_weight` and `in_degree` of every source and target node."""
    endpoints = links.selectExpr(
        "stack(2, node, weight, target, NULL) AS (node, weight)"
    ).groupBy("node")
    return endpoints.agg(
        F.count("weight").alias("count"),
        F.sum("weight").alias("out_weight"),
        count_if(isnull("weight")).alias("in_degree"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over distinct edges with a `weight` column.

    Returns `node`, `score` and `in_degree`. Iterates until the total absolute change in inflow is
    below `tolerance`. Dangling nodes (no outgoing edges) distribute their score uniformly.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    links = materialize(
        edges.selectExpr("source AS node", "target", "double(weight) AS weight")
    )
    nodes = materialize(_node_degrees(links))
    num_nodes = max(nodes.count(), 1)
    join = LookupJoin(nodes, ["node"], nodes)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("out_weight", "in_degree", "earlier", "inflow")
    ]

    state = nodes.selectExpr("node", "out_weight", "in_degree", "0D AS inflow")
    total_inflow, delta = 0.0, 1.0
    while True:
        # Redistribute the rank mass from teleportation and dangling nodes uniformly.
        score_expr = f"(inflow + {(1 - total_inflow) / num_nodes!r}D)"
        if delta < tolerance:
            return state.selectExpr("node", f"{score_expr} AS score", "in_degree")
        rates = state.selectExpr(
            "node", f"{damping}D * {score_expr} / out_weight AS rate"
        )
        contributions = join(links, rates, "target").selectExpr(
            "target", "NULL", "NULL", "NULL", "weight * rate"
        )
        previous_state = state.selectExpr(
            "node", "out_weight", "in_degree", "inflow AS earlier", "0D AS inflow"
        )
        state = materialize(
            previous_state.union(contributions).groupBy("node").agg(*sum_exprs)
        )
        total_inflow, delta = state.selectExpr(
            "ifnull(sum(inflow), 0)", "ifnull(sum(abs(inflow - earlier)), 0)"
        ).first()


def breadth_first_search(edges: DataFrame, start: str) -> DataFrame:
    """Return each `node` reachable from `start`, with its minimum `hops` and smallest predecessor `via`.

    Each hop materializes only newly visited nodes. Deep searches merge these tables periodically to
    keep query plans small.
    """
    links = materialize(edges.selectExpr("source AS node", "target", "1 AS weight"))
    nodes = _node_degrees(links)
    join = LookupJoin(nodes, ["node"], nodes)

    start_df = single_row_df(edges.sparkSession, lit(start).alias("node"))
    visited = frontier = materialize(
        start_df.selectExpr("node", "0 AS hops", "string(NULL) AS via")
    )
    for hops in count(1):
        neighbours = (
            join(links, frontier.select("node"), "target")
            .groupBy("target")
            .agg(F.min("node").alias("via"))
        )
        candidates = neighbours.selectExpr("target AS node", f"{hops} AS hops", "via")
        frontier = materialize(
            candidates.join(visited.select("node"), "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if hops % _HOPS_PER_MERGE == 0:
            visited = materialize(visited.hint("rebalance"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and the component's `size`.

    Edges are undirected, and a self-loop keeps an isolated node in the result. Each iteration contracts
    the graph by relabelling every node with the highest-ranking node among itself and its neighbours,
    until no edges remain. Ranking by degree contracts a star in one iteration, and breaking ties with a
    per-iteration hash contracts a path in a logarithmic number of iterations (Bögeholz, Brand and Todor
    2020, "In-database connected component analysis").
    """
    links = materialize(
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)"
        ).distinct()
    )
    join, label_history = None, []
    for step in count(1):
        degrees = links.groupBy("node").count()
        join = (
            join.narrowed(degrees, degrees)
            if join
            else LookupJoin(degrees, ["node"], degrees)
        )
        labels = materialize(
            join(links, degrees, "other")
            .selectExpr(
                f"struct(count, xxhash64(node, '{step}'), node) AS rank",
                "explode(array(node, other)) AS node",
            )
            .groupBy("node")
            .agg(expr("max(rank).node AS name"))
        )
        label_history.append((labels, join))
        # Edges are symmetric, so two rounds of relabelling one endpoint and reversing the edge relabel both.
        for _ in range(2):
            links = (
                join(links, labels, "other")
                .selectExpr("other AS node", "name AS other")
                .distinct()
            )
        links = materialize_step(links.filter("node != other"), step)
        if links.isEmpty():
            break

    final_labels = materialize(_resolve_component_labels(label_history))
    components = final_labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    members = lookup_join(
        final_labels, materialize(components), ["name"], "node", fact_count="size"
    )
    return members.select("node", "component", "size")


def _resolve_component_labels(
    label_history: list[tuple[DataFrame, LookupJoin]],
) -> DataFrame:
    """Resolve each node's final label by composing the label mappings, starting from the last and smallest."""
    resolved, join = label_history[-1]
    for labels, previous_join in reversed(label_history[:-1]):
        members = labels.selectExpr("node AS member", "name AS node")
        relabelled = join.narrowed(resolved, members.groupBy("node").count())(
            members, resolved, "member", "left"
        )
        resolved = relabelled.selectExpr(
            "member AS node", "coalesce(name, node) AS name"
        )
        join = previous_join
    return resolved
