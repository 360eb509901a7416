"""Hierarchy roll-ups and connected components for graphs of any depth, in a logarithmic number of iterations.

Neither operator builds a transitive closure or generates all pairs within a component. Each iteration produces about as
many rows as the input and is checkpointed, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trowel.functions.expressions import aliased_columns
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import explode_variants
from trowel.session import checkpoint_df


def roll_up_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find each node's root and roll ``weight`` up the hierarchy.

    ``nodes`` has a unique ``node``, its ``parent`` and an integer ``weight``. A node whose parent is null, unknown or
    itself is a root. The result has each node's root (``top``) and its ``depth`` below it, both null if the parent
    chain leads into a cycle. ``members`` and ``total`` are the count and total weight of the node and all its
    descendants.
    """
    parents = nodes.selectExpr("node AS parent", "TRUE AS is_known")
    state = checkpoint_df(
        join_aggregate(nodes, parents, ["parent"]).select(
            "node",
            "weight",
            *aliased_columns(
                jump="IF(is_known AND parent != node, parent, NULL)",
                top="node",
                lowest="node",
                depth="0L",
                members="1L",
                total="BIGINT(weight)",
            ),
        )
    )
    previous_target_count = None
    while True:
        state = checkpoint_df(_pointer_doubling_step(state))
        progress = state.agg(
            *aliased_columns(
                jumping="count(jump)",
                landings="count_if(is_landing)",
                relabelled="count_if(is_relabelled)",
            )
        ).first()
        if progress.jumping == 0:
            return state.select("node", "weight", "top", "depth", "members", "total")
        # Once the set of jump targets stops changing, it contains exactly the nodes on cycles.
        if progress.landings == previous_target_count and progress.relabelled == 0:
            return _resolve_cycles(state)
        previous_target_count = progress.landings


def _pointer_doubling_step(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration, doubling the number of ancestor and descendant levels each node covers.

    With n levels covered, ``jump`` is the ancestor n levels up, ``top``, ``depth`` and ``lowest`` describe the path up
    to but excluding that ancestor, and ``members`` and ``total`` aggregate the descendants fewer than n levels down.
    """
    ancestors = state.selectExpr(
        "node AS target", "struct(jump, top, lowest, depth) AS above"
    )
    descendant_totals = (
        state.filter("jump IS NOT NULL")
        .groupBy(*aliased_columns(node="jump"))
        .agg(*aliased_columns(members_below="sum(members)", total_below="sum(total)"))
    )
    return (
        state.join(descendant_totals, "node", "left")
        # Resolved nodes join to themselves to avoid skew on a null join key.
        .selectExpr("*", "coalesce(jump, node) AS target")
        .join(ancestors, "target")
        .select(
            "node",
            "weight",
            *aliased_columns(
                jump="above.jump",
                top="above.top",
                lowest="least(lowest, above.lowest)",
                depth="IF(jump IS NULL, depth, depth + 1 + above.depth)",
                members="members + coalesce(members_below, 0)",
                total="total + coalesce(total_below, 0)",
                is_landing="members_below IS NOT NULL",
                is_relabelled="members_below IS NOT NULL AND above.lowest < lowest",
                loop="IF(above.jump IS NULL, NULL, above.lowest)",
            ),
        )
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Correct the totals of nodes on cycles, which pointer doubling overcounts.

    A path that enters a cycle reaches every node on it, so each of those nodes gets the totals of its whole component.
    """
    cycle_totals = (
        state.filter("loop IS NOT NULL")
        .groupBy(*aliased_columns(on_loop="loop"))
        .agg(*aliased_columns(loop_members="count(*)", loop_total="sum(weight)"))
    )
    return join_aggregate(
        state.selectExpr("*", "IF(is_landing, loop, node) AS on_loop"),
        cycle_totals,
        ["on_loop"],
    ).select(
        "node",
        "weight",
        *aliased_columns(
            top="IF(loop IS NULL, top, NULL)",
            depth="IF(loop IS NULL, depth, NULL)",
            members="coalesce(loop_members, members)",
            total="coalesce(loop_total, total)",
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected ``edges`` (``node``, ``other``) with its component's smallest node as ``root``.

    Root nodes themselves are omitted. Uses the alternating large-star/small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    directed_edges = checkpoint_df(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_df(
            _small_star(checkpoint_df(_large_star(directed_edges)))
        )
    return directed_edges.selectExpr("node", "other AS root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges always point from the larger ``node`` to the smaller ``other``."""
    return edges.groupBy("node").agg(*aliased_columns(smallest="min(other)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    return join_aggregate(edges, min_neighbours, ["other"]).selectExpr(
        "node", "coalesce(smallest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_aggregate(edges, _smallest_neighbours(edges), ["node"])
    return edges_with_min.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has no other edges."""
    endpoints = explode_variants(
        edges,
        [],
        [{"at": "node", "points": "TRUE"}, {"at": "other", "points": "FALSE"}],
    )
    node_flags = endpoints.groupBy("at").agg(
        *aliased_columns(is_tangled="bool_or(points) AND count(*) > 1")
    )
    return node_flags.filter("is_tangled").isEmpty()
