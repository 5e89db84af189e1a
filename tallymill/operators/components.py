"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize, release

# Pointer-jumping steps per contraction round. Higher values mean fewer rounds.
_POINTER_JUMPS = 2


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with two non-null columns of the same type.

    Returns ``node`` and ``component`` for every node with an edge to another node. Each component
    is labelled with an arbitrary member. Every round contracts nodes into their neighbours, which
    shrinks the graph by a constant factor, so a path of n nodes takes about log n rounds. A node's
    adjacency list is never collected in one place.
    """
    edges = materialize(edge_list.toDF("a", "b").filter("a <> b"))
    mappings = []
    while not edges.isEmpty():
        mapping = _choose_merges(edges, seed=len(mappings))
        mappings.append(mapping)
        mapped = _follow_pointers(
            _follow_pointers(edges, "a", mapping), "b", mapping
        ).filter("a <> b")
        contracted = materialize(
            mapped.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        release(edges)
        edges = contracted

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for pointers in reversed(mappings):
        prev_labels = labels
        labels = materialize(_follow_pointers(pointers, "component", labels))
        release(pointers, prev_labels)
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` label for ``node_col``. An isolated node is its own component."""
    self_labelled = df.withColumn("component", F.col(node_col))
    return _follow_pointers(self_labelled, "component", connected_components(edges))


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Rank nodes randomly, point each at its lowest-ranked neighbour, then apply pointer jumping.

    Every pointer chain quickly ends in a two-node cycle. A pointer only advances to a lower-ranked
    node, so both converge on the lower of the two, and a star graph contracts in one round.
    """

    def rank_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour = F.min(rank_key("neighbour"))["node"].alias("component")
    new_target = F.least(rank_key("component"), rank_key("next"))["node"].alias(
        "component"
    )
    pointers = materialize(symmetric_edges.groupBy("node").agg(min_neighbour))
    for _ in range(_POINTER_JUMPS):
        two_hop = skew_aware_join(
            pointers, pointers.toDF("component", "next"), ["component"]
        )
        prev_pointers = pointers
        pointers = materialize(two_hop.select("node", new_target))
        release(prev_pointers)
    return pointers


def _follow_pointers(df: DataFrame, node_col: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its pointer target, if it has one."""
    joined = skew_aware_join(df, pointers.toDF(node_col, "_to"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_to", node_col)).drop("_to")
