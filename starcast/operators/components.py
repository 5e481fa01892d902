"""Connected components, applied to the rating graph and the mutual nearest neighbour graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starcast.axes import ITEM, USER, Axis, select_axis
from starcast.operators.indexing import decode_column
from starcast.operators.joins import lookup
from starcast.operators.matrix import RatingMatrix
from starcast.sources.workspace import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for the nodes of integer edges `(a, b)`, with one label per component.

    Uses randomised contraction (Bögeholz et al., 2020). Each node is merged into the node with the
    lowest hash within two hops, and the step repeats on the contracted graph. A star graph takes
    one step and a long chain a logarithmic number. No step builds adjacency lists. A label is
    always a node of its component. `edges` is read more than once.
    """
    with Scratch() as scratch:
        leader_maps = [materialize(_select_leaders(edges, step=0))]
        while not (
            edges := materialize(_contract_edges(edges, leader_maps[-1]))
        ).isEmpty():
            scratch.keep(edges, *leader_maps)
            leader_maps.append(
                materialize(_select_leaders(edges, step=len(leader_maps)))
            )
        scratch.keep(*leader_maps)

    labels = leader_maps.pop().toDF("node", "label")
    for leaders in reversed(leader_maps):
        with_labels = lookup(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = with_labels.select("node", coalesce("label", "leader").alias("label"))
    return labels


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Return `(node, leader)`, where the leader is the node with the lowest hash within two hops."""

    def select_min_hash_leader(
        df: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        left_has_min_hash = xxhash64(lit(step), left_col) <= xxhash64(
            lit(step), right_col
        )
        candidates = df.select(
            explode(array("a", "b")).alias("node"),
            when(left_has_min_hash, col(left_col))
            .otherwise(col(right_col))
            .alias("leader"),
        )
        min_hash_leader = min_by("leader", xxhash64(lit(step), "leader"))
        return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))

    one_hop_leaders = select_min_hash_leader(edges, "a", "b")
    return select_min_hash_leader(
        _with_leaders(edges, one_hop_leaders), "leader_a", "leader_b"
    )


def _with_leaders(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint])
    return edges


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    leader_cols = ("leader_a", "leader_b")
    contracted = (
        _with_leaders(edges, leaders)
        .select(least(*leader_cols), greatest(*leader_cols))
        .toDF("a", "b")
    )
    return contracted.where(col("a") != col("b")).distinct()


def rating_islands(matrix: RatingMatrix) -> DataFrame:
    """Return `(axis, id, component, users, businesses)` for each node of the bipartite rating graph.

    Each connected component is identified by its lowest user id.
    """
    # Encode users as even node ids and businesses as odd node ids.
    edges = matrix.cells.select(col(USER.idx) * 2, col(ITEM.idx) * 2 + 1).toDF("a", "b")
    is_user = col("axis") == USER.name
    nodes = matrix.index.withColumn(
        "node", col("idx") * 2 + when(is_user, 0).otherwise(1)
    )
    members = materialize(nodes.join(connected_components(edges), "node"))

    components = members.groupBy("label").agg(
        F.min(when(is_user, col("idx"))).alias("lowest"),
        count_if(is_user).alias("users"),
        count_if(~is_user).alias("businesses"),
    )
    decoded = decode_column(components, matrix.index, USER, "lowest", "component")
    return lookup(members.select("axis", "id", "label"), decoded, ["label"]).drop(
        "label"
    )


def mutual_neighbor_clusters(
    neighbors: DataFrame, index: DataFrame, axis: Axis
) -> DataFrame:
    """Return each id of `axis` with its `cluster_id` (lowest id) and cluster size (`members`).

    Two ids share an edge if each is among the other's `neighbors` with a positive weight. An id
    with no edges forms a singleton cluster.
    """
    pair_key = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    pair_counts = neighbors.where(col("weight") > 0).groupBy(*pair_key).count()
    mutual_edges = pair_counts.where(col("count") == 2).select("a", "b")

    nodes = select_axis(index, axis, "idx", "id").withColumnRenamed(axis.idx, "node")
    labelled_nodes = nodes.join(connected_components(mutual_edges), "node", "left")
    members = materialize(labelled_nodes.withColumn("label", coalesce("label", "node")))

    clusters = members.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("members")
    )
    decoded = decode_column(clusters, index, axis, "lowest", "cluster_id")
    return lookup(members.select(axis.id, "label"), decoded, ["label"]).drop("label")
