"""Partition users and businesses into blocks so that most ratings have both ids in the same block.

Users mostly rate nearby businesses. A few iterations of label propagation (Raghavan et al., 2007)
detect these communities from the ratings alone. If the data has no community structure, the result
is equivalent to random partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    explode,
    lit,
    mode,
    pmod,
    struct,
    xxhash64,
)

from starcast.operators.joins import lookup
from starcast.sources.workspace import Scratch, materialize

# Communities are split into shards sized so that this many fill a block, to keep blocks balanced.
PIECES_PER_BLOCK = 16


def assign_home_blocks(
    edges: DataFrame, num_blocks: int, edges_per_block: float
) -> DataFrame:
    """Assign a block to each node of the `(user, item)` edges and materialize `(node, home)`.

    All edges of a node are processed in a single task, so the caller must exclude hot nodes' edges.
    """
    labelled_edges = edges.withColumn(
        "label", F.min("item").over(Window.partitionBy("user"))
    )
    for endpoint in ("item", "user"):
        mode_label = mode("label", deterministic=True).over(
            Window.partitionBy(endpoint)
        )
        labelled_edges = labelled_edges.withColumn("label", mode_label)

    node_labels = labelled_edges.select(
        explode(array("user", "item")).alias("node"), "label"
    )
    label_counts = node_labels.groupBy("node", "label").count().groupBy("node")
    top_label = F.max(struct("count", "label"))["label"].alias("label")
    num_shards = ceil(F.sum("degree") / 2 / edges_per_block * PIECES_PER_BLOCK).alias(
        "pieces"
    )
    home_block = pmod(xxhash64("label", pmod("node", "pieces")), lit(num_blocks)).alias(
        "home"
    )
    with Scratch() as scratch:
        nodes = materialize(label_counts.agg(top_label, F.sum("count").alias("degree")))
        with_shard_counts = lookup(
            nodes, nodes.groupBy("label").agg(num_shards), ["label"]
        )
        return scratch.result(materialize(with_shard_counts.select("node", home_block)))
