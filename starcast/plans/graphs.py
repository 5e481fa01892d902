"""Queries for the connected components of the rating and similarity graphs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.axes import ITEM
from starcast.models.neighbors import NeighborModel
from starcast.operators.components import mutual_neighbor_clusters, rating_islands
from starcast.plans import inputs, sql


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-business rating graph.

    A prediction for a user and a business in different components has no supporting data.
    """
    return rating_islands(inputs.matrix(spark, data_dir))


def item_neighbor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses by the connected components of their mutual nearest-neighbour graph."""
    model = NeighborModel.fit(inputs.matrix(spark, data_dir), ITEM)
    return mutual_neighbor_clusters(model.neighbors, model.matrix.index, ITEM)


ITEM_NEIGHBOR_CLUSTERS_SQL = f"""{sql.TABLE_CTES},
nearest AS MATERIALIZED (FROM {sql.neighbors(ITEM)} WHERE weight > 0),
links AS MATERIALIZED (SELECT a, b FROM nearest INTERSECT SELECT b, a FROM nearest),
chains(business_id, reached) AS (
    SELECT business_id, business_id FROM item_means
    UNION SELECT business_id, b FROM chains JOIN links ON a = reached)
SELECT business_id, min(reached) AS cluster_id, count(*) AS members FROM chains GROUP BY ALL"""
