"""Mean-based fallback predictions for requests that a model cannot score.

A request is *warm* if both its ids appear in the training data, and *cold* otherwise. The column
functions here read `user_mean` and `item_mean`, which are null for an unseen id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, when

from starcast.axes import ITEM, USER, Axis
from starcast.operators.joins import join_id_fields

# The rating predicted when both the user and the business are unseen.
DEFAULT_STARS = 2.75

COLD_SOURCES = ("cold_user", "cold_item", "cold_both")


def is_warm() -> Column:
    """Return whether both ids appear in the training data."""
    return isnotnull(USER.mean) & isnotnull(ITEM.mean)


def cold_source() -> Column:
    """Return the `COLD_SOURCES` label for which ids are unseen, or null for a warm request."""
    is_new_user = isnull(USER.mean)
    is_new_item = isnull(ITEM.mean)
    return (
        when(is_new_user & is_new_item, "cold_both")
        .when(is_new_user, "cold_user")
        .when(is_new_item, "cold_item")
    )


def mean_prediction(
    preferred_axis: Axis = USER, default: float = DEFAULT_STARS
) -> Column:
    """Return the mean on the preferred axis, falling back to the other axis, then to `default`."""
    return coalesce(preferred_axis.mean, preferred_axis.other.mean, lit(default))


def select_warm(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Return the requests whose user and business both appear in `means`."""
    return join_id_fields(requests, means, how="inner").select(*requests.columns)


def select_cold(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Return cold requests with any available means, once each even if both ids are unseen."""
    return join_id_fields(requests, means, "mean").where(~is_warm())


def predict_cold(
    requests: DataFrame, means: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Return the cold requests with a fallback `prediction` and its `source`."""
    return select_cold(requests, means).select(
        *requests.columns,
        mean_prediction(default=default).alias("prediction"),
        cold_source().alias("source"),
    )
