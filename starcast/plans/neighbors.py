"""Neighbourhood-based (k-NN) predictions and recommendations, with cold-start fallbacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.axes import AXES, ITEM, ID_COLUMNS, USER, Axis
from starcast.functions.values import clip
from starcast.models.blend import with_predictions
from starcast.models.neighbors import (
    NeighborModel,
    aggregate_deviations,
    predict_from_top_raters,
    select_warm_pairs,
)
from starcast.models.recommend import recommend_by_neighbors
from starcast.operators.fallback import predict_cold, select_cold, select_warm
from starcast.operators.indexing import decode
from starcast.operators.ratings import id_means
from starcast.operators.similarity import DEFAULT_RULE, ONE_WAY_RULE, NeighborRule
from starcast.plans import inputs, sql
from starcast.session import run_concurrently
from starcast.sources.workspace import new_output_path

SIGNIFICANCE_RULE = NeighborRule(min_overlap=3, full_trust_at=50)
STAR_SCALE = (1.0, 5.0)


def _predictions_sql(predictions: str) -> str:
    return f"""{sql.TABLE_CTES}
SELECT request_id, user_id, business_id, prediction, source FROM {predictions}"""


def _rated_first_sql(axis: Axis) -> str:
    candidate_votes = sql.votes(axis, sql.edges(sql.weights(axis)))
    top_votes = sql.best(
        candidate_votes, group="user_id, business_id", tie="neighbor_id"
    )
    return _predictions_sql(sql.predictions(axis, top_votes))


def _recommendations_sql(axis: Axis, candidates: str) -> str:
    scored = sql.predictions(axis, sql.votes(axis, "nearest", "offers"), "offers")
    return f"""{sql.TABLE_CTES},
nearest AS {sql.neighbors(axis)},
offers AS ({candidates} EXCEPT SELECT user_id, business_id FROM cells)
SELECT user_id, rank, business_id, prediction
FROM {sql.best(scored, 10, group="user_id", score="prediction", tie="business_id")}"""


def cold_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose user or business is missing from the training data."""
    requests = inputs.requests(spark, data_dir)
    means = id_means(inputs.ratings(spark, data_dir))
    return select_cold(requests, means).select(*requests.columns)


COLD_REQUESTS_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, user_id, business_id FROM asked
WHERE user_id NOT IN (SELECT user_id FROM train)
    OR business_id NOT IN (SELECT business_id FROM train)"""


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cold-start requests from the known id's mean, or a default if both ids are unseen."""
    return predict_cold(
        inputs.requests(spark, data_dir), id_means(inputs.ratings(spark, data_dir))
    )


COLD_START_FALLBACK_SQL = f"""{sql.TABLE_CTES}
SELECT request_id, user_id, business_id, coalesce(user_mean, item_mean, 2.75) AS prediction,
    {sql.COLD_SOURCE} AS source
FROM asked {sql.JOIN_MEANS} WHERE source IS NOT NULL"""


def predict_user_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request from the five users most similar to its user."""
    return _fit_and_predict(spark, data_dir, USER)


PREDICT_USER_KNN_SQL = _predictions_sql(sql.knn(USER))


def predict_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request from the five businesses most similar to its business."""
    return _fit_and_predict(spark, data_dir, ITEM)


PREDICT_ITEM_KNN_SQL = _predictions_sql(sql.knn(ITEM))


def predict_user_knn_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with user-based k-NN, restricting neighbours to users with a greater id."""
    return _fit_and_predict(spark, data_dir, USER, ONE_WAY_RULE)


PREDICT_USER_KNN_FORWARD_SQL = _predictions_sql(sql.knn(USER, condition="a < b"))


def predict_item_knn_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with item-based k-NN, restricting neighbours to businesses with a greater id."""
    return _fit_and_predict(spark, data_dir, ITEM, ONE_WAY_RULE)


PREDICT_ITEM_KNN_FORWARD_SQL = _predictions_sql(sql.knn(ITEM, condition="a < b"))


def predict_user_knn_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with significance-weighted user-based k-NN and clip to the star scale."""
    predictions = _fit_and_predict(spark, data_dir, USER, SIGNIFICANCE_RULE)
    return predictions.withColumn("prediction", clip(col("prediction"), *STAR_SCALE))


PREDICT_USER_KNN_SIGNIFICANCE_SQL = f"""{sql.TABLE_CTES},
trusted AS (
    SELECT a, b, n, weight * least(n, 50) / 50 AS weight FROM {sql.weights(USER)} WHERE n >= 3)
SELECT request_id, user_id, business_id, least(greatest(prediction, 1), 5) AS prediction, source
FROM {sql.predictions(USER, sql.votes(USER, sql.best(sql.edges("trusted"))))}"""


def predict_user_knn_rated_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request from the five most similar users among its business's raters."""
    matrix = inputs.matrix(spark, data_dir)
    return predict_from_top_raters(matrix, USER, inputs.requests(spark, data_dir))


PREDICT_USER_KNN_RATED_FIRST_SQL = _rated_first_sql(USER)


def predict_item_knn_rated_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request from the five most similar businesses that its user rated."""
    matrix = inputs.matrix(spark, data_dir)
    return predict_from_top_raters(matrix, ITEM, inputs.requests(spark, data_dir))


PREDICT_ITEM_KNN_RATED_FIRST_SQL = _rated_first_sql(ITEM)


def warm_cold_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union user-based predictions for warm requests with mean fallbacks for cold-start requests.

    The result matches `predict_user_knn`. Use this pattern for a model that cannot handle
    unseen ids, or to apply a different fallback.
    """
    requests = inputs.requests(spark, data_dir)
    model = _fit_model(spark, data_dir, USER)
    means = model.matrix.index
    return model.predict(select_warm(requests, means)).unionByName(
        predict_cold(requests, means)
    )


WARM_COLD_UNION_SQL = PREDICT_USER_KNN_SQL


def user_neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain user-based predictions by listing the neighbours who rated the business."""
    return _fit_model(spark, data_dir, USER).explain(inputs.requests(spark, data_dir))


USER_NEIGHBOR_RATINGS_SQL = (
    f"{sql.TABLE_CTES} SELECT * FROM {sql.votes(USER, sql.neighbors(USER))}"
)


def item_neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain item-based predictions by listing the similar businesses that the user rated."""
    return _fit_model(spark, data_dir, ITEM).explain(inputs.requests(spark, data_dir))


ITEM_NEIGHBOR_RATINGS_SQL = (
    f"{sql.TABLE_CTES} SELECT * FROM {sql.votes(ITEM, sql.neighbors(ITEM))}"
)


def user_weighted_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted neighbour deviation added to the user mean per requested pair."""
    return _compute_deviations(spark, data_dir, USER)


USER_WEIGHTED_DEVIATION_SQL = (
    f"SELECT * FROM {sql.deviations(f'({USER_NEIGHBOR_RATINGS_SQL})')}"
)


def item_weighted_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted neighbour deviation added to the business mean per requested pair."""
    return _compute_deviations(spark, data_dir, ITEM)


ITEM_WEIGHTED_DEVIATION_SQL = (
    f"SELECT * FROM {sql.deviations(f'({ITEM_NEIGHBOR_RATINGS_SQL})')}"
)


def knn_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both k-NN models, then reload them and score each distinct requested pair."""
    models_dir = new_output_path(spark, "neighbor-models")
    matrix = inputs.matrix(spark, data_dir)
    paths = {axis: f"{models_dir}/{axis.name}" for axis in AXES}
    run_concurrently(
        spark, lambda axis: NeighborModel.fit(matrix, axis).save(paths[axis]), AXES
    )

    models = {
        f"{axis.name}_based": NeighborModel.load(spark, paths[axis]) for axis in AXES
    }
    return with_predictions(
        inputs.requests(spark, data_dir).select(*ID_COLUMNS).distinct(), models
    )


KNN_SAVED_MODEL_SCORING_SQL = f"""{sql.TABLE_CTES}
SELECT user_id, business_id,
    min(prediction) FILTER (axis = 'user') AS user_based,
    min(prediction) FILTER (axis = 'item') AS item_based
FROM {sql.union_per_axis(sql.knn)} GROUP BY ALL"""


def recommend_user_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated businesses among those their neighbours rated."""
    return recommend_by_neighbors(_fit_model(spark, data_dir, USER))


RECOMMEND_USER_KNN_SQL = _recommendations_sql(
    USER, "SELECT a AS user_id, business_id FROM nearest JOIN cells c ON c.user_id = b"
)


def recommend_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated businesses among the neighbours of those they rated."""
    return recommend_by_neighbors(_fit_model(spark, data_dir, ITEM))


RECOMMEND_ITEM_KNN_SQL = _recommendations_sql(
    ITEM,
    "SELECT user_id, b AS business_id FROM nearest JOIN cells c ON c.business_id = a",
)


def _fit_model(
    spark: SparkSession, data_dir: str, axis: Axis, rule: NeighborRule = DEFAULT_RULE
) -> NeighborModel:
    return NeighborModel.fit(inputs.matrix(spark, data_dir), axis, rule)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, axis: Axis, rule: NeighborRule = DEFAULT_RULE
) -> DataFrame:
    return _fit_model(spark, data_dir, axis, rule).predict(
        inputs.requests(spark, data_dir)
    )


def _compute_deviations(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    model = _fit_model(spark, data_dir, axis)
    votes = model.votes(
        select_warm_pairs(inputs.requests(spark, data_dir), model.matrix)
    )
    return decode(aggregate_deviations(votes), model.matrix.index)
