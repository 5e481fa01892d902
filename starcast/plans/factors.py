"""Queries for matrix factorisation and the other models trained on the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ltz

from starcast.axes import ID_KEY, ITEM, ID_COLUMNS, USER, Axis, select_axis
from starcast.functions.values import is_finite
from starcast.models.bias import fit_biases
from starcast.models.blend import MEMBERS, blend, predict_members
from starcast.models.factors import FactorModel, fold_into_saved_model
from starcast.models.recommend import recommend_by_factors, similar_businesses
from starcast.operators.joins import join_id_fields, lookup
from starcast.operators.validation import usable_requests
from starcast.plans import inputs, sql
from starcast.sources.tables import read_table
from starcast.sources.workspace import new_output_path

# Blend weights are fitted on the requests made before this timestamp.
BLEND_CUTOFF = "2025-02-01T00:00:00Z"


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight latent factors for every user and business."""
    return FactorModel.fit(inputs.ratings(spark, data_dir)).table.select(
        *ID_KEY, "n", "factors"
    )


def als_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a factor model, then score the requests whose ids were seen in training."""
    model = FactorModel.load(spark, _fit_and_save(spark, data_dir))
    return model.score(inputs.requests(spark, data_dir))


def predict_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request as the factor dot product, falling back to means for unseen ids."""
    model = FactorModel.fit(inputs.ratings(spark, data_dir))
    return model.predict(inputs.requests(spark, data_dir))


def als_recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated businesses by dot product. Also saves the model."""
    model = FactorModel.load(spark, _fit_and_save(spark, data_dir))
    return recommend_by_factors(model, inputs.ratings(spark, data_dir))


def als_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's factors and its five nearest neighbours by cosine similarity."""
    model = FactorModel.fit(inputs.ratings(spark, data_dir))
    factors = select_axis(model.table, ITEM, "id", "factors").toDF(ITEM.id, "factors")
    return lookup(similar_businesses(model), factors, [ITEM.id])


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed's new users into a saved model. Return their events with both factor vectors."""
    path = _fit_and_save(spark, data_dir)
    events = inputs.feed(spark, data_dir).distinct()
    new_user_events = (
        FactorModel.load(spark, path).newcomer_ratings(events).select(*events.columns)
    )
    updated_model = fold_into_saved_model(path, events)
    return join_id_fields(new_user_events, updated_model.table, "factors").select(
        "event_id", *ID_COLUMNS, "stars", USER.factors, ITEM.factors
    )


def blend_predictors(
    spark: SparkSession, data_dir: str, cutoff: str = BLEND_CUTOFF
) -> DataFrame:
    """Blend the three predictors using weights fitted on the requests made before `cutoff`."""
    requests = usable_requests(read_table(spark, data_dir, "requests"))
    base_predictions = predict_members(inputs.ratings(spark, data_dir), requests)
    is_training = is_finite(col("stars")) & (
        col("requested_at") < to_timestamp_ltz(lit(cutoff))
    )
    return blend(base_predictions, is_training).select(
        "request_id", *MEMBERS, "in_fit", "prediction"
    )


def bias_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and business bias terms relative to the global mean rating."""
    return fit_biases(inputs.ratings(spark, data_dir))


def _bias_step_sql(axis: Axis, iteration: int) -> str:
    other_bias_cte = f"{axis.other.name}_{iteration if axis == USER else iteration - 1}"
    return f"""
{axis.name}_{iteration} AS MATERIALIZED (
    SELECT {axis.id}, count(*) AS n, sum(stars - (FROM overall) - o.bias) / (count(*) + 5) AS bias
    FROM train JOIN {other_bias_cte} o USING ({axis.other.id}) GROUP BY {axis.id})"""


BIAS_BASELINE_FIT_SQL = f"""{sql.TABLE_CTES},
overall AS (SELECT avg(stars) FROM train),
user_0 AS (SELECT user_id, 0.0 AS bias FROM user_means),
{",".join(_bias_step_sql(axis, iteration) for iteration in range(1, 11) for axis in (ITEM, USER))}
SELECT axis, user_id AS id, n, (FROM overall) AS overall_mean, bias
FROM {sql.union_per_axis(lambda axis: f"{axis.name}_10")}"""


def _fit_and_save(spark: SparkSession, data_dir: str) -> str:
    path = new_output_path(spark, "factor-model")
    FactorModel.fit(inputs.ratings(spark, data_dir)).save(path)
    return path
