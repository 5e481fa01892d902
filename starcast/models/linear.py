"""Least-squares regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def fit_ridge_regression(
    df: DataFrame, feature_cols: Sequence[str], reg_param: float = 0.0
) -> Column | None:
    """Regress `stars` on `feature_cols`. Return the prediction column, or None if `df` is empty."""
    if df.isEmpty():
        return None
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_features"
    ).transform(df)
    regression = LinearRegression(
        featuresCol="_features", labelCol="stars", regParam=reg_param
    )
    model = regression.fit(assembled)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
