import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from starcast import ITEM, AlsSettings
from starcast.ml import FactorEstimator, NeighborEstimator
from tests.support import create_ratings_df
from tests.worked_example import TRIPLES


def test_neighbor_estimator_applies_param_map(spark):
    estimator = NeighborEstimator(ITEM)
    model = estimator.fit(
        create_ratings_df(spark, [*TRIPLES, ("", "b1", 1.0)]), {estimator.k: 1}
    )
    predictions = model.transform(
        create_ratings_df(spark, [("u1", "b5", 4.0), (None, "b5", 4.0)])
    )
    assert RegressionEvaluator(labelCol="stars").evaluate(predictions) == pytest.approx(
        20 / 3 - 4
    )


def test_factor_estimator_applies_param_map(spark):
    estimator = FactorEstimator(AlsSettings(iterations=2))
    model = estimator.fit(create_ratings_df(spark, TRIPLES), {estimator.rank: 3})
    assert model.fitted.settings == AlsSettings(rank=3, iterations=2)
    assert {len(row.factors) for row in model.fitted.table.collect()} == {3}
