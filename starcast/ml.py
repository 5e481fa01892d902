"""`pyspark.ml` estimator wrappers for the models, for use with its evaluators and tuning tools.

Training data must have the columns `seq`, `user_id`, `business_id` and `stars`. Invalid rows are
dropped in both `fit` and `transform`.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasSeed
from pyspark.sql import DataFrame

from starcast.axes import USER, Axis
from starcast.models.factors import FactorModel
from starcast.models.neighbors import NeighborModel
from starcast.operators.factorization import DEFAULT_ALS, AlsSettings
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import DEFAULT_RULE, NeighborRule
from starcast.operators.validation import usable_ratings, usable_requests


class RatingPredictor(Model):
    """Adds `prediction` and `source` columns to requests using the wrapped `fitted` model."""

    def __init__(self, fitted: FactorModel | NeighborModel) -> None:
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.predict(usable_requests(dataset))


class NeighborEstimator(Estimator[RatingPredictor]):
    """Fits a `NeighborModel` on one axis."""

    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)
    direction = Param(
        Params._dummy(), "direction", "symmetric or forward", TypeConverters.toString
    )

    def __init__(
        self,
        axis: Axis = USER,
        *,
        k: int = DEFAULT_RULE.k,
        direction: str = DEFAULT_RULE.direction
    ) -> None:
        super().__init__()
        self.axis = axis
        self._set(k=k, direction=direction)

    def _fit(self, dataset: DataFrame) -> RatingPredictor:
        rule = NeighborRule(
            self.getOrDefault(self.k), self.getOrDefault(self.direction)
        )
        matrix = RatingMatrix.build(usable_ratings(dataset))
        return RatingPredictor(NeighborModel.fit(matrix, self.axis, rule))


class FactorEstimator(Estimator[RatingPredictor], HasMaxIter, HasRegParam, HasSeed):
    """Fits a `FactorModel`."""

    rank = Param(Params._dummy(), "rank", "number of factors", TypeConverters.toInt)

    def __init__(self, settings: AlsSettings = DEFAULT_ALS) -> None:
        super().__init__()
        self._set(rank=settings.rank, maxIter=settings.iterations)
        self._set(regParam=settings.reg, seed=settings.seed)

    def _fit(self, dataset: DataFrame) -> RatingPredictor:
        settings = AlsSettings(
            self.getOrDefault(self.rank),
            self.getMaxIter(),
            self.getRegParam(),
            self.getSeed(),
        )
        return RatingPredictor(FactorModel.fit(usable_ratings(dataset), settings))
