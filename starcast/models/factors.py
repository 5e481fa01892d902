"""Rating prediction from latent factors."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from starcast.axes import ITEM, USER, prepend_axis_column, select_axis
from starcast.functions.vectors import dot
from starcast.models.saved_factors import SavedFactors
from starcast.operators.factorization import (
    DEFAULT_ALS,
    AlsSettings,
    least_squares_factors,
    factorize,
)
from starcast.operators.fallback import cold_source, is_warm, mean_prediction
from starcast.operators.joins import join_id_fields, lookup
from starcast.operators.ratings import axis_means
from starcast.sources.files import publish_json, read_json
from starcast.sources.workspace import materialize


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model that predicts stars as the dot product of user and item factors.

    `table` is the id table `(axis, id, n, mean, factors)`. A loaded model also references its
    storage through `saved`, which lets it score requests without shuffling that table.
    """

    table: DataFrame
    settings: AlsSettings
    saved: SavedFactors | None = None

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS
    ) -> FactorModel:
        """Fit the model on validated ratings without deduplicating them."""
        return cls(factorize(ratings, settings, on="id"), settings)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `user_factors`, `item_factors` and `prediction`, dropping cold-start requests."""
        warm_requests = join_id_fields(
            requests, self._rows_for(requests), "factors", how="inner"
        )
        return warm_requests.select(
            *requests.columns,
            USER.factors,
            ITEM.factors,
            self._product().alias("prediction"),
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `source`, `fallback` and an unclipped `prediction` to validated requests.

        Requests with both ids known have source `als` and a null fallback. Cold-start requests
        fall back to the mean rating of whichever id is known.
        """
        fallback = when(~is_warm(), mean_prediction())
        return join_id_fields(
            requests, self._rows_for(requests), "mean", "factors"
        ).select(
            *requests.columns,
            coalesce(cold_source(), lit("als")).alias("source"),
            fallback.alias("fallback"),
            coalesce(fallback, self._product()).alias("prediction"),
        )

    def newcomer_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return new users' ratings of known businesses, joined with `item_factors`."""
        factors = self._rows_for(ratings)
        new_user_ratings = lookup(
            ratings, select_axis(factors, USER, "id"), [USER.id], "left_anti"
        )
        return lookup(
            new_user_ratings, select_axis(factors, ITEM, "id", "factors"), [ITEM.id]
        )

    def newcomers(self, ratings: DataFrame) -> DataFrame:
        """Build `table` rows for new users by least squares, holding the item factors fixed."""
        observed = self.newcomer_ratings(ratings).withColumnRenamed(
            ITEM.factors, "factors"
        )
        user_factors = observed.groupBy(USER.id).agg(
            least_squares_factors(self.settings.rank, self.settings.reg)
        )
        new_users = axis_means(ratings, USER).join(user_factors, USER.id)
        return prepend_axis_column(new_users.withColumnRenamed(USER.id, "id"), USER)

    def fold_in(self, ratings: DataFrame) -> FactorModel:
        """Return a model extended with the new users in `ratings`. Existing factors are unchanged."""
        new_users = materialize(self.newcomers(ratings))
        return FactorModel(self.table.unionByName(new_users), self.settings)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        publish_json(
            self.table.sparkSession, f"{path}/settings.json", asdict(self.settings)
        )
        SavedFactors.write(self.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by `save`, including any users folded in since."""
        settings = AlsSettings(**read_json(spark, f"{path}/settings.json"))
        saved = SavedFactors.open(spark, path)
        return cls(saved.table(), settings, saved)

    def _rows_for(self, requests: DataFrame) -> DataFrame:
        if self.saved is None or requests.isStreaming:
            return self.table
        return self.saved.rows_for(requests)

    def _product(self) -> Column:
        return dot(USER.factors, ITEM.factors, self.settings.rank)


def fold_into_saved_model(path: str, ratings: DataFrame) -> FactorModel:
    """Append the new users in `ratings` to a saved model and return the extended model.

    Only the buckets for the ids in `ratings` are read. The operation is append-only and
    idempotent: existing files are not modified, and a second call finds no new users.
    """
    model = FactorModel.load(ratings.sparkSession, path)
    model.saved.add(model.newcomers(ratings), USER)
    return FactorModel.load(ratings.sparkSession, path)
