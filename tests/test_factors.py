"""Test the ALS factor model against its objective function and for held-out accuracy."""

import re

import numpy as np
import pandas as pd
import pytest

from starcast import ITEM, USER, AlsSettings, FactorModel
from starcast.models import saved_factors
from starcast.models.factors import fold_into_saved_model
from starcast.operators import factorization, rating_blocks
from starcast.operators.factorization import (
    factorize,
    factorize_in_stages,
    predict_from_factors,
)
from starcast.operators.indexing import build_index, encode
from starcast.plans import factors, inputs, neighbors
from tests.support import (
    PAIRS_SCHEMA,
    assert_same_rows,
    get_final_plan,
    create_df,
    random_triples,
    create_ratings_df,
    rmse,
    run_sql,
    list_working_tables,
)


def make_low_rank_ratings(held_out):
    """Return the training split of a rank-3 rating matrix, or its 20% held-out split."""
    return [
        (
            f"u{u}",
            f"b{i}",
            1 + 4 * ((u % 7) / 6 * (i % 5) / 4 + (1 - u % 7 / 6) * (1 - i % 5 / 4)),
        )
        for u in range(200)
        for i in range(100)
        if ((u * 7919 + i * 104729) % 1009 % 5 == 0) == held_out
    ]


def assert_users_are_optimal(ratings_pdf):
    """Assert that each user's vector solves the ridge regression of their ratings on the item factors."""
    for _, user_ratings in ratings_pdf.groupby("user_id"):
        item_factors = np.stack(user_ratings.item_factors)
        regularized_gram = item_factors.T @ item_factors + 0.2 * len(
            user_ratings
        ) * np.eye(8)
        expected = np.linalg.solve(
            regularized_gram, item_factors.T @ user_ratings.stars
        )
        assert np.abs(np.stack(user_ratings.user_factors) - expected).max() < 1e-4


@pytest.mark.parametrize("broadcasts", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_recovers_low_rank_matrix(spark, configure, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    train = create_ratings_df(spark, make_low_rank_ratings(False))
    test = create_ratings_df(spark, make_low_rank_ratings(True))
    index = build_index(train)
    settings = AlsSettings()
    factors_df = factorize(encode(train, index), settings)

    train_predictions, test_predictions = (
        predict_from_factors(encode(df, index), factors_df, settings).toPandas()
        for df in (train, test)
    )
    assert len(test_predictions) == 4004
    assert rmse(test_predictions.stars, test_predictions.prediction) < 0.35
    assert_users_are_optimal(train_predictions.rename(columns={"user_idx": "user_id"}))


def test_factors_are_independent_of_partitioning(spark, configure):
    def fit(num_partitions):
        ratings = create_ratings_df(spark, make_low_rank_ratings(True)).repartition(
            num_partitions
        )
        rows = FactorModel.fit(ratings, AlsSettings(iterations=2)).table.collect()
        return np.stack([row.factors for row in sorted(rows)])

    expected = fit(1)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert fit(7) == pytest.approx(expected, abs=1e-9)


def make_skewed_ratings():
    """Return ratings with a hot user, a hot business and a heavily duplicated user-business pair."""
    base_ratings = random_triples(3, users=400, businesses=300, size=2000)
    return [
        *base_ratings,
        *[("busy", business, stars) for _, business, stars in base_ratings[:1000]],
        *[(user, "famous", stars) for user, _, stars in base_ratings[:1000]],
        *[("busy", "famous", stars) for _, _, stars in base_ratings],
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(rating_blocks, "BLOCK_RATINGS", (1000, 1000))


def test_blocked_als_with_hot_ids_matches_single_block_solver(spark, request):
    ratings = create_ratings_df(spark, make_skewed_ratings())
    settings = AlsSettings(iterations=2)
    single_block_rows = sorted(FactorModel.fit(ratings, settings).table.collect())
    request.getfixturevalue("small_blocks")
    stages = factorize_in_stages(ratings, [1, 2], settings, on="id").values()
    first, second = (
        stage.toPandas().set_index(["axis", "id"]).sort_index() for stage in stages
    )
    assert np.stack(second.factors) == pytest.approx(
        np.stack([r.factors for r in single_block_rows])
    )

    ratings_pdf = ratings.toPandas()
    for axis, fixed in [(ITEM, first), (USER, second)]:
        solved = second.loc[axis.name]
        stars = ratings_pdf.groupby(axis.id).stars
        assert solved.n.to_dict() == stars.count().to_dict()
        assert solved["mean"].to_dict() == pytest.approx(stars.mean().to_dict())
        regression_columns = {
            "user_id": ratings_pdf[axis.id],
            "user_factors": ratings_pdf[axis.id].map(solved.factors),
            "item_factors": ratings_pdf[axis.other.id].map(
                fixed.factors[axis.other.name]
            ),
        }
        assert_users_are_optimal(ratings_pdf.assign(**regression_columns))


@pytest.mark.parametrize("broadcast_ids", [0, rating_blocks.MAX_BROADCAST_IDS])
def test_hot_ids_do_not_skew_block_sizes(
    spark, small_blocks, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(rating_blocks, "MAX_BROADCAST_IDS", broadcast_ids)
    blocks = rating_blocks.RatingBlocks.arrange(
        create_ratings_df(spark, make_skewed_ratings()), 6000, on="id"
    )
    for axis in (USER, ITEM):
        table = blocks.side(axis).toArrow()
        unpacked = [rating_blocks.unpack(table[i : i + 1]) for i in range(6)]
        assert sum(block["id_n"].sum() for block in unpacked) == 6000
        assert max(len(block["owner"]) for block in unpacked) < 1000


def test_iterations_shuffle_only_factor_messages(
    spark, configure, small_blocks, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialize, plans = factorization.materialize, []

    def materialize_spy(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, **options)

    monkeypatch.setattr(factorization, "materialize", materialize_spy)
    FactorModel.fit(
        create_ratings_df(spark, make_skewed_ratings()), AlsSettings(iterations=3)
    )
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", "".join(plans))
    assert len(shuffle_inputs) == 2 * 3 + 1
    assert all("vectors#" in source for source in shuffle_inputs)


def test_vector_compression_is_lossless_and_reduces_size():
    vectors = np.random.default_rng(0).normal(size=(1000, 8))
    edge_cases = np.array([[-0.0, 5e-324, 1.7e308, np.inf, np.nan]])
    for values in (vectors, vectors.T, vectors[:0], edge_cases):
        assert (
            factorization._decompress_doubles(factorization._compress_doubles(values))
            == values.tobytes()
        )
    assert len(factorization._compress_doubles(vectors)) < 0.93 * vectors.nbytes


def test_saved_model_lookup_avoids_shuffle_and_full_scan(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(saved_factors, "BUCKET_IDS", (20, 20))
    fitted = FactorModel.fit(
        create_ratings_df(spark, make_low_rank_ratings(True)), AlsSettings(iterations=1)
    )
    fitted.save(str(tmp_path))
    for file in tmp_path.glob("*/*.parquet"):
        if not {"u1", "u2", "b3"} & set(pd.read_parquet(file).id):
            file.write_text("spoilt on purpose")

    loaded = FactorModel.load(spark, str(tmp_path))
    requests = create_df(
        spark, [("u1", "b3"), ("u2", "b3"), ("u2", "b3")], PAIRS_SCHEMA
    )
    assert sorted(loaded.score(requests).collect()) == sorted(
        fitted.score(requests).collect()
    )
    plan = get_final_plan(loaded.saved.rows_for(requests))
    assert plan.count("FileScan") == 2
    assert not any(
        "factors#" in source for source in re.findall(r"Exchange .*\n(.*)", plan)
    )


@pytest.mark.parametrize("stars", [1e12, 1e39, -1e300])
def test_extreme_rating_is_fitted_with_finite_factors(spark, stars):
    ratings = create_ratings_df(
        spark,
        [*make_low_rank_ratings(True), ("u0", "b1", stars), ("stray", "b2", stars)],
    )
    model = FactorModel.fit(ratings, AlsSettings(iterations=3))
    assert np.isfinite([row.factors for row in model.table.collect()]).all()
    predictions = model.predict(ratings).toPandas().set_index("user_id").prediction
    assert np.isfinite(predictions).all()
    assert predictions["stray"] == pytest.approx(stars, rel=1e-3)


def test_fit_drops_intermediate_tables(spark):
    tables_before = list_working_tables(spark)
    FactorModel.fit(
        create_ratings_df(spark, make_low_rank_ratings(True)[:50]),
        AlsSettings(iterations=3),
    )
    assert len(list_working_tables(spark) - tables_before) == 1


def test_every_id_has_factors_that_fit_its_ratings(spark, data_dir):
    factors_pdf = factors.als_fit(spark, data_dir).toPandas().set_index(["axis", "id"])
    ratings_pdf = inputs.ratings(spark, data_dir).toPandas()
    for axis, column in [("user", "user_id"), ("item", "business_id")]:
        assert (
            factors_pdf.n[axis].to_dict()
            == ratings_pdf[column].value_counts().to_dict()
        )
        ratings_pdf[f"{axis}_factors"] = ratings_pdf[column].map(
            factors_pdf.factors[axis]
        )

    assert_users_are_optimal(ratings_pdf)
    dot_products = (
        np.stack(ratings_pdf.user_factors) * np.stack(ratings_pdf.item_factors)
    ).sum(axis=1)
    assert rmse(ratings_pdf.stars, dot_products) < 0.7 * ratings_pdf.stars.std()


def test_predictions_use_dot_product_with_cold_start_fallback(spark, data_dir):
    predictions = (
        factors.predict_als(spark, data_dir).toPandas().set_index("request_id")
    )
    scored = factors.als_score(spark, data_dir).toPandas().set_index("request_id")
    warm = predictions[predictions.source == "als"]
    cold = predictions[predictions.source != "als"]
    assert len(predictions) == inputs.requests(spark, data_dir).count()

    dot_products = (np.stack(scored.user_factors) * np.stack(scored.item_factors)).sum(
        axis=1
    )
    assert scored.prediction.to_numpy() == pytest.approx(dot_products)
    assert warm.prediction.to_dict() == pytest.approx(
        scored.prediction.to_dict(), abs=1e-4
    )
    assert warm.fallback.isna().all()

    assert (cold.fallback == cold.prediction).all()
    _, fallbacks = run_sql(data_dir, neighbors.COLD_START_FALLBACK_SQL)
    columns = ["user_id", "business_id", "prediction", "source"]
    assert_same_rows(cold[columns].itertuples(), fallbacks)


def test_predictions_beat_global_mean_on_held_out_requests(spark, sample_dir):
    ratings = inputs.ratings(spark, sample_dir)
    scored = (
        FactorModel.fit(ratings)
        .score(inputs.labeled_requests(spark, sample_dir))
        .toPandas()
    )
    global_mean = ratings.toPandas().stars.mean()
    assert rmse(scored.stars, scored.prediction) < 0.95 * rmse(
        scored.stars, global_mean
    )


def test_fold_in_solves_new_users_against_trained_item_factors(spark, data_dir):
    actual = factors.als_fold_in(spark, data_dir).toPandas()
    train = inputs.ratings(spark, data_dir).toPandas()
    feed = inputs.feed(spark, data_dir).toPandas()
    expected = feed[
        ~feed.user_id.isin(train.user_id) & feed.business_id.isin(train.business_id)
    ]
    assert sorted(actual.event_id) == sorted(set(expected.event_id)) != []
    assert_users_are_optimal(actual)


def test_fold_in_is_append_only_and_idempotent(spark, tmp_path):
    model = FactorModel.fit(
        create_ratings_df(spark, make_low_rank_ratings(True)[:200]),
        AlsSettings(iterations=2),
    )
    model.save(str(tmp_path))
    user, business, _ = make_low_rank_ratings(True)[0]
    new_ratings = create_ratings_df(
        spark, [("new", business, 5.0), ("lost", "unknown", 1.0), (user, business, 1.0)]
    )

    fold_into_saved_model(str(tmp_path), new_ratings)
    updated = fold_into_saved_model(str(tmp_path), new_ratings)
    rows = updated.table.collect()
    assert updated.settings == model.settings
    assert sorted(row for row in rows if row.id != "new") == sorted(
        model.table.collect()
    )
    assert sorted(rows) == sorted(model.fold_in(new_ratings).table.collect())
    assert (
        updated.predict(create_df(spark, [("new", business)], PAIRS_SCHEMA))
        .first()
        .source
        == "als"
    )


def test_empty_training_set_predicts_default_rating(spark):
    predictions = FactorModel.fit(create_ratings_df(spark, [])).predict(
        create_df(spark, [("u", "b")], PAIRS_SCHEMA)
    )
    assert predictions.collect() == [("u", "b", "cold_both", 2.75, 2.75)]


def test_recommendations_are_top_scoring_unrated_businesses(spark, data_dir):
    vectors = (
        factors.als_fit(spark, data_dir).toPandas().set_index(["axis", "id"]).factors
    )
    users = vectors["user"]
    businesses = vectors["item"]
    scores = pd.DataFrame(
        np.stack(users) @ np.stack(businesses).T, users.index, businesses.index
    )
    rated = (
        inputs.ratings(spark, data_dir)
        .toPandas()
        .groupby("user_id")
        .business_id.agg(set)
    )

    recommendations = (
        factors.als_recommend_top_n(spark, data_dir).toPandas().sort_values("rank")
    )
    assert set(recommendations.user_id) == set(users.index)
    for user, rows in recommendations.groupby("user_id"):
        candidates = scores.loc[user].drop(list(rated[user]))
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows.prediction) == pytest.approx(
            list(candidates[rows.business_id]), abs=1e-4
        )
        assert list(rows.prediction) == pytest.approx(
            list(candidates.nlargest(10)), abs=1e-4
        )


def test_recommended_businesses_are_rated_above_average(spark, sample_dir):
    ratings = inputs.ratings(spark, sample_dir).toPandas()
    recommended_ids = (
        factors.als_recommend_top_n(spark, sample_dir).toPandas().business_id
    )
    assert (
        recommended_ids.map(ratings.groupby("business_id").stars.mean()).mean()
        > ratings.stars.mean()
    )


def test_similar_businesses_have_highest_cosine_similarity(spark, data_dir):
    similar_items = (
        factors.als_similar_items(spark, data_dir).toPandas().sort_values("rank")
    )
    vectors = similar_items.groupby("business_id").factors.first()
    assert set(vectors.index) == set(
        inputs.ratings(spark, data_dir).toPandas().business_id
    )
    unit_vectors = np.stack(
        [vector / (np.linalg.norm(vector) or 1) for vector in map(np.array, vectors)]
    )
    similarities = pd.DataFrame(
        unit_vectors @ unit_vectors.T, vectors.index, vectors.index
    )
    for business, rows in similar_items.groupby("business_id"):
        candidates = similarities[business].drop(business)
        assert list(rows.cosine) == pytest.approx(list(candidates[rows.neighbor_id]))
        assert list(rows.cosine) == pytest.approx(list(candidates.nlargest(5)))
