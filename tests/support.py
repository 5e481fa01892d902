"""Test data builders, assertion helpers and pure-Python reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from hashlib import sha512
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from starcast.sources.tables import SCHEMAS

RATINGS_SCHEMA = "seq long, user_id string, business_id string, stars double"
PAIRS_SCHEMA = "user_id string, business_id string"


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so later scans don't need a Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names), schema
    )


def create_ratings_df(spark, triples):
    """Create a ratings DataFrame from `(user, business, stars)`, with `seq` in input order."""
    return create_df(
        spark, [(seq, *triple) for seq, triple in enumerate(triples)], RATINGS_SCHEMA
    )


def random_triples(seed, users, businesses, size):
    """Generate ratings with duplicate pairs, half stars and a skewed ID distribution."""
    rng = random.Random(seed)

    def sample_skewed_id(prefix, n_ids):
        return f"{prefix}{int(n_ids * rng.random() ** 2)}"

    stars = [1.0, 2.0, 2.5, 3.0, 4.0, 5.0]
    return [
        (
            sample_skewed_id("u", users),
            sample_skewed_id("b", businesses),
            rng.choice(stars),
        )
        for _ in range(size)
    ]


def run_sql(data_dir, statement):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def rmse(stars, predictions):
    return math.sqrt(((stars - predictions) ** 2).mean())


def group_ratings_by_user(triples):
    """Return `{user: {business: stars}}`, keeping the last rating for each pair."""
    ratings_by_user = defaultdict(dict)
    for user, business, stars in triples:
        ratings_by_user[user][business] = stars
    return ratings_by_user


def brute_force_weights(triples):
    """Map user pairs `(a, b)`, a < b, to `(overlap, Pearson correlation)` using exact arithmetic."""
    ratings_by_user = group_ratings_by_user(triples)
    weights = {}
    for a, b in combinations(sorted(ratings_by_user), 2):
        co_rated = sorted(ratings_by_user[a].keys() & ratings_by_user[b].keys())
        if len(co_rated) >= 2:
            x, y = (
                _mean_center([ratings_by_user[user][business] for business in co_rated])
                for user in (a, b)
            )
            covariance = _dot_product(x, y)
            r_squared = (
                covariance**2 / (_dot_product(x, x) * _dot_product(y, y))
                if covariance
                else 0
            )
            weights[a, b] = len(co_rated), math.sqrt(r_squared) * (
                -1 if covariance < 0 else 1
            )
    return weights


def brute_force_neighbors(
    triples, k=5, direction="symmetric", min_overlap=2, full_trust_at=None
):
    """Find each user's top-k neighbors by brute force, as `(user, rank, neighbor, n, weight)`."""
    candidates = defaultdict(list)
    for (a, b), (n, correlation) in brute_force_weights(triples).items():
        weight = correlation * min(1, n / (full_trust_at or n))
        if round(weight, 9) and n >= min_overlap:
            candidates[a].append((-round(weight, 9), b, n, weight))
            if direction == "symmetric":
                candidates[b].append((-round(weight, 9), a, n, weight))
    return [
        (user, rank, *neighbor[1:])
        for user, user_candidates in candidates.items()
        for rank, neighbor in enumerate(sorted(user_candidates)[:k], 1)
    ]


def transpose_triples(triples):
    return [(business, user, stars) for user, business, stars in triples]


def get_final_plan(df):
    """Collect the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df):
    """Collect the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def with_long_ids(triples):
    """Replace user and business IDs with 128-character hashes that compress poorly."""
    return [
        (*[sha512(entity_id.encode()).hexdigest() for entity_id in pair], stars)
        for *pair, stars in triples
    ]


def list_working_tables(spark):
    """Return the names of the working tables currently in the checkpoint directory."""
    return {
        path.name
        for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("steps-*")
    }


def _mean_center(values):
    exact_values = [Fraction(str(value)) for value in values]
    mean = sum(exact_values) / len(exact_values)
    return [value - mean for value in exact_values]


def _dot_product(left, right):
    return sum(x * y for x, y in zip(left, right))
