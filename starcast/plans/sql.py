"""DuckDB SQL fragments shared by multiple queries.

`TABLE_CTES` and `FILE_CTES` open a `WITH` clause that defines the same CTE names over the typed
tables and the raw lines, respectively. The functions build subqueries against those CTEs.
"""

from collections.abc import Callable, Iterable

from starcast.axes import AXES, ITEM, USER, Axis

HAS_IDS = "user_id <> '' AND business_id <> ''"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(stars)"

STATUS = """CASE WHEN coalesce(user_id, '') = '' THEN 'bad_user'
    WHEN coalesce(business_id, '') = '' THEN 'bad_business'
    WHEN isfinite(stars) THEN 'ok' ELSE 'bad_stars' END"""

JOIN_MEANS = (
    "LEFT JOIN user_means USING (user_id) LEFT JOIN item_means USING (business_id)"
)

COLD_SOURCE = """CASE WHEN user_mean IS NULL AND item_mean IS NULL THEN 'cold_both'
    WHEN user_mean IS NULL THEN 'cold_user' WHEN item_mean IS NULL THEN 'cold_item' END"""


def fields(table: str, value_col: str) -> str:
    """Parse each CSV line of a table into its ids and `value_col`, which is null unless finite."""
    return f"""(
    SELECT * EXCLUDE (number), CASE WHEN isfinite(number) THEN number END AS {value_col}
    FROM (
        SELECT line_no, line_text,
            line_text = arg_min(line_text, line_no) OVER () AS equals_first,
            split_part(line_text, ',', 1) AS user_id, split_part(line_text, ',', 2) AS business_id,
            CASE WHEN regexp_full_match(split_part(line_text, ',', 3),
                    ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(split_part(line_text, ',', 3)) AS DOUBLE) END AS number
        FROM {table}))"""


def co_ratings(axis: Axis, cells: str = "cells") -> str:
    """Self-join on the other axis to get id pairs `a < b` with their ratings `x` and `y`."""
    return f"""(
    SELECT l.{axis.id} AS a, r.{axis.id} AS b, {axis.other.id}, l.stars AS x, r.stars AS y
    FROM {cells} l JOIN {cells} r USING ({axis.other.id}) WHERE l.{axis.id} < r.{axis.id})"""


def pearson(axis: Axis, cells: str = "cells") -> str:
    """Compute Pearson correlations `(a, b, n, weight)` for pairs with at least two co-ratings."""
    return f"""(
    SELECT a, b, count(*) AS n,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) AND round(corr(x, y), 9) <> 0
            THEN corr(x, y) ELSE 0 END AS weight
    FROM {co_ratings(axis, cells)} GROUP BY a, b HAVING count(*) >= 2)"""


_DERIVED_CTES = f"""
cells AS (
    SELECT user_id, business_id, max(seq) AS seq, arg_max(stars, seq) AS stars
    FROM train GROUP BY ALL),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY ALL),
item_means AS (SELECT business_id, avg(stars) AS item_mean FROM train GROUP BY ALL),
user_weights AS {pearson(USER)},
item_weights AS {pearson(ITEM)}"""

TABLE_CTES = f"""WITH RECURSIVE
train AS (SELECT seq, user_id, business_id, stars FROM ratings WHERE {IS_VALID_RATING}),
asked AS (SELECT * FROM requests WHERE {HAS_IDS}),
feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING}),{_DERIVED_CTES}"""

FILE_CTES = f"""WITH
train AS (
    SELECT line_no AS seq, user_id, business_id, stars
    FROM {fields("rating_lines", "stars")} WHERE NOT equals_first AND {IS_VALID_RATING}),
asked AS (
    SELECT line_no, user_id, business_id, stars
    FROM {fields("request_lines", "stars")} WHERE NOT equals_first AND {HAS_IDS}),{_DERIVED_CTES}"""

MATCH_CTES = f"""WITH
expected AS (
    SELECT * FROM {fields("request_lines", "stars")} WHERE user_id <> 'user_id' AND {HAS_IDS}),
scores AS (
    SELECT * FROM {fields("score_lines", "prediction")}
    WHERE user_id <> 'user_id' AND {HAS_IDS} AND prediction IS NOT NULL),
matches AS (
    SELECT e.line_no AS truth_line, s.line_no AS score_line, user_id, business_id, stars, prediction
    FROM expected e JOIN scores s USING (user_id, business_id) WHERE stars IS NOT NULL)"""


def unpivot_axes(source: str) -> str:
    """Unpivot each row into one row keyed by user and one keyed by business."""
    return f"""(
    SELECT 'user' AS axis, user_id AS id, * FROM {source}
    UNION ALL SELECT 'item', business_id, * FROM {source})"""


def union_per_axis(query: Callable[[Axis], str], axis_col: str = "axis") -> str:
    """Union a subquery's rows for users and businesses, with the axis name in `axis_col`."""
    return union(
        f"SELECT '{axis.name}' AS {axis_col}, * FROM {query(axis)}" for axis in AXES
    )


def union(statements: Iterable[str]) -> str:
    """Combine the statements with `UNION ALL`."""
    return f"({' UNION ALL '.join(statements)})"


def index(axis: Axis) -> str:
    """Assign a dense, zero-based index to the ids of an axis."""
    return f"""(
    SELECT {axis.id}, row_number() OVER (ORDER BY {axis.id}) - 1 AS {axis.idx}
    FROM {axis.name}_means)"""


def weights(axis: Axis) -> str:
    """Return the name of the CTE that computes `pearson` once for an axis."""
    return f"{axis.name}_weights"


def edges(pairs: str, condition: str = "true") -> str:
    """Expand pairs with non-zero weight into edges in both directions, filtered by `condition`."""
    return f"""(
    SELECT * FROM (
        SELECT unnest([p.a, p.b]) AS a, unnest([p.b, p.a]) AS b, n, weight FROM {pairs} p)
    WHERE round(weight, 9) <> 0 AND {condition})"""


def best(
    source: str, k: int = 5, group: str = "a", score: str = "weight", tie: str = "b"
) -> str:
    """Select the top `k` rows by score in each group, with their `rank`."""
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY {group} ORDER BY round({score}, 9) DESC, {tie})::INTEGER AS rank
    FROM {source} QUALIFY rank <= {k})"""


def neighbors(axis: Axis, k: int = 5, condition: str = "true") -> str:
    """Select each id's `k` nearest neighbours among the edges that satisfy `condition`."""
    return best(edges(weights(axis), condition), k)


def votes(axis: Axis, neighbor_edges: str, pairs: str = "asked") -> str:
    """Join each distinct pair to the neighbour ratings that can contribute to its prediction."""
    return f"""(
    SELECT p.user_id, p.business_id, e.b AS neighbor_id, e.weight,
        c.stars AS neighbor_stars, m.{axis.mean} AS neighbor_mean
    FROM (SELECT DISTINCT user_id, business_id FROM {pairs}) p
    JOIN {neighbor_edges} e ON e.a = p.{axis.id}
    JOIN cells c ON c.{axis.id} = e.b AND c.{axis.other.id} = p.{axis.other.id}
    JOIN {axis.name}_means m ON m.{axis.id} = e.b)"""


def deviations(neighbor_ratings: str) -> str:
    """Compute the weighted deviation of each pair that has neighbour ratings."""
    return f"""(
    SELECT user_id, business_id,
        sum(weight * (neighbor_stars - neighbor_mean)) / sum(abs(weight)) AS deviation
    FROM {neighbor_ratings} GROUP BY ALL)"""


def predictions(axis: Axis, neighbor_ratings: str, pairs: str = "asked") -> str:
    """Add `prediction` and `source` to each pair from neighbour ratings, falling back to means."""
    return f"""(
    SELECT p.*,
        coalesce({axis.mean} + deviation, {axis.mean}, {axis.other.mean}, 2.75) AS prediction,
        coalesce({COLD_SOURCE}, if(deviation IS NULL, 'own_mean', 'neighbors')) AS source
    FROM {pairs} p {JOIN_MEANS} LEFT JOIN {deviations(neighbor_ratings)} USING (user_id, business_id))"""


def knn(axis: Axis, k: int = 5, condition: str = "true") -> str:
    """Select the requests with their k-NN predictions."""
    return predictions(axis, votes(axis, neighbors(axis, k, condition)))
