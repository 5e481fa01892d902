"""Row-level validation of typed data. Ids are never trimmed, and stars are not range-checked."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starcast.functions.values import finite_or_null, is_finite, is_present

OK = "ok"


def as_ratings(
    df: DataFrame, *, user: str, business: str, stars: str, order: str
) -> DataFrame:
    """Rename and cast the columns of any table to `seq`, `user_id`, `business_id` and `stars`.

    `order` names an integer column that determines the latest rating of a user-business pair.
    """
    return df.select(
        col(order).cast("long").alias("seq"),
        col(user).cast("string").alias("user_id"),
        col(business).cast("string").alias("business_id"),
        col(stars).try_cast("double").alias("stars"),
    )


def with_status(df: DataFrame) -> DataFrame:
    """Add a `status` column (`ok` or the first failed check) and set non-finite stars to null."""
    status = (
        when(~is_present(col("user_id")), "bad_user")
        .when(~is_present(col("business_id")), "bad_business")
        .when(~is_finite(col("stars")), "bad_stars")
        .otherwise(OK)
    )
    return df.withColumns({"stars": finite_or_null(col("stars")), "status": status})


def split_by_status(df: DataFrame) -> dict[str, DataFrame]:
    """Split rows into `accepted` and `quarantine` DataFrames based on their `status`."""
    is_ok = col("status") == OK
    return {"accepted": df.where(is_ok), "quarantine": df.where(~is_ok)}


def usable_requests(df: DataFrame) -> DataFrame:
    """Keep rows that have both a user id and a business id."""
    return df.where(is_present(col("user_id")) & is_present(col("business_id")))


def usable_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with both ids and finite stars. The filter is pushed down to the Parquet scan."""
    return usable_requests(df).where(is_finite(col("stars")))
