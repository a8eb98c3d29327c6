"""Check an incoming batch for users who have requested erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from forcelake.operators.joins import join_lookup
from forcelake.storage import materialize


def find_returning_users(batch_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count rows in ``batch_df`` per user with an erasure request, in total and received after their first request."""
    first_requests_df = (
        requests_df.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    matched_df = join_lookup(
        batch_df.select("user_id", "received_at"),
        materialize(first_requests_df, "requests"),
        "user_id",
        "inner",
    )
    return matched_df.groupBy("user_id", "requested_at").agg(
        count("*").alias("n_rows"),
        count_if(col("received_at") > col("requested_at")).alias("n_after_request"),
    )
