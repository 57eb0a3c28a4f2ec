"""Helper for computing each row's share of a monthly total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, try_divide

from playlake.storage import scratch


def with_share_of_month(df: DataFrame, value_col: str, share_col: str) -> DataFrame:
    """Add `share_col`: `value_col` divided by its total for the row's `year` and `month`, or null if that is 0.

    A window function would send each month to a single task, so the totals are broadcast instead.
    The supported date range limits them to 120,000 rows.
    """
    df = scratch.materialize(df)
    monthly_totals = df.groupBy("year", "month").agg(F.sum(value_col).alias("_total"))
    joined = df.join(broadcast(monthly_totals), ["year", "month"])
    return joined.select(*df.columns, try_divide(value_col, "_total").alias(share_col))
