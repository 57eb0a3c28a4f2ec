"""Helpers for creating empty and literal DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema`. The optimizer recognizes it as empty and prunes dependent work."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def literal_frame(spark: SparkSession, *rows: Column) -> DataFrame:
    """Create a small DataFrame from struct literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))
