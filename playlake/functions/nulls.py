"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*col_names: str) -> Column:
    """True where none of the columns is null. Unlike `dropna`, it keeps NaN and is pushed down to the scan."""
    return reduce(and_, (col(col_name).isNotNull() for col_name in col_names))
