"""Timestamp predicates that let a scan skip row groups of sorted Parquet files that do not overlap a batch."""

from collections.abc import Collection
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from playlake.functions.utc import DAY_MS

# Above this many day ranges, the closest ones are merged. This reads more data but never misses rows.
_MAX_DAY_RANGES = 32

# Sentinels for null timestamps and for all days before 1970, where calendars and pushed-down filters may disagree.
_TIMELESS, _ANCIENT = -2, -1


def collect_days(time_column: str) -> Column:
    """Return an aggregate that collects the distinct UTC days in a timestamp column, for `build_day_filter`."""
    day = greatest(floor(unix_millis(time_column) / DAY_MS), lit(_ANCIENT))
    return collect_set(when(isnull(time_column), _TIMELESS).otherwise(day))


def build_day_filter(time_column: str, days: Collection[int]) -> Column:
    """Build a predicate that can be pushed down to Parquet. It matches all rows on `days` and may match others."""
    column = col(time_column)
    predicates = [isnull(time_column)] if _TIMELESS in days else []
    for first_day, last_day in _split_into_ranges(sorted(set(days) - {_TIMELESS})):
        is_before_end = column < timestamp_millis(lit((last_day + 1) * DAY_MS))
        predicates.append(
            is_before_end
            if first_day == _ANCIENT
            else is_before_end & (column >= timestamp_millis(lit(first_day * DAY_MS)))
        )
    return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))


def _split_into_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Split sorted days at their largest gaps and return the inclusive `(first_day, last_day)` ranges."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    bounds = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))
