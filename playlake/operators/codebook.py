"""Dictionary encoding of frequent strings to reduce shuffle size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from playlake.operators.joins import can_broadcast
from playlake.storage import scratch

# Size limits for a codebook of frequent strings. Rarer or longer strings are shuffled unencoded.
_MAX_TEXTS, _MAX_TEXT_BYTES = 20_000, 512


@dataclass(frozen=True)
class Codebook:
    """Mapping from values of `columns` to integer codes. Encoded rows are equal if and only if the originals are."""

    columns: tuple[str, ...]
    entries: DataFrame | None

    @classmethod
    def of(cls, values_df: DataFrame) -> "Codebook":
        """Build a codebook from already distinct rows. The codebook is a no-op if it is too large to broadcast."""
        entries = scratch.materialize_with_stats(
            values_df.withColumn("_code", monotonically_increasing_id())
        )
        is_broadcastable = can_broadcast(values_df.sparkSession, entries.size_bytes)
        return cls(
            tuple(values_df.columns),
            broadcast(entries.rows) if is_broadcastable else None,
        )

    @classmethod
    def of_frequent(cls, df: DataFrame, column: str) -> "Codebook":
        """Build a codebook from the most frequent strings in a column."""
        counts_df = (
            df.filter(octet_length(column) <= _MAX_TEXT_BYTES).groupBy(column).count()
        )
        return cls.of(
            counts_df.orderBy(desc("count"), column).limit(_MAX_TEXTS).select(column)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a code column and set the encoded values to null. Values not in the codebook are unchanged."""
        if self.entries is None:
            return df
        joined_df = df.join(
            self.entries.toDF(*self.columns, self._code), list(self.columns), "left"
        )
        return joined_df.withColumns(
            {name: when(isnull(self._code), col(name)) for name in self.columns}
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the values replaced by `encode`, without a shuffle."""
        if self.entries is None:
            return df
        aliases = {name: f"_listed_{name}" for name in self.columns}
        joined_df = df.join(
            self.entries.toDF(*aliases.values(), self._code), self._code, "left"
        )
        decoded_df = joined_df.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        )
        return decoded_df.drop(self._code, *aliases.values())

    @property
    def _code(self) -> str:
        return f"_code_{self.columns[0]}"
