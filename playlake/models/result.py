"""Container for model predictions and evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Predictions and their evaluation metrics on held-out data. A metric is None if it cannot be computed."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def report(self, name: str) -> DataFrame:
        """Log the metrics and return the predictions."""
        logger.info(
            "%s: %s",
            name,
            ", ".join(f"{metric} = {value}" for metric, value in self.metrics.items()),
        )
        return self.rows
