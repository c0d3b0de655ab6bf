"""Row counts, totals and data quality checks collected during a write, without an extra scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class FailedCheckError(ValueError):
    """Raised when written rows fail a data quality check, which prevents their commit."""


class WriteObserver:
    """Collects the row count, the sum of the `total` column and the `checks` results for one write.

    A check is an aggregate expression that fails only when false. Null, such as on empty input,
    passes.
    """

    def __init__(
        self, total: str | None = None, checks: dict[str, Column] | None = None
    ) -> None:
        self._observation = Observation()
        self._total = F.sum(total or F.lit(None)).cast("double")
        self._checks = checks or {}

    def attach(self, df: DataFrame) -> DataFrame:
        """Attach the observation to `df`.

        Call this after the last shuffle: only write tasks are counted exactly once when retried.
        """
        metrics = {"row_count": F.count("*"), "total": self._total} | self._checks
        return df.observe(
            self._observation, *[expr.alias(name) for name, expr in metrics.items()]
        )

    def measures(self) -> dict:
        """Return `row_count` and `total` for the completed write, or raise if a check failed."""
        metrics = self._observation.get
        if failed := [name for name in self._checks if metrics.pop(name) is False]:
            raise FailedCheckError(f"failed checks: {', '.join(failed)}")
        return metrics
