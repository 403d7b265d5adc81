"""Race runners as exported for the ranking model."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_runners(runners: DataFrame) -> DataFrame:
    """One row per ``runner_id``; rows repeated exactly in the export count once."""
    return runners.dropDuplicates(["runner_id"])
