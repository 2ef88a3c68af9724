"""Routing unparsable input to a quarantine table instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append the rejected rows, unchanged, to the Parquet table at ``path``."""
    bad.write.mode("append").parquet(path)
