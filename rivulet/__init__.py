"""rivulet: batch and streaming analytics over order, school and log data, as PySpark jobs.

Every job is a plain ``DataFrame -> DataFrame`` function (``rivulet.operators``), a
Structured Streaming job (``rivulet.streaming``), or a ready-made query over a folder
of Parquet tables (``rivulet.plans``).  Readers and writers live in ``rivulet.sources``
and column-level helpers in ``rivulet.functions``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
