"""Ready-made queries over a folder of the domain tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; ``folder`` holds
``order_events.parquet``, ``scores.parquet`` and the other tables.
"""
