"""Readers and writers: Parquet tables, text folders, headerless CSV, and stream sources."""
