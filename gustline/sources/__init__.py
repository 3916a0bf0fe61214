"""Readers and writers: Parquet tables, landed CSV folders, JSON feed pages."""
